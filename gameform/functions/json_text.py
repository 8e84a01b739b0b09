"""SQL expressions for strict JSON parsing."""

# Spark accepts single quotes and a bare NaN by default; JSON does not.
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json(text: str, schema: str) -> str:
    """Parse JSON text with `schema`. Fields with mismatched types become null; the rest are kept."""
    return f"from_json({text}, '{schema}', {STRICT_JSON_OPTIONS})"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one complete JSON object. The result is never null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel holding its checksum. The sentinel is parsed
    as the second element only if exactly one well-formed value precedes it.
    """
    checksum = f"string(xxhash64({text}))"
    wrapped_json = f"""concat('[', {text}, ',{{"seal":"', {checksum}, '"}}]')"""
    sentinel = f"get({parse_json(wrapped_json, 'array<struct<seal: string>>')}, 1).seal"
    return rf"coalesce({text} RLIKE r'\A\s*\{{' AND {sentinel} = {checksum}, false)"


def json_string(variant: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def json_integer(variant: str) -> str:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"
