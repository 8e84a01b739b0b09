"""SQL expressions for parsing, cleaning and scaling numbers."""

from collections.abc import Iterable

# Differences below this are treated as floating-point rounding error.
TOLERANCE = 1e-9

# ASCII digits with optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def double(value: float | None) -> str:
    """Format `value` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def doubles(values: Iterable[float | None]) -> str:
    """Format `values` as a SQL array of doubles without losing precision."""
    return array(map(double, values))


def unpack(values: str, names: Iterable[str]) -> list[str]:
    """Expand an array into one column per element, aliased with `names`."""
    return [f"{values}[{index}] AS {name}" for index, name in enumerate(names)]


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_if_missing(value: str) -> str:
    """Convert to double, mapping null and non-finite values to NaN so they propagate through sums."""
    # Zero times infinity is NaN.
    return f"coalesce({value} * 0D + {value}, double('nan'))"


def parse_number(text: str) -> str:
    """Parse a string as a finite double, returning null if it is invalid.

    A plain cast would also accept '1d', 'NaN' and hexadecimal floats.
    """
    number = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', {finite_or_null(number)}, NULL)"


def snap_to_zero(value: str) -> str:
    """Replace values within `TOLERANCE` of zero with exactly 0."""
    return f"IF(abs({value}) < {TOLERANCE}, 0D, {value})"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Apply min-max scaling without clipping. A constant column scales to 0; nulls are preserved."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN least(abs({value} - {low}), {high} - {low}) < {TOLERANCE} THEN 0D "
        f"ELSE ({value} - {low}) / ({high} - {low}) END"
    )


def min_max_scale_array(values: str, lows: str, highs: str) -> str:
    """Apply `min_max_scale` element-wise, using the corresponding bounds in `lows` and `highs`."""
    return f"transform({values}, (x, i) -> {min_max_scale('x', f'{lows}[i]', f'{highs}[i]')})"
