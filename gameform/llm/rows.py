"""Row keys that identify documents even when `doc_id` is null or duplicated."""

from pyspark.sql import DataFrame

from gameform.operators.dedup import first_per_key


def row_key(*content_cols: str) -> str:
    """Build a SQL expression for a non-null composite key: `doc_id` and a hash of `content_cols`."""
    # Stored keys are read back with nullable fields, so make these nullable too. Otherwise a join
    # would cast one side and have to shuffle it again.
    return f"struct(doc_id, nullif(xxhash64({', '.join(content_cols)}), 0) AS content_hash)"


def key_documents(docs: DataFrame, key_expr: str) -> DataFrame:
    """Return each document's `key`, with its columns nested in `doc` to avoid name collisions."""
    return docs.selectExpr(f"{key_expr} AS key", "struct(*) AS doc")


def key_and_deduplicate(docs: DataFrame, key_expr: str) -> DataFrame:
    """Apply `key_documents` and deduplicate by key. Joining on the key needs no extra shuffle."""
    return first_per_key(
        key_documents(docs, key_expr), ["key"], "xxhash64(string(doc))"
    )
