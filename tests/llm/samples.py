"""Sample data and helpers for the corpus operator tests. All texts are synthetic."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from gameform.llm.corpus import tokenizer_path
from gameform.operators.frames import create_small_dataframe

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "Plain words, then.  Two spaces\n\nand   three. ",
    "it's we'll I'M they'd 'tis",
    "1,204.50 and ٣٤ and ²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "café café ÉCOLE İstanbul ΟΔΟΣ Straße ÷ ÿ",
    "no  break  em　\n wide\u0085 next\x1c \x00 end",
    "日本語のテキスト、🙂👩‍👩‍👧 emoji",
    "</w> a</w>b",
    "a" * 30_000,
    "the quick brown fox. " * 10_000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key doc size start score language host tag fingerprint shard slot label n_tokens token_ids "
    "spans tokens unit carried _text _rank _salt _range"
).split()


def documents(spark, rows, columns="doc_id bigint, text string"):
    """Create a DataFrame of up to two partitions, with extra columns to test name collisions."""
    extra_columns = (
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMNS
        if f" {name} " not in f" {columns}"
    )
    return (
        create_small_dataframe(spark, rows, columns)
        .selectExpr("*", *extra_columns)
        .coalesce(2)
    )


def edge_case_rows():
    """Return `EDGE_CASE_TEXTS` with ids, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (5, "same id"),
        (None, "no id at all"),
    ]


def rows_of(df, *columns):
    """Collect the rows as tuples, sorted so that their order is independent of the query plan."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=repr)


def read_table_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def library(tokenizer_name):
    return Tokenizer.from_file(tokenizer_path(tokenizer_name))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_text(seed, num_words, syllables="ka lo mi ren tu sa vo den"):
    """Generate a text of random words built from the given syllables."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(syllables.split(), 3)) for _ in range(num_words))
