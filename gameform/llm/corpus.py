"""Corpus table definitions and settings shared by the queries and the pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from gameform.llm.mixing import Recipe
from gameform.session import ARROW_BYTES_SETTING, SETTINGS
from gameform.sources.feeds import Feed, Feeds

log = logging.getLogger(__name__)

DOCUMENTS = Feed(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    spread_by="doc_id",
)
PAGES = Feed(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    spread_by="page_id",
)
LABELS = Feed("labels", {"doc_id": "bigint", "quality": "int"})
EMBEDDINGS = Feed(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)
BENCHMARK = Feed("benchmark", {"item_id": "bigint", "text": "string"})

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

RECIPE = Recipe(weights=(5, 2, 1), volume=1.5, max_epochs=2)

# Hold out one third of the documents for evaluation. Their labels are never used for training.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read(spark: SparkSession, corpus_dir: str, table: Feed) -> DataFrame:
    """Read a full corpus table after applying `ensure_arrow_batch_limit` to the session."""
    return Feeds(ensure_arrow_batch_limit(spark), corpus_dir).read(table)


def ensure_arrow_batch_limit(spark: SparkSession) -> SparkSession:
    """Apply the library's Arrow batch size limit if none is configured, and return the session.

    Top-level jobs call this to bound memory in externally created sessions. Operators never do.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        log.info("setting %s to %s", ARROW_BYTES_SETTING, SETTINGS[ARROW_BYTES_SETTING])
        spark.conf.set(ARROW_BYTES_SETTING, SETTINGS[ARROW_BYTES_SETTING])
    return spark


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load `doc_id` and quality `label` for labelled documents outside the holdout set."""
    labels_df = read(spark, corpus_dir, LABELS).filter(f"NOT {HELD_OUT}")
    return labels_df.selectExpr("doc_id", "quality AS label")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
