"""Corpus preprocessing pipeline: filter, remove near-duplicates, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return only the `documents` columns. No stage truncates a text before evaluating
it, and every stage returns an empty DataFrame for empty input.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm import bpe
from gameform.llm.cli import build_corpus_parser, start
from gameform.llm.corpus import (
    DOCUMENTS,
    RECIPE,
    WORD_TOKENIZER,
    ensure_arrow_batch_limit,
    read,
    tokenizer_path,
    load_training_labels,
)
from gameform.llm.language import TextModel, filter_by_language, train_text_model
from gameform.llm.mixing import mix_sources
from gameform.llm.quality import QualityModel, train_quality
from gameform.llm.simhash import drop_near_duplicates
from gameform.llm.stages import load_or_compute_stage
from gameform.sources.scratch import scratch_folder

log = logging.getLogger("gameform.corpus_pipeline")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: TextModel | None = None,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents detected as one of the `wanted` languages, and fill in blank `lang` values.

    If `model` is omitted, one is trained on `lang`. `wanted` defaults to all the model's languages.
    Classification uses only the text and source, so duplicate rows get the same result. Texts that
    are null or have no letters are always dropped. If no languages are known or requested, only
    those rows are dropped and a warning is logged.
    """
    docs = _select_document_columns(spark, docs)
    model = model or train_text_model(docs)
    if not (model.languages or wanted):
        log.warning(
            "no row has a language and no model was given: only texts without letters go"
        )
        return docs.filter(docs.text.rlike(r"\p{L}"))
    return filter_by_language(docs, model, wanted, host="source", fill="lang")


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: QualityModel | None = None
) -> DataFrame:
    """Keep documents that the quality model classifies as good.

    If `model` is omitted, one is trained on the corpus `labels`. Classification uses only the text,
    treating null as empty, so duplicate rows get the same result. If the model was not trained on
    both good and bad documents, all rows are kept and a warning is logged.
    """
    docs = _select_document_columns(spark, docs)
    model = model or train_quality(docs, load_training_labels(spark, sf_dir))
    if not model.weights.any():
        log.warning(
            "the quality model has not seen both good and bad documents: all stay"
        )
        return docs
    return model.keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights.

    A document may be included twice, once, partially or not at all. Rows are in sampling order, and
    each holds a contiguous span of its document. Null is treated as a source, and duplicate rows
    count separately. Texts with no words are never sampled.
    """
    mixed = mix_sources(_select_document_columns(spark, docs), RECIPE).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `n_tokens`, `token_ids` and `decoded` text.

    Null text is treated as empty, and duplicate rows are preserved.
    """
    ensure_arrow_batch_limit(spark)
    encoded = bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    *upstream_stages, (_, final_stage) = STAGES
    *_, docs = run_stages(
        spark, sf_dir, scratch_folder(spark, "pipeline"), upstream_stages
    ).values()
    return final_stage(spark, docs, sf_dir)


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    stages: Sequence[tuple[str, Stage]] = STAGES,
) -> dict[str, DataFrame]:
    """Write each stage's result to `output_dir` under its name, and return the tables in order.

    Stages already completed in `output_dir` are skipped, so an interrupted run can be resumed.
    Use a new `output_dir` if the input documents or the stages change.
    """
    docs, tables = read(spark, sf_dir, DOCUMENTS), {}
    for name, stage in stages:
        tables[name] = load_or_compute_stage(
            spark, output_dir, name, partial(stage, spark, docs, sf_dir)
        )
        log.info(
            "%s: %d rows in, %d rows out", name, docs.count(), tables[name].count()
        )
        docs = tables[name]
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output and print its row count."""
    parser = build_corpus_parser("corpus_pipeline", main.__doc__)
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    parser.add_argument(
        "--languages", nargs="+", help="codes to keep (default: all known ones)"
    )
    parser.add_argument(
        "--language-model", help="folder of a saved model (default: train one)"
    )
    parser.add_argument(
        "--quality-model", help="folder of a saved model (default: train one)"
    )
    args = parser.parse_args(argv)
    spark = start(args)
    language_model = (
        TextModel.load(spark, args.language_model) if args.language_model else None
    )
    quality_model = (
        QualityModel.load(spark, args.quality_model) if args.quality_model else None
    )
    stage_overrides = {
        filter_languages: partial(
            filter_languages, model=language_model, wanted=args.languages
        ),
        filter_quality: partial(filter_quality, model=quality_model),
    }
    stages = [(name, stage_overrides.get(stage, stage)) for name, stage in STAGES]
    for name, table in run_stages(spark, args.corpus, args.output, stages).items():
        print(f"{name}: {table.count()} rows")


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    ensure_arrow_batch_limit(spark)
    return docs.select(*DOCUMENTS.columns)


if __name__ == "__main__":
    main()
