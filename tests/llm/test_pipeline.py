"""Test each stage of the corpus pipeline."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gameform.llm.corpus import DOCUMENTS, WORD_TOKENIZER, read, load_training_labels
from gameform.llm.language import train_text_model
from gameform.llm.quality import train_quality
from gameform.sources.scratch import materialize
from tests.llm.samples import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    encode_text,
    sort_rows,
    library,
    rows_of,
    read_table_rows,
)


@pytest.fixture(scope="module")
def rows(tiny_dir):
    """Return the sample corpus plus duplicates, edge cases and a synthetic foreign-language text."""
    sample_rows = [
        tuple(doc.values()) for doc in read_table_rows(tiny_dir, "documents")
    ]
    edge_cases = [
        (10_000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    foreign_row = (20_000, "это совсем другой язык " * 20, None, "src1", 460)
    return [
        *sample_rows,
        *sample_rows[:9],
        *((None, *row[1:]) for row in sample_rows[:9]),
        *edge_cases,
        foreign_row,
    ]


@pytest.fixture(scope="module")
def outputs(spark, rows, tiny_dir):
    """Chain the stages, adding conflicting extra columns to each input, and return every output."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = documents(
            spark, rows_of(outputs[-1]) if outputs else rows, DOCUMENT_COLUMNS
        )
        outputs.append(materialize(stage(spark, docs_df, tiny_dir), name))
    return outputs


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in rows_of(df, "doc_id"))


def read_stage_table(base_dir, stage):
    return pq.read_table(base_dir / "stages" / stage).to_pydict()


def test_intermediate_stages_return_document_schema(outputs):
    assert [dict(df.dtypes) for df in outputs[:-1]] == [DOCUMENTS.columns] * 4


def test_language_filter_drops_unknown_languages(outputs):
    id_counts = count_doc_ids(outputs[0])
    assert not id_counts.keys() & {10_000, 10_001, 10_002, 10_003, 20_000}
    assert len(id_counts.keys() & range(200)) >= 198
    assert (None,) not in rows_of(outputs[0], "lang")


def test_quality_filter_agrees_with_labels(outputs, tiny_dir):
    before = count_doc_ids(outputs[0])
    after = count_doc_ids(outputs[1])
    labels = [
        row for row in read_table_rows(tiny_dir, "labels") if row["doc_id"] in before
    ]
    assert sum((row["doc_id"] in after) != row["quality"] for row in labels) <= 1


def test_deduplication_keeps_one_row_per_text(outputs):
    before = rows_of(outputs[1])
    after = rows_of(outputs[2])
    assert set(after) < set(before)
    assert (
        len({row[1] for row in after})
        == len(after)
        > 0.9 * len({row[1] for row in before})
    )
    assert None not in count_doc_ids(outputs[2])


def test_mix_upsamples_word_count_by_50_percent(outputs):
    before, after = (rows_of(df, "text", "n_chars") for df in outputs[2:4])
    word_counts = [
        sum(len(text.encode().split()) for text, _ in rows) for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=11)
    assert all(len(text) == n_chars for text, n_chars in after)


def test_mix_samples_contiguous_spans_and_each_document_at_most_twice(outputs):
    source_texts = dict(rows_of(outputs[2], "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in rows_of(outputs[3], "doc_id", "text"):
        assert text in source_texts[doc_id]
        word_counts[doc_id] += len(text.encode().split())
    assert (
        max(
            word_counts[doc_id] / len(source_texts[doc_id].encode().split())
            for doc_id in word_counts
        )
        == 2
    )


def test_every_mixed_row_is_encoded(outputs):
    tokenizer = library(WORD_TOKENIZER)
    assert rows_of(outputs[4], "doc_id", "token_ids") == sort_rows(
        (doc_id, encode_text(tokenizer, text))
        for doc_id, text in rows_of(outputs[3], "doc_id", "text")
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_all_null_rows(spark, tiny_dir, stage):
    assert rows_of(stage(spark, documents(spark, [], DOCUMENT_COLUMNS), tiny_dir)) == []
    nulls_df = documents(spark, [(None,) * 5] * 2, DOCUMENT_COLUMNS)
    expected_count = {
        "filter_quality": 2,
        "remove_near_duplicates": 1,
        "encode": 2,
    }.get(stage.__name__, 0)
    assert len(rows_of(stage(spark, nulls_df, tiny_dir))) == expected_count


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tiny_dir, caplog
):
    texts = ["plain words", "другой язык", "12 + 34", "", None]
    rows = [(doc_id, text, None, "src1", None) for doc_id, text in enumerate(texts)]
    docs_df = documents(spark, rows, DOCUMENT_COLUMNS)
    assert (
        rows_of(corpus_pipeline.filter_languages(spark, docs_df, tiny_dir)) == rows[:2]
    )
    assert "no model was given" in caplog.text


def test_quality_filter_keeps_all_rows_when_all_labels_are_negative(
    spark, tiny_dir, caplog
):
    positive_ids = {
        row["doc_id"] for row in read_table_rows(tiny_dir, "labels") if row["quality"]
    }
    sample_docs = read_table_rows(tiny_dir, "documents")
    rows = [
        tuple(doc.values()) for doc in sample_docs if doc["doc_id"] not in positive_ids
    ]
    docs_df = documents(spark, rows, DOCUMENT_COLUMNS)
    assert rows_of(
        corpus_pipeline.filter_quality(spark, docs_df, tiny_dir)
    ) == sort_rows(rows)
    assert "all stay" in caplog.text


def test_saved_models_filter_unlabelled_corpus(spark, tiny_dir, tmp_path, caplog):
    docs_df = read(spark, tiny_dir, DOCUMENTS)
    train_text_model(docs_df).save(spark, f"{tmp_path}/language")
    train_quality(docs_df, load_training_labels(spark, tiny_dir)).save(
        spark, f"{tmp_path}/quality"
    )
    docs_df.drop("lang").write.parquet(f"{tmp_path}/documents.parquet")
    model_args = (
        f"--language-model {tmp_path}/language --quality-model {tmp_path}/quality"
    )
    cli_args = (
        f"--corpus {tmp_path} --output {tmp_path}/stages --languages en {model_args}"
    )
    corpus_pipeline.main(cli_args.split())

    english, high_quality = (
        read_stage_table(tmp_path, name)
        for name in ("language_id", "quality_classifier")
    )
    assert set(english["lang"]) == {"en"}
    assert set(english["doc_id"]) == set(count_doc_ids(docs_df.where("lang = 'en'")))
    assert (
        0.7 * len(english["doc_id"])
        < len(high_quality["doc_id"])
        < len(english["doc_id"])
    )
    assert "rows that go" in caplog.text


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix]
)
def test_text_column_is_shuffled_only_for_join_and_sort(
    spark, tiny_dir, configure, stage
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = stage(
        spark, spark.read.parquet(f"{tiny_dir}/documents.parquet"), tiny_dir
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, scan = plan.split("FileScan")[:2]
    assert "text#" in scan
    sort_exchanges = ["range"] if stage == corpus_pipeline.mix else []
    assert re.findall(r"Exchange (\w+?)[pP]artition", plan_above_scan) == [
        *sort_exchanges,
        "hash",
    ]


def test_full_pipeline_returns_token_ids(spark, tiny_dir):
    encoded_pdf = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert len(encoded_pdf) > 200
    assert (encoded_pdf.n_tokens == encoded_pdf.token_ids.map(len)).all()
