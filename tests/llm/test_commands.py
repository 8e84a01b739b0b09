"""Tests for the command-line entry points and for resuming a failed run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from gameform.llm import cli
from gameform.sources.folders import glob
from gameform.sources.scratch import materialize
from tests.llm.samples import read_table_rows


def test_cli_writes_full_query_result(spark, tiny_dir, tmp_path):
    cli.main(["token_counts", "--corpus", tiny_dir, "--output", f"{tmp_path}/counts"])
    assert len(pq.read_table(f"{tmp_path}/counts")) == len(
        read_table_rows(tiny_dir, "documents")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tiny_dir, tmp_path):
    scratch_files = []

    def filter_even_ids(spark, docs, folder):
        even_df = materialize(docs.filter("doc_id % 2 = 0"), "even")
        scratch_files.append(even_df.inputFiles()[0])
        return even_df

    def fail_on_high_ids(spark, docs, folder):
        return docs.filter("assert_true(doc_id < 100, 'stopped') IS NULL")

    def filter_low_ids(spark, docs, folder):
        return docs.filter("doc_id < 6")

    def run_pipeline(second_stage):
        stages = [("first", filter_even_ids), ("second", second_stage)]
        return corpus_pipeline.run_stages(spark, tiny_dir, str(tmp_path), stages)

    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(fail_on_high_ids)
    assert not (tmp_path / "second").exists()
    assert sorted(
        row.doc_id for row in run_pipeline(filter_low_ids)["second"].collect()
    ) == [0, 2, 4]
    (only_scratch_file,) = scratch_files
    assert not glob(spark, only_scratch_file)
