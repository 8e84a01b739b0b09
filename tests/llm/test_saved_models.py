"""Test save/load round trips for trained models."""

import numpy as np

from gameform.llm.corpus import DOCUMENTS, read, load_training_labels
from gameform.llm.language import TextModel, train_text_model
from gameform.llm.quality import QualityModel, train_quality
from tests.llm.samples import rows_of


def test_text_model_round_trip_preserves_parameters(spark, tiny_dir, tmp_path):
    model = train_text_model(read(spark, tiny_dir, DOCUMENTS))
    model.save(spark, f"{tmp_path}/model")
    loaded = TextModel.load(spark, f"{tmp_path}/model")
    assert loaded.languages == model.languages
    assert np.array_equal(loaded.log_odds, model.log_odds)


def test_text_model_round_trip_with_no_languages(spark, tiny_dir, tmp_path):
    train_text_model(read(spark, tiny_dir, DOCUMENTS).limit(0)).save(
        spark, f"{tmp_path}/model"
    )
    assert TextModel.load(spark, f"{tmp_path}/model").languages == []


def test_quality_model_round_trip_preserves_scores(spark, tiny_dir, tmp_path):
    docs_df = read(spark, tiny_dir, DOCUMENTS)
    model = train_quality(docs_df, load_training_labels(spark, tiny_dir))
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert rows_of(loaded.score(docs_df)) == rows_of(model.score(docs_df))
