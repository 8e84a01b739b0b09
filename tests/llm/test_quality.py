"""Test the SVM solver against a hand-computed solution and the classifier on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from gameform.llm import quality, queries
from gameform.llm.corpus import HELD_OUT
from gameform.llm.quality import (
    NgramHasher,
    QualityTrainingSettings,
    dual_coordinate_descent,
    train_quality,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    rows_of,
    read_table_rows,
)

LABELS = "doc_id bigint, label int"


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    return (
        generate_text(seed, 30).replace(" ", "$$$ ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 30
    )


def examples(spark):
    rows = [
        (seed, generate_text(seed, 30) if seed % 3 else junk(seed))
        for seed in range(90)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(90)]
    return documents(spark, rows), documents(spark, labels, LABELS)


def extract_feature_sets(*texts):
    features, offsets = NgramHasher().features(pa.array(texts, pa.binary()))
    return [
        set(doc_features.tolist()) for doc_features in np.split(features, offsets[1:-1])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality(*examples(spark))


@pytest.mark.parametrize(("cost", "weight"), [(10, 0.5), (0.05, 0.2)])
def test_coordinate_descent_finds_optimal_soft_margin(cost, weight):
    vectors = [(np.array([0]), np.array([value])) for value in (2.0, -2.0, 9.0)]
    training = QualityTrainingSettings(cost=cost, tolerance=1e-9, max_epochs=1000)
    weights, bias = dual_coordinate_descent(
        vectors, np.array([1.0, -1, 1]), 1, training
    )
    assert [weights[0], bias] == pytest.approx([weight, 0], abs=1e-6)


def test_trained_model_matches_dense_solver_optimum(spark):
    texts = [generate_text(seed, 6) if seed % 3 else junk(seed) for seed in range(40)]
    # Flip every seventh label so that some examples fall inside the margin.
    is_positive = np.array([(seed % 3 > 0) != (seed % 7 == 0) for seed in range(40)])
    labels_df = documents(spark, enumerate(is_positive.astype(int).tolist()), LABELS)
    training = QualityTrainingSettings(tolerance=1e-7, max_epochs=2000)
    model = train_quality(documents(spark, enumerate(texts)), labels_df, training)

    feature_sets = extract_feature_sets(*texts)
    feature_ids = sorted(set.union(*feature_sets))
    presence = np.array(
        [
            [feature in doc_features for feature in feature_ids]
            for doc_features in feature_sets
        ]
    )
    pos_counts = presence[is_positive].sum(axis=0) + 1
    neg_counts = presence[~is_positive].sum(axis=0) + 1
    scaled = presence * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    normalized = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1)[:, None], np.ones(40)]
    )
    signed = np.where(is_positive[:, None], normalized, -normalized)

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    gram_matrix = signed @ signed.T
    duals = np.zeros(40)
    for _ in range(20_000):
        duals = (duals + (1 - gram_matrix @ duals) / np.trace(gram_matrix)).clip(0, 1)
    fitted = np.append(model.weights[feature_ids], model.bias)
    assert objective(fitted) == pytest.approx(objective(duals @ signed), rel=1e-5)
    assert fitted == pytest.approx(duals @ signed, abs=1e-4)


def test_sampling_retains_minority_class(spark):
    rows = [(n, generate_text(n, 5) if n > 2 else junk(2 * n + 1)) for n in range(2000)]
    labels_df = documents(spark, [(n, int(n > 2)) for n in range(2000)], LABELS)
    model = train_quality(
        documents(spark, rows), labels_df, QualityTrainingSettings(max_examples=100)
    )
    assert rows_of(model.keep_good(documents(spark, rows[:6])), "doc_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one Two 3", "", "one", "one one", "  ", " one\n"]
    assert extract_feature_sets(*texts) == [
        extract_feature_sets(text)[0] for text in texts
    ]
    assert [len(doc_features) for doc_features in extract_feature_sets(*texts)] == [
        5 + 6,
        0,
        1 + 1,
        2 + 3,
        0,
        1 + 1,
    ]


def test_ratios_count_each_labelled_document_once_per_ngram(spark):
    rows = [
        (1, "good"),
        (2, "good"),
        (3, "bad"),
        (4, "both"),
        (5, "other"),
        (None, "unnamed"),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 7),
        (5, None),
        (None, 1),
    ]
    ratios = train_quality(
        documents(spark, rows), documents(spark, labels, LABELS)
    ).ratios
    good, bad = extract_feature_sets("good", "bad")
    assert np.count_nonzero(ratios) == 3
    assert ratios[[*good - bad, *good & bad, *bad - good]] == pytest.approx(
        np.log(np.array([3, 3, 1]) / 7) - np.log(np.array([1, 2, 2]) / 5), abs=1e-6
    )


@pytest.mark.parametrize(
    "training",
    [
        QualityTrainingSettings(max_examples=20),
        QualityTrainingSettings(max_ngrams=1000),
    ],
)
def test_solver_uses_bounded_sample_and_ratios_use_all_examples(
    spark, model, monkeypatch, training
):
    def solver_spy(vectors, *args):
        feature_counts.extend(len(features) for features, _ in vectors)
        return dual_coordinate_descent(vectors, *args)

    feature_counts = []
    monkeypatch.setattr(quality, "dual_coordinate_descent", solver_spy)
    assert (train_quality(*examples(spark), training).ratios == model.ratios).all()
    assert 10 < len(feature_counts) <= min(training.max_examples, 40)
    assert sum(feature_counts) <= training.max_ngrams


def test_filter_drops_unseen_junk_and_preserves_clean_rows(spark, model):
    clean_rows = [
        (None, generate_text(200, 30)),
        (1, generate_text(201, 20_000)),
        (2, generate_text(202, 9)),
    ] * 2
    docs_df = documents(spark, [*clean_rows, (3, junk(203)), (4, "unseen " * 50)])
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "text") == sort_rows(clean_rows)


def test_scores_every_edge_case_row(spark, model):
    rows = edge_case_rows()
    scored = model.score(documents(spark, rows)).collect()
    assert sort_rows(row.doc_id for row in scored) == sort_rows(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2, 3)}) == 1
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, side):
    docs_df = documents(spark, [(1, None), (2, "some words")])
    scored = (
        train_quality(docs_df, documents(spark, labels, LABELS))
        .score(docs_df)
        .collect()
    )
    assert {np.sign(row.score - 0.5) for row in scored} == {side}


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, small_dir):
    scored_pdf = queries.quality_scores(spark, small_dir).toPandas()
    assert len(scored_pdf) == len(read_table_rows(small_dir, "documents"))
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_dir, "labels")
    }
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    positive_rates = held_out_pdf.predicted.groupby(
        held_out_pdf.doc_id.map(labels)
    ).mean()
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({HELD_OUT}, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    baseline_df, actual_df = (
        queries.quality_scores(spark, str(data_dir))
        for data_dir in (tiny_dir, tmp_path)
    )
    assert rows_of(actual_df) == rows_of(baseline_df)
