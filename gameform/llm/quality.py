"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each n-gram in a text is weighted by its log-count ratio between good and bad documents
(Wang and Manning, "Baselines and bigrams", ACL 2012). A linear model with hinge loss is fitted to
those features by dual coordinate descent (Hsieh et al., ICML 2008).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gameform.llm.batches import (
    list_array,
    map_texts,
    get_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    splitmix64,
)
from gameform.llm.words import WordCache
from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.operators.joins import broadcast_if_small
from gameform.sources.scratch import materialize, scratch_scope

# N-grams are hashed into this many features, which fixes the model size at 8 MB.
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

# Maximum n-gram lengths for words and word shapes.
WORD_GRAMS = 2
SHAPE_GRAMS = 3

# Scores at or above this predict label 1, the positive side of the decision boundary.
THRESHOLD = 0.5

# Log odds assigned to a text that lies exactly on the margin.
MARGIN_LOG_ODDS = 3.0

# Fraction of the sample reserved for each class, regardless of class imbalance.
RESERVED_SHARE = 0.1

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Hyperparameters for training a quality model.

    Log-count ratios are computed over all labelled documents, with `smoothing` added to every
    count. Coordinate descent runs on a hash-based sample of at most `max_examples` documents and
    `max_ngrams` total n-grams, with a quota reserved for each class. It stops after `max_epochs`,
    or once no projected gradient exceeds `tolerance`. `cost` weights the hinge loss relative to
    the L2 penalty.
    """

    smoothing: float = 1.0
    cost: float = 1.0
    max_examples: int = 20_000
    max_ngrams: int = 16_000_000
    max_epochs: int = 30
    tolerance: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: per-feature log-count ratios and weights, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(folder).toArrow()
        ratios, weights = (
            table[name][0].values.to_numpy() for name in ("ratios", "weights")
        )
        return cls(ratios, weights, table["bias"][0].as_py())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, for reuse on unlabelled corpora."""
        schema = "ratios array<float>, weights array<float>, bias double"
        create_small_dataframe(
            spark, [(self.ratios, self.weights, self.bias)], schema
        ).write.parquet(folder)

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `carry` columns and a `score` from 0 to 1 for its full `text`.

        The score depends only on the text. Null, empty or blank texts have no n-grams and are
        scored on the bias alone. Null ids and duplicate rows pass through, and empty input returns
        no rows. Does not shuffle.
        """
        params = self.ratios, self.weights, self.bias
        get_model = cache_per_worker(docs.sparkSession, QualityModel, *params)
        get_hasher = cache_per_worker(docs.sparkSession, NgramHasher)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            margins = get_model().margins(*get_hasher().features(texts))
            return [0.5 + 0.5 * np.tanh(MARGIN_LOG_ODDS * margins / 2)]

        return map_texts(docs, score_batch, "score double", carry)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, with all their original columns."""
        scored = self.score(docs, carry=["struct(*) AS doc"])
        return scored.filter(scored.score >= threshold).select("doc.*")

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's signed margin. Positive values indicate good quality."""
        terms = _scaled(self.ratios, features, offsets) * self.weights[features]
        return self.bias + np.bincount(
            offsets_to_segment_ids(offsets), terms, len(offsets) - 1
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train a model on the `text` of `docs`, joined to the `label` in `labels` on `doc_id`.

    Label 1 is good and 0 is bad. Other labels, null ids and ids with conflicting labels are
    ignored. Documents are not deduplicated. If only one class is present, the model predicts it
    for every text; with no examples at all, every text scores 0.5.
    """
    get_hasher = cache_per_worker(docs.sparkSession, NgramHasher)
    with scratch_scope():
        doc_labels = aggregate(
            labels.filter("label IN (0, 1)"), ["doc_id"], "avg(label) AS label"
        )
        doc_labels = materialize(doc_labels.filter("label IN (0, 1)"), "labels")
        examples = map_texts(
            docs.select("doc_id", "text").join(
                broadcast_if_small(doc_labels), "doc_id"
            ),
            lambda texts: [list_array(*get_hasher().features(texts))],
            "features array<int>",
            carry=[
                f"xxhash64({settings.seed}, doc_id, text) AS lot",
                "label = 1 AS good",
            ],
        )
        examples = materialize(
            examples.selectExpr("*", "size(features) AS n"), "examples"
        )
        ratios = _log_count_ratios(examples, settings.smoothing)
        sample = _sample_examples(examples, settings)

    signs = np.where(sample["good"].to_numpy(), 1.0, -1.0)
    if len(set(signs)) < 2:
        return QualityModel(ratios, np.zeros_like(ratios), float(signs[:1].sum()))
    feature_ids = [row.values.to_numpy() for row in sample["features"]]
    vectors = [
        (ids, _scaled(ratios, ids, np.array([0, len(ids)]))) for ids in feature_ids
    ]
    weights, bias = dual_coordinate_descent(vectors, signs, FEATURES, settings)
    return QualityModel(ratios, weights.astype(np.float32), bias)


class NgramHasher:
    """Extracts hashed word and word-shape n-gram features from texts.

    A shape encodes a word's case, digits and punctuation but not its letters, and flags consecutive
    repeats of a word. Shapes let the model detect low-quality text made of out-of-vocabulary words.
    """

    def __init__(self) -> None:
        self._hashes = WordCache(_hash_word_and_shape, pa.uint64())

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct feature ids of each UTF-8 text, and the per-text offsets."""
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        text_ids = offsets_to_segment_ids(get_offsets(word_lists))[non_empty]
        hashes = self._hashes(word_lists.flatten().view(pa.binary())).to_numpy()[
            non_empty
        ]
        words, shapes = hashes >> 32, hashes << 32
        shapes[1:] += (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])

        key_arrays = []
        for tokens, max_n in ((words, WORD_GRAMS), (shapes, SHAPE_GRAMS)):
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for shift in range(max_n):
                ngrams = splitmix64(ngrams[:-1] ^ tokens[shift:])
                end_text_ids = text_ids[shift:]
                keys = end_text_ids << FEATURE_BITS | (
                    ngrams >> 64 - FEATURE_BITS
                ).astype(np.int64)
                key_arrays.append(
                    _sorted_unique(keys[end_text_ids == text_ids[: len(end_text_ids)]])
                )
        keys = _sorted_unique(np.concatenate(key_arrays))
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
        return (keys & FEATURES - 1).astype(np.int32), offsets


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    settings: QualityTrainingSettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus the hinge loss.

    `vectors` are sparse (feature ids, values) pairs. Each step solves exactly for one example's
    dual variable, clipped to the range [0, cost].
    """
    weights, bias = np.zeros(num_features), 0.0
    duals = np.zeros(len(vectors))
    curvatures = [1.0 + values @ values for _, values in vectors]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)):
            (features, values), sign = vectors[i], signs[i]
            gradient = sign * (weights[features] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), settings.cost)
            if step := sign * (dual - duals[i]):
                weights[features] += step * values
                bias += step
                duals[i] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= settings.tolerance:
            break
    return weights, float(bias)


def _hash_word_and_shape(word: str) -> int:
    """Pack the 32-bit hashes of a word (high bits) and its shape (low bits) into one integer."""
    case_pattern = "A" if word.isupper() else "Aa" if word[:1].isupper() else "a"
    shape = _DIGITS.sub("0", _LETTERS.sub(case_pattern, word))
    return crc32(word.encode()) << 32 | crc32(shape.encode())


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct keys. Sorts `keys` in place to avoid a copy."""
    keys.sort()
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _scaled(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalised per text."""
    values = ratios[features]
    text_ids = offsets_to_segment_ids(offsets)
    norms = np.sqrt(np.bincount(text_ids, np.square(values), len(offsets) - 1))
    return values / np.where(norms > 0, norms, 1).astype(values.dtype)[text_ids]


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad documents."""
    exploded = examples.selectExpr("good", "explode(features) AS feature")
    counts = aggregate(
        exploded, ["feature"], "count_if(good)", "count_if(NOT good)"
    ).toArrow()
    feature_ids, good, bad = (column.to_numpy() for column in counts.columns)
    good, bad = good + smoothing, bad + smoothing
    ratios = np.zeros(FEATURES, np.float32)
    ratios[feature_ids] = np.log(good / good.sum()) - np.log(bad / bad.sum())
    return ratios


def _sample_examples(
    examples: DataFrame, settings: QualityTrainingSettings
) -> pa.Table:
    """Sample up to both size limits: fill each class's quota, then take the lowest `lot` hashes."""
    class_dfs = [examples.filter("good"), examples.filter("NOT good")]
    candidate_dfs = (
        df.select("lot", "n").orderBy("lot").limit(settings.max_examples)
        for df in class_dfs
    )
    candidates = [df.toArrow() for df in candidate_dfs]
    keys, sizes = (column.to_numpy() for column in pa.concat_tables(candidates).columns)
    ranks = np.concatenate([np.arange(len(table)) for table in candidates])
    priorities = np.minimum(ranks, np.ceil(RESERVED_SHARE * settings.max_examples))
    order = np.lexsort((keys, priorities))[: settings.max_examples]
    selected = order[np.cumsum(sizes[order]) <= settings.max_ngrams]
    is_good = selected < len(candidates[0])
    good, bad = map(
        _filter_by_sample_keys,
        class_dfs,
        (keys[selected[is_good]], keys[selected[~is_good]]),
    )
    return good.union(bad).toArrow().sort_by("lot")


def _filter_by_sample_keys(examples: DataFrame, lots: np.ndarray) -> DataFrame:
    """Return the examples matching `lots`, the table's lowest sample keys in ascending order."""
    if not len(lots):
        return examples.limit(0)
    below_cutoff = examples.filter(examples.lot < int(lots[-1]))
    # Duplicate rows share a sample key, so only some of the rows at the cutoff may fit.
    at_cutoff = examples.filter(examples.lot == int(lots[-1])).limit(
        int((lots == lots[-1]).sum())
    )
    return below_cutoff.union(at_cutoff)
