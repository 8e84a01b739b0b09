"""Language identification that combines text, markup and host evidence using Bayes' rule.

    P(language | evidence) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The other factors are
estimated from the corpus, using each document's text-only posterior as a soft vote. The host prior
is smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards corpus.
The text likelihood dominates for long texts; the other factors resolve short and ambiguous ones.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.llm.batches import (
    get_value_bytes,
    slice_batches,
    list_array,
    map_texts,
    get_offsets,
    cache_per_worker,
)
from gameform.llm.rows import key_documents, row_key
from gameform.llm.web import extract_domain, extract_suffix
from gameform.operators.frames import aggregate, create_small_dataframe
from gameform.operators.joins import broadcast_if_small, skew_join
from gameform.sources.scratch import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Trigrams are hashed into buckets, so a model takes 256 KB per language and 64 MB at most.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256

# Fraction of a language's trigrams modelled as uniform noise, such as names and quotations.
NOISE_RATE = 0.02

# Prior probability that a text is in none of the model's languages.
OTHER_LANGUAGE_PRIOR = 0.01

# Votes are summed as fixed-point integers at this scale, so results do not depend on row order.
VOTE_SCALE = 1 << 20

_PADDED_TEXT = "binary(concat(' ', coalesce(text, ''), ' '))"


@dataclass(frozen=True)
class TextModel:
    """Per-language log odds of each trigram bucket, relative to a uniform distribution."""

    languages: list[str]
    log_odds: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("language")
        log_odds = _to_matrix(table["log_odds"].combine_chunks(), BUCKETS)
        return cls(table["language"].to_pylist(), log_odds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory, for reuse on unlabelled corpora."""
        rows = zip(self.languages, self.log_odds)
        create_small_dataframe(
            spark, rows, "language string, log_odds array<float>"
        ).write.parquet(path)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram count and per-language log odds of each padded text."""
        buckets, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        non_empty = np.flatnonzero(counts)
        for language_index, log_odds in enumerate(self.log_odds):
            trigram_log_odds = log_odds.take(buckets)
            sums[non_empty, language_index] = np.add.reduceat(
                trigram_log_odds, offsets[non_empty], dtype=float
            )
        # Trigrams overlap, so each byte has been counted three times.
        return counts, sums / 3


@dataclass(frozen=True)
class FusionSettings:
    """Settings for combining text, markup and host evidence.

    `smoothing` is the weight, in pseudo-votes, of the parent level's prior. `markup_trust` is the
    prior probability that a declared language is correct. A document is undetermined if the
    posterior of its most likely language is below `min_confidence`.
    """

    smoothing: float = 10.0
    markup_trust: float = 0.9
    min_confidence: float = 0.7


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a trigram model on each row's full `text` and `lang` label, skipping unlabelled rows."""
    labelled_df = docs.filter(f"lang NOT IN ('', '{UNDETERMINED}')")
    language_rows = (
        labelled_df.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = [language for (language,) in language_rows]

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            buckets, offsets = _hash_trigrams(batch["text"])
            flat_indexes = (
                np.repeat(batch["language"].to_numpy() * BUCKETS, np.diff(offsets))
                + buckets
            )
            counts += np.bincount(flat_indexes, minlength=len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    language_index = F.array_position(_names(languages), F.col("lang")) - 1
    texts_df = labelled_df.select(
        language_index.alias("language"), F.expr(_PADDED_TEXT).alias("text")
    )
    totals = aggregate(
        texts_df.mapInArrow(count_trigrams, "cell bigint, n bigint"), ["cell"], "sum(n)"
    ).toArrow()
    counts = np.zeros((len(languages), BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    return TextModel(
        languages,
        np.log((1 - NOISE_RATE) * BUCKETS * frequencies + NOISE_RATE).astype(
            np.float32
        ),
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    host: str = "NULL",
    declared_language: str = "NULL",
    passthrough_cols: Sequence[str] = ("doc_id",),
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return each row's `passthrough_cols`, predicted `language` and top-language `confidence`.

    `host` and `declared_language` are SQL expressions for a document's host name and the language
    code in its markup; `web.parse_pages` provides both. Null or unknown codes are ignored, and rows
    without a host are grouped as one host. `text_language` is predicted from the full `text` alone.

    The language is 'und' if the confidence is too low, as for a text in none of the model's
    languages. It is 'und' with confidence 0 for a text that is null, empty or without letters, and
    for any text if the model has no languages. Ties are broken by language code order. Duplicate
    rows each vote and are each returned. Empty input returns no rows.
    """
    if not model.languages:
        undetermined_sql = f"'{UNDETERMINED}'"
        return docs.selectExpr(
            *passthrough_cols,
            f"{undetermined_sql} AS language",
            "0D AS confidence",
            f"{undetermined_sql} AS text_language",
        )
    evidence_df = materialize(
        _compute_text_evidence(docs, model, host, declared_language, passthrough_cols),
        "text-evidence",
    )
    num_languages = len(model.languages)
    votes_by_tag = dict(
        aggregate(evidence_df, ["tag"], _sum_votes(num_languages)).collect()
    )
    tag_votes = (
        np.array(
            [
                votes_by_tag.get(tag, [0] * num_languages)
                for tag in range(num_languages + 1)
            ]
        )
        / VOTE_SCALE
    )
    corpus_prior = _normalize_counts(tag_votes.sum(axis=0) + 1)
    tag_likelihoods = _estimate_tag_likelihoods(tag_votes[1:], settings)

    @F.arrow_udf("best int, confidence double, by_text int")
    def fuse_evidence(
        log_odds: pa.Array, tags: pa.Array, *level_votes: pa.Array
    ) -> pa.Array:
        prior = corpus_prior
        votes = [_to_matrix(level, num_languages) / VOTE_SCALE for level in level_votes]
        # Subtract the child level's votes at each step to avoid double counting. The last level is
        # the document itself, so its own vote is excluded from its prior.
        for parent_votes, child_votes in zip(votes, votes[1:]):
            prior = _normalize_counts(
                parent_votes - child_votes + settings.smoothing * prior
            )
        text_log_odds = _to_matrix(log_odds, num_languages)
        posterior = _compute_posterior(
            text_log_odds, _normalize_counts(prior * tag_likelihoods[tags.to_numpy()])
        )
        best, best_by_text = np.array(
            [posterior.argmax(axis=1), text_log_odds.argmax(axis=1)], np.int32
        )
        predictions = {
            "best": best,
            "confidence": posterior.max(axis=1),
            "by_text": best_by_text,
        }
        return pa.record_batch(predictions).to_struct_array()

    def to_language_code(index_col: str, condition: str) -> Column:
        code = _names(model.languages)[F.col(index_col)]
        return F.when(F.expr(f"trigrams > 0 AND {condition}"), code).otherwise(
            UNDETERMINED
        )

    vote_cols = "suffix_votes", "domain_votes", "host_votes", "votes"
    joined_df = skew_join(
        evidence_df,
        _aggregate_host_votes(evidence_df, num_languages),
        ["host"],
        spread_by="carried",
    )
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a downstream
    # filter, which would need a second Python worker per task.
    prediction = fuse_evidence.asNondeterministic()("log_odds", "tag", *vote_cols)
    return joined_df.withColumn("fused", prediction).select(
        "carried.*",
        to_language_code(
            "fused.best", f"fused.confidence >= {settings.min_confidence}"
        ).alias("language"),
        F.expr("IF(trigrams > 0, fused.confidence, 0) AS confidence"),
        to_language_code("fused.by_text", "array_max(log_odds) > 0").alias(
            "text_language"
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    host: str = "NULL",
    declared_language: str = "NULL",
    settings: FusionSettings = FusionSettings(),
    fill: str | None = None,
) -> DataFrame:
    """Return the full rows whose predicted language is in `wanted` (default: all model languages).

    If `fill` names a column, its null, empty and 'und' values are replaced with the prediction.
    Texts that are null or have no letters are dropped. Null ids are allowed, duplicate rows are
    kept or dropped together, and empty input returns no rows. Dropped row counts are logged.
    Raises `ValueError` if `wanted` contains a language that the model does not support.
    """
    wanted = list(model.languages if wanted is None else wanted)
    if unsupported := set(wanted) - {*model.languages, UNDETERMINED}:
        raise ValueError(
            f"the model knows {model.languages}, but not {sorted(unsupported)}"
        )
    join_key = row_key(
        "text",
        "'host'",
        f"string({host})",
        "'declared'",
        f"string({declared_language})",
    )
    passthrough_cols = [
        f"{join_key} AS key",
        f"{_is_blank(fill) if fill else 'false'} AS is_blank",
    ]
    predictions_df = identify_languages(
        docs, model, host, declared_language, passthrough_cols, settings
    )
    predictions_df = predictions_df.withColumn("goes", ~F.col("language").isin(wanted))
    # Most rows are unchanged, so only join back the predictions for rows to drop or fill.
    changes_df = (
        predictions_df.filter("goes OR is_blank")
        .groupBy("key", "language", "goes")
        .count()
    )
    changes_df = materialize(changes_df, "verdicts")
    dropped_counts = dict(
        aggregate(changes_df.filter("goes"), ["language"], "sum(count)").collect()
    )
    log.log(
        logging.WARNING if dropped_counts else logging.INFO,
        "keeping %s; rows that go: %s",
        wanted,
        dropped_counts,
    )

    joined_df = key_documents(docs, join_key).join(
        broadcast_if_small(changes_df), "key", "left"
    )
    filtered_df = joined_df.filter("goes IS NOT TRUE")
    if fill:
        filled_language = F.expr(
            f"IF({_is_blank(f'doc.{fill}')}, language, doc.{fill})"
        )
        filtered_df = filtered_df.withColumn(
            "doc", F.col("doc").withField(fill, filled_language)
        )
    return filtered_df.select("doc.*")


def _is_blank(language_col: str) -> str:
    return f"coalesce({language_col}, '') IN ('', '{UNDETERMINED}')"


def _compute_text_evidence(
    docs: DataFrame,
    model: TextModel,
    host: str,
    declared_language: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Replace each row's text with its `log_odds`, `votes` and 1-based declared language `tag`."""
    get_model = cache_per_worker(
        docs.sparkSession, TextModel, model.languages, model.log_odds
    )
    num_languages = len(model.languages)

    def score_texts(texts: pa.Array) -> list:
        trigram_counts, log_odds = get_model().log_likelihoods(texts)
        votes = (
            VOTE_SCALE
            * _compute_posterior(log_odds, 1 / num_languages)
            * (trigram_counts > 0)[:, None]
        ).astype(np.int64)
        offsets = num_languages * np.arange(len(texts) + 1)
        return [
            trigram_counts,
            list_array(log_odds.ravel(), offsets),
            list_array(votes.ravel(), offsets),
        ]

    tag = F.array_position(
        _names(model.languages), F.expr(f"string({declared_language})")
    )
    input_df = docs.select(
        F.expr(f"struct({', '.join(passthrough_cols)}) AS carried"),
        F.expr(f"coalesce(string({host}), '') AS host"),
        F.coalesce(tag, F.lit(0)).alias("tag"),
        "text",
    )
    output_schema = "trigrams bigint, log_odds array<double>, votes array<bigint>"
    return map_texts(
        input_df, score_texts, output_schema, ["carried", "host", "tag"], _PADDED_TEXT
    )


def _aggregate_host_votes(evidence_df: DataFrame, num_languages: int) -> DataFrame:
    """Return the host-, domain- and suffix-level vote totals for each host."""
    hosts_df = aggregate(
        evidence_df, ["host"], f"{_sum_votes(num_languages)} AS votes"
    ).selectExpr(
        "*",
        f"{extract_domain('host')} AS domain",
        f"{extract_suffix('host')} AS suffix",
    )
    hosts_df = materialize(hosts_df, "hosts")
    domains_df = aggregate(
        hosts_df, ["suffix", "domain"], f"{_sum_votes(num_languages)} AS domain_votes"
    )
    suffixes_df = aggregate(
        hosts_df, ["suffix"], f"{_sum_votes(num_languages)} AS suffix_votes"
    )
    parent_votes_df = skew_join(domains_df, suffixes_df, ["suffix"], spread_by="domain")
    return skew_join(
        hosts_df, parent_votes_df, ["suffix", "domain"], spread_by="host"
    ).selectExpr("host", "suffix_votes", "domain_votes", "votes AS host_votes")


def _estimate_tag_likelihoods(
    votes: np.ndarray, settings: FusionSettings
) -> np.ndarray:
    """Estimate P(tag | language) from per-tag votes, one row per tag. Tag 0 is uninformative."""
    num_languages = len(votes)
    prior = (
        settings.markup_trust * np.eye(num_languages)
        + (1 - settings.markup_trust) / num_languages
    )
    return np.vstack(
        [
            np.ones(num_languages),
            _normalize_counts(votes.T + settings.smoothing * prior).T,
        ]
    )


def _compute_posterior(log_odds: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    """Return each language's posterior. The remaining mass is for languages outside the model."""
    log_joint = log_odds + np.log((1 - OTHER_LANGUAGE_PRIOR) * prior)
    log_evidence = np.logaddexp.reduce(
        log_joint, axis=1, keepdims=True, initial=np.log(OTHER_LANGUAGE_PRIOR)
    )
    return np.exp(log_joint - log_evidence)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of letter-centred trigrams and each padded text's offset into them.

    ASCII letters are lowercased, other ASCII characters become spaces, and all other bytes count
    as letters.
    """
    case_fold_table = bytes(
        b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
    ).lower()
    data = np.frombuffer(
        get_value_bytes(texts).tobytes().translate(case_fold_table), np.uint8
    ).astype(np.uint32)
    starts = np.flatnonzero(data[1:-1] != ord(" "))
    packed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).take(starts)
    # Fibonacci hashing: multiply by 2**32 over the golden ratio and keep the top bits.
    buckets = packed * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(starts, get_offsets(texts))


def _sum_votes(num_languages: int) -> str:
    return (
        f"array({', '.join(f'sum(votes[{index}])' for index in range(num_languages))})"
    )


def _names(languages: list[str]) -> Column:
    return F.lit(languages).cast("array<string>")


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
