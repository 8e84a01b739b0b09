"""Compressed storage for token ids, with support for reading, counting and searching.

A store is a folder with one Zstandard-compressed Parquet file per shard. Each file has one row:

| Column | Description |
| --- | --- |
| `shard` | Shard id, increasing in `doc_id` order |
| `n_tokens` | Length of the shard's token sequence |
| `doc_ids`, `doc_starts` | Ordered document ids and their start offsets in the sequence |
| `alphabet` | Distinct token ids in the shard, in ascending order |
| `planes`, `directories` | The sequence as a wavelet matrix: bit-planes and their rank counts |
"""

from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gameform.llm.batches import (
    TEXT_BYTES,
    binary_array,
    slice_batches,
    cache_per_worker,
    lengths_to_offsets,
    runs,
)
from gameform.llm.offsets import range_partition, with_offsets
from gameform.llm.vocabulary import (
    encode_by_word,
    load_library_tokenizer,
    build_plain_word_pretokenizer,
    read_definition,
)
from gameform.llm.wavelet import WaveletMatrix
from gameform.llm.words import WordCache
from gameform.operators.joins import broadcast_if_small

SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_starts array<bigint>, "
    "alphabet binary, planes binary, directories binary"
)
MATRIX_COLUMNS = ("alphabet", "planes", "directories")

SHARD_TOKENS = 2 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize each full `text`, append `end_id`, and write the ids in ascending `doc_id` order.

    `folder` must not already exist. Each shard holds about `shard_tokens` tokens, and documents are
    never split. A null or empty text yields only `end_id`. Null ids sort first. Rows with duplicate
    ids are all written, ordered by text hash, and may span several tasks if there are many. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, _build_word_encoder, read_definition(tokenizer_path)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_shard_id = TaskContext.get().partitionId() << 32
        pending, shard_index, n_tokens = [], 0, 0
        for batch in slice_batches(batches, "text"):
            ids, offsets = encode_by_word(batch["text"], get_encoder())
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            shard_indices = (n_tokens + offsets[:-1]) // shard_tokens
            n_tokens += len(ids)
            for start, end in runs(shard_indices):
                if pending and shard_indices[start] != shard_index:
                    yield _build_shard_row(base_shard_id + shard_index, pending)
                    pending = []
                shard_index = shard_indices[start]
                bounds = offsets[start : end + 1]
                doc_ids = batch["doc_id"][start:end].to_pylist()
                pending.append((doc_ids, np.diff(bounds), ids[bounds[0] : bounds[-1]]))
        if pending:
            yield _build_shard_row(base_shard_id + shard_index, pending)

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT_BYTES} AS text",
        f"xxhash64({TEXT_BYTES}) AS text_hash",
    )
    sorted_df = range_partition(texts_df, ["doc_id", "text_hash"])
    writer = sorted_df.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        folder, compression="zstd"
    )
    return TokenStore(spark, folder)


@dataclass(frozen=True)
class Shard:
    """A single token store file, loaded inside a task."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_starts: np.ndarray

    def places(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Map each position in the shard to a document id and an offset within that document."""
        doc_indices = np.searchsorted(self.doc_starts, positions, "right") - 1
        return self.doc_ids.take(doc_indices), positions - self.doc_starts[doc_indices]


@dataclass(frozen=True)
class TokenStore:
    """Reader for the output of `write_tokens`. Positions are zero-based and span all shards."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `ids`.

        `ids` are little-endian unsigned 32-bit integers, as expected by training data loaders.
        """

        def decode_shard(shard: Shard) -> Iterator[list]:
            offsets = np.append(shard.doc_starts, shard.matrix.length)
            ids = binary_array(shard.matrix.decode(), offsets)
            yield [shard.doc_ids, shard.doc_starts, np.diff(offsets), ids]

        schema_ddl = "doc_id bigint, within bigint, n_tokens bigint, ids binary"
        return self._placed(
            _map_shards(self._shards(), decode_shard, schema_ddl)
        ).selectExpr("doc_id", "base + within AS start", "n_tokens", "ids")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id` using rank queries, without decoding."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard) -> Iterator[list]:
            yield [unique_ids, shard.matrix.count(unique_ids)]

        counts_df = _map_shards(
            self._shards(), count_in_shard, "token_id bigint, found bigint"
        )
        return (
            counts_df.groupBy("token_id").sum("found").toDF("token_id", "occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return `position`, `doc_id` and in-document `offset` of each occurrence of `token_id`."""

        def locate_token(shard: Shard) -> Iterator[list]:
            positions = shard.matrix.locate(token_id)
            yield [positions, *shard.places(positions)]

        matches_df = _map_shards(
            self._shards(), locate_token, "within bigint, doc_id bigint, offset bigint"
        )
        return self._placed(matches_df).selectExpr(
            "base + within AS position", "doc_id", "offset"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each `position`, omitting out-of-range positions."""
        requested = np.unique(np.array(positions, np.int64))

        def lookup(shard: Shard, base: int) -> Iterator[list]:
            in_shard = requested[
                (requested >= base) & (requested < base + shard.matrix.length)
            ]
            yield [in_shard, shard.matrix.access(in_shard - base)]

        df = self._placed(self._shards())
        return _map_shards(df, lookup, "position bigint, token_id bigint", "base").drop(
            "shard"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add `base`, the global start position of each row's shard."""
        offsets_df = with_offsets(
            self._shards().select("shard", "n_tokens"), ["shard"], base="n_tokens"
        )
        return df.join(broadcast_if_small(offsets_df.drop("n_tokens")), "shard")


def _build_word_encoder(definition: str) -> WordCache:
    """Build a cached encoder that runs the library tokenizer once per distinct word."""
    tokenizer = load_library_tokenizer(definition)
    pretokenize = build_plain_word_pretokenizer(tokenizer)
    model = tokenizer.model

    def encode_word(word: str) -> bytes:
        if piece := pretokenize(word):
            return array("i", [token.id for token in model.tokenize(piece)]).tobytes()
        return array(
            "i", tokenizer.encode(word, add_special_tokens=False).ids
        ).tobytes()

    return WordCache(encode_word, pa.binary())


def _build_shard_row(
    shard_id: int, chunks: list[tuple[list, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Build a shard's row from chunks of (document ids, document lengths, token ids)."""
    doc_ids, lengths, token_ids = zip(*chunks)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array(
                [[x for chunk in doc_ids for x in chunk]], pa.list_(pa.int64())
            ),
            "doc_starts": [lengths_to_offsets(np.concatenate(lengths))[:-1]],
            **{
                name: [buffer]
                for name, buffer in zip(MATRIX_COLUMNS, matrix.to_bytes())
            },
        }
    )


def _map_shards(
    shards_df: DataFrame,
    func: Callable[..., Iterator[list]],
    schema_ddl: str,
    *arg_columns: str,
) -> DataFrame:
    """Apply `func` to each shard and its `arg_columns` values, appending a `shard` column."""
    schema = StructType.fromDDL(f"{schema_ddl}, shard bigint")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                buffers = (row[name].as_buffer() for name in MATRIX_COLUMNS)
                matrix = WaveletMatrix.from_bytes(row["n_tokens"].as_py(), *buffers)
                shard = Shard(
                    matrix, row["doc_ids"].values, row["doc_starts"].values.to_numpy()
                )
                for arrays in func(shard, *(row[name].as_py() for name in arg_columns)):
                    shard_ids = pa.repeat(row["shard"], len(arrays[0]))
                    yield pa.record_batch([*arrays, shard_ids], names=schema.names)

    return shards_df.mapInArrow(map_batches, schema)
