"""Product quantization: compress vectors to one byte per subvector.

Each vector is split into equal-sized subvectors, and each is replaced by the index of the nearest
centroid in its subspace's codebook. Codebooks are trained on all rows with Lloyd's algorithm
(k-means). All arithmetic uses integers, so results do not depend on row order or partitioning.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gameform.llm.batches import binary_array, get_value_bytes, list_array, get_offsets
from gameform.llm.equal_average import nearest_entries
from gameform.operators.frames import aggregate, create_small_dataframe

# A centroid index must fit in one byte.
MAX_ENTRIES = 256

LONG_LIMIT = 2**63


def quantize_vectors(
    df: DataFrame, scale: int, carry: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Quantize each `embedding` component x to floor(`scale` * x), keeping the `carry` columns.

    Rows are dropped if the vector is null or has a null or non-finite component. Values outside
    the 64-bit range are clamped.
    """
    finite_df = df.filter("forall(embedding, x -> abs(double(x)) < double('inf'))")
    quantize_expr = (
        f"transform(embedding, x -> floor({scale} * double(x))) AS embedding"
    )
    return finite_df.selectExpr(*carry, quantize_expr)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in `entries` with shape (subspace, centroid, component)."""

    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`."""
        shape, components = spark.read.parquet(path).first()
        return cls(np.array(components, np.int64).reshape(shape))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new folder."""
        row = (self.entries.shape, self.entries.ravel())
        create_small_dataframe(
            spark, [row], "shape array<int>, components array<bigint>"
        ).write.parquet(path)

    def sha256(self) -> str:
        """Return a checksum that identifies which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def encode(
        self, vectors: DataFrame, carry: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode integer vectors, returning the `carry` columns, `code` and squared `error`.

        A code has one byte per subvector. `error` is null if it overflows 64 bits. Short vectors
        are zero-padded, and a vector too long for the codebooks fails the job.
        """
        df = vectors.select(*carry, "embedding")
        schema = StructType(
            [*df.schema[:-1], *StructType.fromDDL("code binary, error bigint")]
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *passthrough, embeddings = batch.columns
                nearest = list(
                    map(nearest_entries, *self._parts_and_entries(embeddings))
                )
                indices = np.column_stack(
                    [result.indexes for result in nearest]
                ).astype(np.uint8)
                codes = binary_array(
                    indices.ravel(), np.arange(len(batch) + 1) * len(nearest)
                )
                errors = sum(result.distances for result in nearest)
                errors = pa.array(errors, pa.int64(), mask=errors >= LONG_LIMIT)
                yield pa.record_batch([*passthrough, codes, errors], names=schema.names)

        return df.mapInArrow(encode_batches, schema)

    def decode(self, codes: DataFrame, carry: Sequence[str] = ("vec_id",)) -> DataFrame:
        """Reconstruct an integer `embedding` from each `code`, keeping the `carry` columns.

        A null code decodes to a null vector. A code with the wrong length or an out-of-range
        centroid index fails the job.
        """
        df = codes.select(*carry, "code")
        schema = StructType(
            [*df.schema[:-1], *StructType.fromDDL("embedding array<bigint>")]
        )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *passthrough, code = batch.columns
                yield pa.record_batch(
                    [*passthrough, self._vectors_of(code)], names=schema.names
                )

        return df.mapInArrow(decode_batches, schema)

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Return codebooks with each centroid set to the floored mean of its assigned subvectors.

        Unused centroids are unchanged. Each task emits only partial sums and counts, which are
        about the size of the codebooks.
        """
        parts, n_centroids, sub_dim = self.entries.shape
        shape = (parts, n_centroids, sub_dim + 1)

        def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            for batch in batches:
                for total, points, centroids in zip(
                    totals, *self._parts_and_entries(batch[0])
                ):
                    with_counts = np.column_stack(
                        [points, np.ones(len(points), points.dtype)]
                    )
                    sums = np.zeros(total.shape, points.dtype)
                    np.add.at(
                        sums, nearest_entries(points, centroids).indexes, with_counts
                    )
                    total += sums
            decimal_totals = pa.array(totals.ravel().tolist(), pa.decimal128(28))
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "total": decimal_totals}
            )

        partials_df = vectors.select("embedding").mapInArrow(
            sum_clusters, "cell bigint, total decimal(28)"
        )
        cell_totals = sorted(aggregate(partials_df, ["cell"], "sum(total)").collect())
        totals = np.array([int(total) for _, total in cell_totals], object).reshape(
            shape
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64)
        return Codebooks(np.where(counts > 0, means, self.entries))

    def _vectors_of(self, codes: pa.Array) -> pa.Array:
        parts, n_centroids, sub_dim = self.entries.shape
        non_null_codes = codes.drop_null()
        indices = get_value_bytes(non_null_codes)
        offsets = get_offsets(non_null_codes)
        if (np.diff(offsets) != parts).any() or (indices >= n_centroids).any():
            raise ValueError(
                f"the codebooks take codes of {parts} indexes below {n_centroids}"
            )
        components = self.entries[np.arange(parts), indices.reshape(-1, parts)]
        is_null = codes.is_null().to_numpy(zero_copy_only=False)
        row_indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        return list_array(components.ravel(), offsets * sub_dim).take(row_indices)

    def _parts_and_entries(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return subvectors and centroids by subspace.

        Both use Python integers if a distance could overflow 64 bits.
        """
        parts, _, sub_dim = self.entries.shape
        points = _split_subvectors(vectors, parts, sub_dim)
        max_abs = max(
            np.abs(arr.astype(float)).max(initial=0) for arr in (points, self.entries)
        )
        dtype = (
            np.int64 if parts * (2 * max_abs * sub_dim) ** 2 < LONG_LIMIT else object
        )
        return points.astype(dtype), self.entries.astype(dtype)


def train_codebooks(
    vectors: DataFrame, parts: int, entries: int, iterations: int
) -> Codebooks:
    """Train codebooks on `quantize_vectors` output. Materialize it first: each iteration reads it.

    Centroids are seeded from the rows with the smallest `vec_id`, with nulls last and ties broken
    by vector. With fewer rows than `entries`, each codebook has one centroid per row, or none for
    empty input. Duplicate rows all count. Vectors are zero-padded to the smallest multiple of
    `parts` that fits the longest, so an empty vector becomes a zero vector.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"a code needs at least one part, and 1 to {MAX_ENTRIES} entries"
        )
    seeds_df = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
    seeds = seeds_df.select("embedding").toArrow()[0].combine_chunks()
    if not len(seeds):
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    (max_dim,) = vectors.selectExpr("max(size(embedding))").first()
    codebooks = Codebooks(_split_subvectors(seeds, parts, -(-max_dim // parts)))
    for _ in range(iterations):
        codebooks = codebooks.refined(vectors)
    return codebooks


def _split_subvectors(vectors: pa.Array, parts: int, sub_dim: int) -> np.ndarray:
    """Zero-pad the vectors and split them into an array of shape (subspace, row, component)."""
    lengths = np.diff(get_offsets(vectors))
    if lengths.max(initial=0) > parts * sub_dim:
        raise ValueError(
            f"the codebooks take vectors of at most {parts * sub_dim} components"
        )
    padded = np.zeros((len(vectors), parts * sub_dim), np.int64)
    padded[np.arange(parts * sub_dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded.reshape(len(vectors), parts, sub_dim).transpose(1, 0, 2)
