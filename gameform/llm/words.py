"""Cache expensive computations so they run once per distinct word rather than per occurrence."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gameform.llm.batches import get_value_bytes, get_offsets

MAX_CACHE_BYTES = 40 << 20

# Hash table sizing. Each word has two candidate slots.
BYTES_PER_SLOT = 20
MIN_SLOTS = 1 << 12


class WordCache:
    """Memoizes `compute` over arrays of words, storing the results in flat buffers.

    `compute` maps a string to a value of the Arrow type `kind`, which must be binary or fixed-width.
    A full cache retains only the words from the latest call, and hash collisions may evict entries.
    Both cause recomputation but never change a result.
    """

    def __init__(
        self,
        compute: Callable[[str], object],
        kind: pa.DataType,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._kind = kind
        self._max_bytes = max_bytes
        self._raw_kind = kind if kind == pa.binary() else pa.binary(kind.byte_width)
        self._slots = np.zeros(max(MIN_SLOTS, max_bytes // BYTES_PER_SLOT), np.int32)
        self._clear()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of the UTF-8 `words`. Invalid bytes decode to U+FFFD."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary())
        word_bytes = distinct.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_bytes), np.int64, len(word_bytes))
        candidate_slots = np.array([hashes, hashes >> 32]) % len(self._slots)
        key_indices = np.zeros(len(distinct), np.int32)
        for stored_indices in self._slots[candidate_slots]:
            is_hit = pc.equal(self._values(stored_indices), distinct).to_numpy(
                zero_copy_only=False
            )
            key_indices = np.maximum(key_indices, stored_indices * is_hit)

        misses = np.flatnonzero(key_indices == 0)
        computed = [
            self._compute(word.decode(errors="replace")) for word in word_bytes[misses]
        ]
        computed = pa.array(computed, self._kind).view(self._raw_kind).cast(pa.binary())
        key_indices[misses] = self._add(
            distinct.take(misses), computed, candidate_slots[:, misses]
        )
        results = self._values(key_indices + 1)
        if len(self._data) + 4 * len(self._offsets) > self._max_bytes:
            self._clear()
            self._add(distinct, results, candidate_slots)
        return results.cast(self._raw_kind).view(self._kind).take(encoded.indices)

    def _clear(self) -> None:
        """Reset the cache, leaving only the sentinel at index 0 that empty slots point to."""
        self._data, self._offsets = bytearray(), array("i", [0, 0])
        self._slots[:] = 0

    def _add(
        self, words: pa.Array, results: pa.Array, candidate_slots: np.ndarray
    ) -> np.ndarray:
        """Append each word followed by its result, and return the words' indices."""
        key_indices = len(self._offsets) - 1 + 2 * np.arange(len(words))
        interleaved_order = np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
        values = pa.concat_arrays([words, results]).take(interleaved_order)
        end_offsets = len(self._data) + get_offsets(values)[1:]
        self._offsets.frombytes(end_offsets.astype(np.int32).tobytes())
        self._data += get_value_bytes(values).tobytes()
        primary, secondary = candidate_slots
        self._slots[np.where(self._slots[primary] == 0, primary, secondary)] = (
            key_indices
        )
        return key_indices

    def _values(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            indices
        )
