"""BPE encoding that splits text at guaranteed token boundaries, and decoding.

Two adjacent bytes can only merge into one token if they are adjacent in some vocabulary token.
Every other pair is a guaranteed boundary, so the fragments between boundaries are merged
independently and their ids concatenated. Fragments are shorter than words and repeat more often.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gameform.llm.batches import (
    list_array,
    map_texts,
    get_offsets,
    cache_per_worker,
    lengths_to_offsets,
)
from gameform.llm.token_counts import GONE, merge
from gameform.llm.vocabulary import (
    Vocabulary,
    build_symbol_to_byte_map,
    encode_by_word,
    read_definition,
)
from gameform.llm.words import WordCache

# Limits for the per-worker fragment cache: number of entries, and symbols per fragment.
MAX_CACHED_FRAGMENTS = 8192
MAX_CACHED_LENGTH = 16


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full `text` of each row in `docs`, returning `doc_id` and `token_ids`.

    Ids match the tokenizer's output with no added tokens, truncation or padding. Null or empty text
    yields no tokens. Null ids and duplicate rows are preserved, and empty input returns no rows.
    No shuffle is needed. Long words are encoded in full, using memory linear in their length.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, read_definition(tokenizer_path)
    )
    return map_texts(
        docs, lambda texts: [get_codec().encode(texts)], "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, returning `doc_id` and `decoded`.

    Null and unknown ids are skipped. A null list decodes to "", and empty input returns no rows.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, Codec, read_definition(tokenizer_path)
    )
    ids_expr = "CAST(coalesce(token_ids, array()) AS array<bigint>)"
    return map_texts(
        encoded_df,
        lambda id_lists: [get_codec().decode(id_lists)],
        "decoded string",
        text=ids_expr,
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, returning the token ids and the text a model would see.

    Edge cases and empty input are handled as in `encode` and `decode`.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, read_definition(tokenizer_path)
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = get_codec().encode(texts)
        return [token_ids, get_codec().decode(token_ids)]

    return map_texts(docs, encode_and_decode, "token_ids array<int>, decoded string")


class FragmentEncoder:
    """Encodes text by splitting at guaranteed boundaries and merging each fragment separately."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        def encode_fragment(fragment: tuple[int, ...]) -> bytes:
            symbols = list(fragment)
            merge(symbols, vocabulary.merges)
            return array("i", filter(GONE.__ne__, symbols)).tobytes()

        self._vocabulary = vocabulary
        self._inner_pairs = _inner_pairs(vocabulary)
        self._merged = encode_fragment
        self._remembered = lru_cache(MAX_CACHED_FRAGMENTS)(encode_fragment)

    def fragments(self, text: str) -> Iterator[tuple[int, ...]]:
        """Yield the sequences of base symbols between guaranteed token boundaries."""
        for symbols in self._vocabulary.pieces(text):
            start = 0
            for end, pair in enumerate(pairwise(symbols), 1):
                if pair not in self._inner_pairs:
                    yield tuple(symbols[start:end])
                    start = end
            yield tuple(symbols[start:])

    def packed_ids(self, text: str) -> bytes:
        """Return the token ids of `text`, packed as 32-bit integers."""
        return b"".join(
            (self._remembered if len(fragment) <= MAX_CACHED_LENGTH else self._merged)(
                fragment
            )
            for fragment in self.fragments(text)
        )


class Codec:
    """Encodes and decodes Arrow arrays with one vocabulary."""

    def __init__(self, definition: str) -> None:
        vocabulary = Vocabulary(definition)
        encoder = FragmentEncoder(vocabulary)
        self._packed_ids = WordCache(encoder.packed_ids, pa.binary())
        self._spellings = _spellings(vocabulary)
        # If the tokenizer defines no decoder, tokens are output verbatim, separated by spaces.
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        return list_array(*encode_by_word(texts, self._packed_ids))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = get_offsets(id_lists)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        texts = pc.binary_join(list_array(tokens.drop_null(), offsets), self._separator)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(text.decode(errors="replace") for text in texts.to_pylist())


def _inner_pairs(vocabulary: Vocabulary) -> set[tuple[int, int]]:
    """Return all pairs of base symbols that are adjacent in at least one token."""
    pairs = set()
    for token in vocabulary.ids:
        stem = token.removesuffix(vocabulary.word_end) or token
        pairs.update(pairwise(vocabulary.symbols(stem, token[len(stem) :])))
    return pairs


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup array from token id to decoded bytes, with null for unassigned ids."""
    symbol_to_byte = build_symbol_to_byte_map()
    token_to_id = vocabulary.ids | vocabulary.specials
    id_to_bytes: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_byte_level = vocabulary.decodes_bytes and all(
            symbol in symbol_to_byte for symbol in token
        )
        id_to_bytes[token_id] = (
            bytes(map(symbol_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())
