"""Count BPE tokens without materializing the encoded text."""

from array import array
from collections.abc import Iterable, MutableSequence
from heapq import heappop, heappush, heapreplace
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameform.llm.batches import (
    map_texts,
    get_offsets,
    cache_per_worker,
    lengths_to_offsets,
)
from gameform.llm.piece_vocabulary import SPACE, PieceVocabulary
from gameform.llm.vocabulary import Vocabulary, read_definition
from gameform.llm.words import WordCache

Merges = dict[tuple[int, int], tuple[float, int]]

# Tombstone for a symbol that has been merged into its left neighbour.
GONE = -1

# Words with more symbols than this use typed arrays, which are slower but far smaller than lists.
SHORT_WORD = 1 << 14


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for the full `text` of every row in `docs`.

    The tokenizer is a SentencePiece `.model` file or a `tokenizers` JSON file. Counts match that
    library's encoding without added special tokens, truncation or padding. A special token in the
    input is plain text to SentencePiece and a single token to `tokenizers`. Null and empty texts
    have zero bytes and tokens. Null ids and duplicate rows are preserved, and empty input returns
    no rows. No shuffle is needed. Each word is merged in full, using memory linear in its length.
    """
    read_tokenizer = (
        read_piece_model if tokenizer_path.endswith(".model") else read_definition
    )
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, read_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(get_offsets(texts)), get_counter().count(texts)]

    return map_texts(docs, count_batch, "n_bytes bigint, n_tokens bigint")


def read_piece_model(path: str) -> bytes:
    """Read a SentencePiece model file, raising `ValueError` unless it is a plain BPE model.

    The library does not expose the model type, so counts are validated on its own vocabulary.
    """
    model = Path(path).read_bytes()
    vocabulary = PieceVocabulary(model)
    texts = [token.replace(SPACE, " ") for token in vocabulary.ids]
    expected = [len(ids) for ids in vocabulary.library.encode(texts, num_threads=1)]
    if TokenCounter(model).count(pa.array(texts, pa.binary())).tolist() != expected:
        raise ValueError(
            "unsupported SentencePiece model: it does not just merge pairs"
        )
    return model


class TokenCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges.

    `definition` is the text of a `tokenizers` file or the bytes of a SentencePiece model.
    """

    def __init__(self, definition: str | bytes) -> None:
        vocabulary = (Vocabulary if isinstance(definition, str) else PieceVocabulary)(
            definition
        )

        def count_word_tokens(word: str) -> int:
            pieces = vocabulary.pieces(word)
            return sum(
                len(symbols) - merge(symbols, vocabulary.merges) for symbols in pieces
            )

        self._words = vocabulary.words
        self._counts = WordCache(count_word_tokens, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        words, offsets = self._words(texts)
        return np.diff(lengths_to_offsets(self._counts(words).to_numpy())[offsets])


def merge(symbols: MutableSequence[int], merges: Merges) -> int:
    """Apply BPE merges in place, lowest rank then leftmost first, and return the merge count.

    Symbols form a doubly linked list, and a heap holds the candidate pairs. Stale heap entries are
    skipped when popped (lazy deletion), so n symbols take O(n log n).
    """
    n_symbols = len(symbols)
    next_pos = range(1, n_symbols + 1)
    prev_pos = range(-1, n_symbols)
    pairs = (
        (rule[0], pos)
        for pos, rule in enumerate(map(merges.get, pairwise(symbols)))
        if rule
    )
    if n_symbols <= SHORT_WORD:
        next_pos = list(next_pos)
        prev_pos = list(prev_pos)
        heap, push, pop = sorted(pairs), heappush, heappop
    else:
        next_pos = array("i", next_pos)
        prev_pos = array("i", prev_pos)
        heap = PackedHeap(pairs)
        push = PackedHeap.push
        pop = PackedHeap.pop
    n_merges = 0
    while heap:
        rank, pos = pop(heap)
        neighbour = next_pos[pos]
        rule = neighbour < n_symbols and merges.get((symbols[pos], symbols[neighbour]))
        if not rule or rule[0] != rank:
            continue
        symbol = rule[1]
        symbols[pos], symbols[neighbour] = symbol, GONE
        left, right = prev_pos[pos], next_pos[neighbour]
        next_pos[pos], prev_pos[right] = right, pos
        n_merges += 1
        if left >= 0 and (rule := merges.get((symbols[left], symbol))):
            push(heap, (rule[0], left))
        if right < n_symbols and (rule := merges.get((symbol, symbols[right]))):
            push(heap, (rule[0], pos))
    return n_merges


class PackedHeap:
    """A min-heap of (rank, position) pairs that uses four bytes per entry.

    Positions are buffered in a typed array per rank, which is sorted when it reaches the top.
    The underlying heap holds only the head of each array, with -1 marking an unsorted array.
    """

    def __init__(self, entries: Iterable[tuple[float, int]]) -> None:
        self._heads = []
        self._unsorted = {}
        self._serials = count()
        for entry in entries:
            self.push(entry)

    def __bool__(self) -> bool:
        return bool(self._heads)

    def push(self, entry: tuple[float, int]) -> None:
        """Add an entry."""
        rank, pos = entry
        if rank not in self._unsorted:
            self._unsorted[rank] = positions = array("i")
            heappush(self._heads, (rank, -1, next(self._serials), iter(positions)))
        self._unsorted[rank].append(pos)

    def pop(self) -> tuple[float, int]:
        """Remove and return the smallest entry."""
        pos = -1
        while pos < 0:
            rank, pos, serial, remaining = self._heads[0]
            if pos < 0:
                np.frombuffer(self._unsorted.pop(rank), np.intc).sort()
            if (next_pos := next(remaining, None)) is None:
                heappop(self._heads)
            else:
                heapreplace(self._heads, (rank, next_pos, serial, remaining))
        return rank, pos
