"""Character-level BPE vocabularies with byte fallback, read from SentencePiece `.model` files."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gameform.llm.batches import get_value_bytes
from gameform.llm.vocabulary import split_into_words

# SentencePiece's whitespace marker.
SPACE = "▁"

_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE}]{SPACE}")


class PieceVocabulary:
    """The tokens, merge rules and initial BPE symbols of a SentencePiece model.

    The model has no explicit merge list: any two tokens whose concatenation is also a token can
    merge, highest score first. Normalisation is delegated to SentencePiece. Raises `ValueError` for
    a model without byte fallback, or with tokens that span words.
    """

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(token_id): token_id
            for token_id in range(processor.get_piece_size())
            if not any(check(token_id) for check in reserved_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x100)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("unsupported SentencePiece model: it has no byte fallback")
        if any(map(_CROSS_WORD_PATTERN.search, self.ids)):
            raise ValueError("unsupported SentencePiece model: its tokens span words")

        # Map each mergeable pair of token ids to its rank and merged token id.
        self.merges = {
            (self.ids[token[:split_at]], self.ids[token[split_at:]]): (
                -processor.get_score(token_id),
                token_id,
            )
            for token, token_id in self.ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in self.ids and token[split_at:] in self.ids
        }

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised words of UTF-8 texts, with leading spaces, and each text's offset."""
        texts = pa.array(map(self.library.normalize, texts.to_pylist()), pa.binary())
        data, (first, second, third) = get_value_bytes(texts), SPACE.encode()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-3] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        return split_into_words(texts, is_boundary)

    def pieces(self, word: str) -> Iterator[list[int]]:
        """Yield a normalised word as one list of character ids, with byte fallback for unknowns."""
        symbols = []
        for character in word:
            if character in self.ids:
                symbols.append(self.ids[character])
            else:
                symbols += (self._byte_ids[byte] for byte in character.encode())
        yield symbols
