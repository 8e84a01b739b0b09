"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gameform.llm.batches import binary_array, get_value_bytes, get_offsets
from gameform.llm.words import WordCache

# The split pattern of word-level vocabularies: contractions, letter runs, digits, symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Preprocessing configurations for which `split_words` is known to preserve tokenization.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_KEEP_MATCHES = {"type": "Split", "behavior": "Removed", "invert": True}
_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        _KEEP_MATCHES | {"pattern": {"Regex": _WORD_PATTERN}},
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_MODEL_OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges")
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# UTF-8 encodings of non-ASCII whitespace, packed as integers. U+3000 is the highest code point.
_MULTIBYTE_SPACES = [
    int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()
]

# An optional space, then Latin-1 letters: one pre-token that can be preprocessed per character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def read_definition(path: str) -> str:
    """Read a tokenizer file as a JSON string. Raises `ValueError` for unsupported options."""
    definition = Path(path).read_text(encoding="utf-8")
    spec = json.loads(definition)
    special_tokens = pa.array(
        [token["content"] for token in spec["added_tokens"]], pa.binary()
    )
    supported = {
        "model": spec["model"]["type"] == "BPE"
        and not any(map(spec["model"].get, _MODEL_OPTIONS)),
        "normalizer": all(
            step in _NORMALIZERS for step in _flatten_steps(spec["normalizer"])
        ),
        "pre_tokenizer": _flatten_steps(spec["pre_tokenizer"]) in _PRE_TOKENIZERS,
        "decoder": all(
            step["type"] == "ByteLevel" for step in _flatten_steps(spec["decoder"])
        ),
        "added_tokens": len(split_words(special_tokens)[0]) == len(special_tokens)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in _SPECIAL_OPTIONS
        ),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"{path}: unsupported {', '.join(unsupported)}")
    return definition


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts into words that tokenize the same in isolation as in context.

    Returns a flat array of words and each text's offset into it. Splits only at guaranteed
    pre-tokenizer boundaries: before a space or newline that follows a visible character,
    between such a newline and an ASCII letter, and between an ASCII letter and a period or
    comma.
    """
    data = get_value_bytes(texts)
    before, after = data[:-1], data[1:]
    word_ends = (
        (before > 0x20)
        & (before != 0x7F)
        & ((after == ord(" ")) | (after == ord("\n")))
    )
    multibyte_ends = np.flatnonzero(word_ends & (before > 0x7F))
    suffixes = sum(data[multibyte_ends - i].astype(np.int32) << 8 * i for i in range(3))
    word_ends[multibyte_ends] = ~np.isin(
        [suffixes, suffixes & 0xFFFF], _MULTIBYTE_SPACES
    ).any(axis=0)
    is_letter = (data | 0x20) - ord("a") < 26

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = word_ends
    split_mask[1:-1] |= split_mask[:-2] & (before == ord("\n")) & is_letter[1:]
    split_mask[1:-1] |= is_letter[:-1] & ((after == ord(".")) | (after == ord(",")))
    return split_into_words(texts, split_mask)


def split_into_words(
    texts: pa.Array, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at text boundaries and bytes set in `split_mask`; return words and per-text offsets."""
    offsets = get_offsets(texts)
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    return binary_array(get_value_bytes(texts), starts), np.searchsorted(
        starts, offsets
    )


def encode_by_word(
    texts: pa.Array, id_cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, using a cache of each word's 32-bit ids."""
    words, word_offsets = split_words(texts)
    ids = id_cache(words)
    return get_value_bytes(ids).view(np.int32), get_offsets(ids)[word_offsets] // 4


def build_symbol_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents.

    Visible Latin-1 characters map to themselves; other bytes are assigned U+0100 onward, in order.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def build_plain_word_pretokenizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a fast path returning the byte-level pre-token of a `_PLAIN_WORD` match, else None.

    Most words match, and the library spends more time preprocessing a word than merging it.
    """
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )

    def preprocess(word: str) -> str:
        ((piece, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(word))
        return piece

    latin_1 = map(chr, range(0x100))
    char_table = [
        preprocess(char) if _PLAIN_WORD.fullmatch(char) else None for char in latin_1
    ]
    char_table[ord(" ")] = preprocess(" a").removesuffix("a")
    return lambda word: (
        word.translate(char_table) if _PLAIN_WORD.fullmatch(word) else None
    )


class Vocabulary:
    """The tokens, merge rules and initial BPE symbols of a tokenizer definition.

    Unicode normalization and pre-tokenization are delegated to `tokenizers`, so they match the
    library for every character. Its BPE merge implementation is not used.
    """

    words = staticmethod(split_words)

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.decodes_bytes = spec["decoder"] is not None

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        # Maps (left id, right id) to (merge rank, merged id).
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        self._plain = build_plain_word_pretokenizer(preprocessor)
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def pieces(self, text: str) -> Iterator[list[int]]:
        """Yield each pre-token as one symbol id per byte. Merges never cross pre-tokens.

        A special token in the text is yielded as a single symbol.
        """
        if piece := self._plain(text):
            yield self.symbols(piece, self.word_end)
            return
        for part in self._special.split(text):
            if part in self.specials:
                yield [self.specials[part]]
            else:
                for piece, _ in self._pre_tokenize(self._normalize(part)):
                    yield self.symbols(piece, self.word_end)

    def symbols(self, characters: str, suffix: str) -> list[int]:
        """Look up the id of each character, appending `suffix` to the last character."""
        return [
            *map(self.ids.__getitem__, characters[:-1]),
            self.ids[characters[-1] + suffix],
        ]


def load_library_tokenizer(definition: str) -> Tokenizer:
    """Load the library tokenizer, single-threaded by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _flatten_steps(stage: dict | None) -> list[dict]:
    """Return a tokenizer pipeline stage as a flat list of steps."""
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]
