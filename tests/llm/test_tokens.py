"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import json
import tracemalloc
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gameform.llm import batches, bpe, queries, token_counts
from gameform.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from gameform.llm.token_counts import (
    GONE,
    TokenCounter,
    count_tokens,
    merge,
    read_piece_model,
)
from gameform.llm.vocabulary import Vocabulary, read_definition, split_words
from gameform.llm.words import WordCache
from tests.llm.samples import (
    documents,
    encode_text,
    sort_rows,
    library,
    edge_case_rows,
    rows_of,
    read_table_rows,
)

PIECE_TOKENIZER = "piece_bpe_32k.model"

both_tokenizers = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aBséÉßÿ×÷1 \u0085 ́Σ",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += (
    "\u0915\u093f\ud55c\u1680\u180e\u2003\u200b\u2028\u205f\u3000\ufeff\xb5\U0001f642"
)
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def tools(name):
    definition = read_definition(tokenizer_path(name))
    return library(name), TokenCounter(definition), bpe.Codec(definition)


@both_tokenizers
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(texts, min_size=1, max_size=4))
def test_count_encode_and_decode_match_reference_tokenizer(name, batch):
    tokenizer, counter, codec = tools(name)
    expected = [encode_text(tokenizer, text) for text in batch]
    encoded = codec.encode(pa.array(batch, pa.binary()))
    assert encoded.to_pylist() == expected
    assert counter.count(pa.array(batch, pa.binary())).tolist() == list(
        map(len, expected)
    )
    assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(expected, False)


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    symbols = [1, 1, 1, 1, 2]
    assert merge(symbols, {(1, 2): (0, 12), (1, 1): (1, 11), (1, 12): (2, 112)}) == 3
    assert symbols == [11, GONE, 112, GONE, GONE]


def test_merge_prefers_leftmost_of_distinct_pairs_with_equal_rank():
    symbols = [1, 2, 3]
    assert merge(symbols, {(1, 2): (0, 99), (2, 3): (0, 23)}) == 1
    assert symbols == [99, GONE, 3]


@both_tokenizers
def test_unicode_word_boundaries_match_reference_tokenizer(name):
    tokenizer, _, codec = tools(name)
    batch = [
        f"{c}  {c}\n\n{c} " for c in map(chr, [*range(0x7F, 0x3100), 0xFEFF, 0x1F642])
    ]
    encoded = codec.encode(pa.array(batch, pa.binary()))
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in batch]


def test_splits_non_latin_text_on_spaces():
    words, _ = split_words(pa.array(["यह एक", "한글 문장 🙂 끝\u3000 끝"], pa.binary()))
    expected = ["यह", " एक", "한글", " 문장", " 🙂", " 끝\u3000 끝"]
    assert words.cast(pa.string()).to_pylist() == expected


symbol = st.integers(0, 3)


@given(
    st.lists(symbol),
    st.dictionaries(st.tuples(symbol, symbol), st.tuples(symbol, symbol)),
)
def test_typed_array_merge_matches_list_merge(symbols, merges):
    packed = symbols.copy()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "SHORT_WORD", 0)
        count = merge(packed, merges)
    assert (count, packed) == (merge(symbols, merges), symbols)


def test_long_word_uses_bounded_memory_per_symbol():
    (tokenizer, counter, _), word = tools(BYTE_TOKENIZER), "thereandbackagain" * 6000
    tracemalloc.start()
    (count,) = counter.count(pa.array([word], pa.binary()))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(encode_text(tokenizer, word))
    assert peak_bytes < 40 * len(word)


@cache
def piece_tools():
    model = read_piece_model(tokenizer_path(PIECE_TOKENIZER))
    return SentencePieceProcessor(model_proto=model), TokenCounter(model)


spaced_texts = st.lists(
    texts | st.sampled_from(["▁", " " * 19, "<s>", "<0x41>"]), max_size=4
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(spaced_texts.map("".join), min_size=1, max_size=4))
def test_token_counter_matches_sentencepiece(batch):
    tokenizer, counter = piece_tools()
    expected = [len(tokenizer.encode(text)) for text in batch]
    assert counter.count(pa.array(batch, pa.binary())).tolist() == expected


def test_count_tokens_matches_sentencepiece_on_edge_cases(spark):
    (tokenizer, _), rows = piece_tools(), edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(PIECE_TOKENIZER))
    assert rows_of(counts_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


def test_rejects_unigram_model(tmp_path):
    # Protobuf uses a field's last value, so appending these bytes sets the model type to unigram.
    unigram = Path(tokenizer_path(PIECE_TOKENIZER)).read_bytes() + b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(unigram)
    with pytest.raises(ValueError, match="does not just merge"):
        read_piece_model(str(tmp_path / "unigram.model"))


@both_tokenizers
def test_splits_word_at_byte_pairs_not_in_any_token(name):
    encoder = bpe.FragmentEncoder(Vocabulary(read_definition(tokenizer_path(name))))
    first, *_, last = encoder.fragments("theжthe")
    assert len(first) == len(last) == 3
    assert [len(fragment) for fragment in encoder.fragments("there")] == [5]


def test_count_tokens_handles_edge_cases(spark):
    tokenizer = library(BYTE_TOKENIZER)
    rows = edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(BYTE_TOKENIZER))
    assert rows_of(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text in rows
    )


@both_tokenizers
def test_encode_and_decode_handle_edge_cases(spark, name):
    tokenizer = library(name)
    path = tokenizer_path(name)
    rows = edge_case_rows()
    expected = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in rows]
    encoded_df = bpe.encode(documents(spark, rows), path)
    assert rows_of(encoded_df) == sort_rows(expected)
    assert rows_of(bpe.decode(encoded_df, path)) == sort_rows(
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


@both_tokenizers
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    rows = [(1, None), (2, [64, None, -3, 10**6, 65]), (3, [127, 64])]
    encoded_df = documents(spark, rows, "doc_id bigint, token_ids array<int>")
    assert rows_of(bpe.decode(encoded_df, tokenizer_path(name))) == [
        (1, ""),
        (2, library(name).decode([64, 65])),
        (3, library(name).decode([127, 64])),
    ]


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode, bpe.round_trip])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, []), tokenizer_path(BYTE_TOKENIZER)).count() == 0


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        read_definition(str(tmp_path / "other.json"))


@pytest.mark.parametrize(("max_bytes", "calls"), [(1 << 20, 3), (1, 4)])
def test_word_cache_recomputes_only_after_eviction(max_bytes, calls):
    misses = []
    cache = WordCache(
        lambda word: misses.append(word) or len(word), pa.int64(), max_bytes
    )
    for words in (["a", "bb", "a"], ["ccc", "a"], ["bb"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == list(map(len, words))
    assert len(misses) == calls


@given(st.lists(st.lists(st.text("ab\0", max_size=3))))
def test_word_cache_handles_hash_collisions(word_batches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("gameform.llm.words.MIN_SLOTS", 2)
        cache = WordCache(lambda word: 2 * word.encode(), pa.binary(), max_bytes=200)
        for words in word_batches:
            results = cache(pa.array(words, pa.binary())).to_pylist()
            assert results == [2 * word.encode() for word in words]


def test_slices_batches_by_byte_size_without_splitting_texts():
    batch = pa.record_batch({"text": [b"ab", b"", b"c", b"defghijkl", b"m", b"n"]})
    parts = [
        part["text"].to_pylist()
        for part in batches.slice_batches([batch], "text", size=4)
    ]
    assert parts == [[b"ab", b"", b"c", b"defghijkl"], [b"m", b"n"]]


def test_token_counts_query_matches_reference_tokenizer(spark, tiny_dir):
    tokenizer, expected = library(BYTE_TOKENIZER), []
    for doc in read_table_rows(tiny_dir, "documents"):
        count = len(encode_text(tokenizer, doc["text"]))
        expected.append((doc["doc_id"], len(doc["text"].encode()), count, count > 1024))
    assert rows_of(queries.token_counts(spark, tiny_dir)) == sort_rows(expected)


def test_encoding_digests_query_matches_reference_tokenizer(spark, tiny_dir):
    tokenizer, expected = library(WORD_TOKENIZER), []
    for doc in read_table_rows(tiny_dir, "documents"):
        ids = encode_text(tokenizer, doc["text"])
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (sha256(text.encode()).hexdigest() for text in digest_inputs)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows_of(queries.encoding_digests(spark, tiny_dir)) == sort_rows(expected)
