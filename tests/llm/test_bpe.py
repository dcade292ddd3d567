"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from shelfgate.llm import bpe
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, collect_by_key

FRAGMENTS = [
    *"'stmdlrev  \n\t1.é中",
    "<|endoftext|>",
    "<|",
    "'ll",
    "'re",
    "the",
    "\x85",
    "\x1c",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / bpe.DEFAULT_TOKENIZER


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def codec(library):
    return bpe.Codec(json.loads(library.to_str()))


def assert_same_ids(codec, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded.to_numpy(False)] == expected
    assert codec.decode(encoded).to_pylist() == texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encode_matches_library_for_arbitrary_batches(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_character_classes_match_library_across_unicode_planes(codec, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 37),
    ]
    assert_same_ids(
        codec,
        library,
        [f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points],
    )


def test_encodes_long_words_and_repeated_characters(codec, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=200_000))
    assert_same_ids(
        codec, library, ["a" * 100_001, letters, " " * 50_000, "=" * 9_999, "0" * 999]
    )


@pytest.mark.parametrize("seed", range(8))
def test_pair_compatibility_matches_library_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = list(dict.fromkeys([*tokens, *sorted(pre_tokenizers.ByteLevel.alphabet())]))
    library = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    library.decoder = decoders.ByteLevel()
    codec = bpe.Codec(json.loads(library.to_str()))

    reachable = [
        token_id
        for token_id, token in enumerate(tokens)
        if library.encode(token).ids == [token_id]
    ]
    assert [
        token_id
        for token_id in codec.merges.reachable_tokens()
        if token_id < len(tokens)
    ] == reachable
    pairs = list(product(reachable, repeat=2))
    expected = [library.encode(tokens[a] + tokens[b]).ids == [a, b] for a, b in pairs]
    assert codec.merges.compatible(*np.array(pairs).T).tolist() == expected
    assert_same_ids(
        codec, library, ["".join(word) for word in product("ab", repeat=10)]
    )


def test_merges_only_words_with_an_incompatible_pair(codec, monkeypatch):
    merged_words = []
    original_merge = codec.merges.merged
    monkeypatch.setattr(
        codec.merges,
        "merged",
        lambda words: merged_words.extend(words) or original_merge(words),
    )
    codec.encode(pa.array(["Plain words and tokenization need no merging"]))
    assert merged_words == []
    codec.encode(pa.array([text := prose(0, 500)]))
    assert 0 < len(merged_words) < len(set(text.split()))


def test_round_trips_edge_case_rows(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 400_000),
        "end<|endoftext|> start",
    ]
    docs = corpora.with_clashing_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    actual = collect_by_key(bpe.decode(bpe.encode(docs)))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (
            actual[doc_id]["token_ids"]
            == library.encode(text, add_special_tokens=False).ids
        )
        assert actual[doc_id]["decoded"] == text
    assert corpora.keeps_clashing_columns(actual[0])
    assert collect_by_key(bpe.round_trip(docs)) == actual
    assert bpe.decode(bpe.encode(make_documents(spark, []))).collect() == []


def test_decode_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randrange(12))
        for _ in range(500)
    ]
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    rows = enumerate([*id_sequences, None, [None, -1, 64]])
    actual = collect_by_key(
        bpe.decode(create_small_df(spark, rows, "doc_id bigint, token_ids array<int>"))
    )
    assert [actual[doc_id]["decoded"] for doc_id in sorted(actual)] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizers(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents(spark, ["text"]), str(tokenizer_dir / "word_bpe_49k.json")
        )
