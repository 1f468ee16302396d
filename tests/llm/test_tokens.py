"""Test encoding, decoding and token counts against the reference tokenizers run on full texts."""

import base64
import itertools
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchledger.llm import bpe
from matchledger.llm.pretokens import PreTokenizer
from matchledger.llm.queries import RANK_FILE, TOKENIZER_FILE, vocabulary_file
from matchledger.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(random.Random(1), 20_000),
    "x" * 500 + " " * 500 + "1" * 500,
]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_file(RANK_FILE)


@given(st.text("as'tl1. \n\t\u00a0\x1cé", max_size=40), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, segment_chars):
    segments = list(bpe.split_at_safe_boundaries(text, segment_chars))
    matches = [
        match
        for segment in segments
        for match in regex.findall(bpe.SPLIT_PATTERN, segment)
    ]
    assert matches == regex.findall(bpe.SPLIT_PATTERN, text)


@pytest.mark.parametrize("segment_chars", [7, bpe.SEGMENT_CHARS])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, segment_chars):
    lines = map(bytes.split, ranks.read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
    texts = [*TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(len(TEXTS)), 99, 99, None]
    result = bpe.decode(
        bpe.encode(documents(spark, texts, doc_ids), ranks, segment_chars), ranks
    )
    expected = [
        (doc_id, text, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(result, expected)


def test_whitespace_run_exceeding_regex_limit_round_trips(spark, ranks):
    result = bpe.decode(
        bpe.encode(documents(spark, [" " * 1_200_000 + "end"]), ranks), ranks
    )
    assert result.selectExpr("decoded = binary(text)").first()[0]


def test_decode_returns_raw_bytes(spark, ranks):
    (ids,) = (
        bpe.encode(documents(spark, ["\U0001f9a6"]), ranks).select("token_ids").first()
    )
    slices_df = spark.createDataFrame(
        [(ids[:1],), (ids[1:],), (None,), ([],)], "token_ids array<int>"
    )
    head, tail, *empty_values = (
        row.decoded for row in bpe.decode(slices_df, ranks).collect()
    )
    assert (
        head
        and tail
        and head + tail == "\U0001f9a6".encode()
        and empty_values == [b"", b""]
    )


def test_invalid_utf8_bytes_are_replaced(spark, ranks):
    # The text is deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, ranks), ranks).first().decoded
        == "a\ufffdb".encode()
    )


def test_encode_and_decode_preserve_extra_columns(spark, ranks):
    docs = with_clashing_columns(documents(spark, ["a b"]))
    assert_extra_columns_unchanged(
        bpe.decode(bpe.encode(docs, ranks), ranks), ["token_ids", "decoded"]
    )


@pytest.fixture(scope="module")
def assert_cut_alike():
    reference = Tokenizer.from_file(str(vocabulary_file(TOKENIZER_FILE)))
    pre_tokenizer = PreTokenizer([])
    reference_split = reference.pre_tokenizer.pre_tokenize_str

    def assert_matches_reference(texts):
        result = pre_tokenizer.split(pa.array(texts))
        pretokens = result.vocabulary.take(result.ids).to_pylist()
        for text, start, end in zip(
            texts, result.bounds[:-1], result.bounds[1:], strict=True
        ):
            assert pretokens[start:end] == [
                None,
                *(text[a:b] for _, (a, b) in reference_split(text)),
            ]

    return assert_matches_reference


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("''  \nstrevml1!\u00a0\u3000é٣\U0001f9a6", max_size=12), min_size=1
    )
)
def test_pretokens_match_reference(assert_cut_alike, texts):
    assert_cut_alike(texts)


def test_pretokens_match_reference_for_unicode_ranges_and_short_strings(
    assert_cut_alike,
):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 23),
        *range(0xE000, 0x34000, 23),
    ]
    assert_cut_alike(
        ["a{0}1{0}!{0} {0}{0}'ll_ \n".format(chr(cp)) for cp in code_points]
    )
    assert_cut_alike(list(map("".join, itertools.product("' \u3000sl1!", repeat=5))))


@pytest.mark.parametrize("common_pretokens", [0, 30, 100_000])
def test_token_counts_match_reference_for_any_broadcast_size(spark, common_pretokens):
    path = vocabulary_file(TOKENIZER_FILE)
    reference = Tokenizer.from_file(str(path))
    texts = [*TEXTS, "said twice", "said twice", "same id", "no id", "no id either"]
    doc_ids = [*range(len(TEXTS)), 99, 99, 99, None, None]
    docs = with_clashing_columns(documents(spark, texts, doc_ids))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in zip(doc_ids, (text or "" for text in texts))
    ]
    assert_same_rows(count_tokens(docs, path, common_pretokens), expected)


def test_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), vocabulary_file("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, ranks):
    empty_df = documents(spark, [])
    assert collect_rows(bpe.decode(bpe.encode(empty_df, ranks), ranks)) == []
    assert collect_rows(count_tokens(empty_df, vocabulary_file(TOKENIZER_FILE))) == []
