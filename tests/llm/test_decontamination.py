"""Test suffix-array matching against a brute-force sliding-window reference."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchledger.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    mark_contamination,
    split_benchmark,
)
from matchledger.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


@given(
    st.lists(st.integers(1, 3), max_size=60),
    st.lists(st.sampled_from([-1, 1, 2, 3, 4])),
)
def test_search_finds_ranks_and_longest_matches(symbols, query):
    symbols = [*symbols, 0]
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    index = SuffixArray(np.array(symbols))
    starts = np.arange(len(query))
    assert [symbols[i:] for i in index.positions] == suffixes

    matches = index.search(np.array(query), starts, len(query) - starts)
    for start, (rank, length, position) in enumerate(zip(*matches)):
        assert rank == sum(suffix < query[start:] for suffix in suffixes)
        assert length == max(
            common_prefix_length(suffix, query[start:]) for suffix in suffixes
        )
        assert symbols[position : position + length] == query[start : start + length]


@pytest.mark.parametrize("block_bytes", [1500, 1 << 20])
def test_contamination_matches_sliding_window_reference(spark, block_bytes):
    rng = random.Random(8)
    items = [generate_prose(rng, n) for n in (3, 9, 10, 11, 40, 40)] + [
        "a " * 30,
        "ÇÖDÉ İß",
        "?!",
        None,
    ]
    items += [" ".join(rng.choices("ab", k=rng.randint(6, 25))) for _ in range(20)]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(80)]
    texts += [
        f"{generate_prose(rng, 9)} {item.upper()} {item[9:]}" for item in items[:8]
    ]
    texts += [*EDGE_CASE_TEXTS, "a, " * 3000, f"{generate_prose(rng, 8000)} {items[4]}"]

    ngram_index = {}
    for item_id, words in enumerate(map(words_of, items)):
        for i in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + 10]), set()).add(item_id)
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        spans = [
            (a, b) for b in range(len(words) + 1) for a in range(max(b - 10, 0), b)
        ]
        hits = {
            (a, b): ngram_index[key]
            for a, b in spans
            if (key := tuple(words[a:b])) in ngram_index
        }
        covered = {i for span in hits for i in range(*span)}
        item_ids = sorted(set().union(*hits.values()))
        expected.append((doc_id, len(words), len(covered), item_ids, bool(hits)))

    benchmark_df = benchmark(spark, enumerate(items))
    result = mark_contamination(
        documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    assert_same_rows(result.drop("text", "matches"), expected)


def test_matches_are_located_and_never_cross_documents(spark):
    benchmark_df = benchmark(
        spark, [(1, "a b c d e"), (1, "a b c d e"), (2, "d e f"), (None, "x y z")]
    )
    texts = ["q a b c d e f q A-B-C", "q a b", "c q", "x y z", "x y z"]
    ids = [1, 2, 3, None, None]
    docs = with_clashing_columns(
        documents(spark, texts, ids).coalesce(1).sort("doc_id")
    )
    marked = mark_contamination(docs, benchmark_df, window_words=3)
    expected = [
        (1, [1, 4, 8], [6, 7, 11], [1, 2], 9),
        (2, [], [], [], 0),
        (3, [], [], [], 0),
    ]
    match_spans = marked.select(
        "doc_id", "matches.start", "matches.end", "item_ids", "n_hit"
    )
    assert_same_rows(match_spans, [*expected, *[(None, [0], [3], [], 3)] * 2])
    assert_extra_columns_unchanged(marked, ["n_words", "matches"])

    decontaminated = drop_contaminated(docs, benchmark_df, window_words=3)
    assert decontaminated.columns == docs.columns
    assert_same_rows(
        decontaminated.select("doc_id", "matches"), [(2, "extra"), (3, "extra")]
    )


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = documents(spark, ["x a b y", "b c d z", "d", "p q r d e", None])
    matches = find_longest_matches(docs, benchmark(spark, [(7, "A b c d e unseen")]))
    expected = [(0, 2, 0, 1), (1, 3, 1, 0), (2, 2, 1, 1), (3, 2, 3, 3), (4, 1, 3, 4)]
    assert_same_rows(matches, [(7, *row) for row in expected])


def test_oversized_benchmark_item_adds_few_blocks(spark):
    rng = random.Random(9)
    items = list(
        enumerate(
            [generate_prose(rng, 9000), *(generate_prose(rng, 12) for _ in range(500))]
        )
    )
    blocks = [
        collect_rows(block)
        for block in split_benchmark(benchmark(spark, items * 2), 16_000)
    ]
    assert_same_rows(sum(blocks, []), items)
    assert all(
        len(block) == 1 or sum(len(text) for _, text in block) <= 16_000
        for block in blocks
    )
    assert len(blocks) <= 5


def test_edge_case_results_are_independent_of_block_size(spark):
    benchmark_df = benchmark(spark, [(1, "a b c"), (2, "c d"), (None, "x y")])
    texts = ["a b c d", "a b c d", "x y", "c d x y", None, "q"]
    ids = [1, 1, 1, None, 2, 3]
    docs = with_clashing_columns(documents(spark, texts, ids))
    multi_block_result = mark_contamination(docs, benchmark_df, block_bytes=16)
    assert_same_rows(multi_block_result, mark_contamination(docs, benchmark_df))


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, ["a", None]), benchmark(spark, [])).count()
        == 2
    )
    assert (
        collect_rows(
            mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
