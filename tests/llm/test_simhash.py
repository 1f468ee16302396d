"""Test SimHash groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from matchledger.llm import simhash
from matchledger.llm.links import UnionFind, find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_prose,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def is_within_hamming_distance(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 40_000)]
    for _ in range(8):
        words = generate_prose(rng, 400).split()
        for _ in range(12):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    groups = reference_connected_components(fingerprints, edges)
    assert len(set(groups.values())) < len(set(fingerprints.values()))

    result = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts))
    )
    assert_same_rows(
        result,
        [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints],
    )


@pytest.mark.parametrize(("limit", "tile_rows"), [(3, 1000), (3, 16), (1, 16), (6, 50)])
def test_skewed_buckets_preserve_connected_components(
    spark, configure, limit, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(limit)
    fingerprints = set()
    for centre in (rng.getrandbits(64) for _ in range(4)):
        bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(150))
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    actual_edges = collect_rows(
        simhash.build_fingerprint_edges(nodes, limit, tile_rows)
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, limit)
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


@given(
    st.sets(st.integers(0, 63), max_size=3),
    st.sampled_from([10, 10**7, 10**10, 10**12]),
)
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(bits, n_fingerprints):
    difference = sum(1 << bit for bit in bits)
    assert any(
        mask & difference == 0 for mask in simhash._bucket_masks(n_fingerprints, 3)
    )


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
)
def test_union_find_root_is_smallest_node_in_component(batches):
    union_find = UnionFind(20)
    for batch in batches:
        union_find.link(*np.array(batch).T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(20), sum(batches, [])
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (71, 70),
        (70, 71),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), 1000
    )
    assert_same_rows(
        roots, reference_connected_components(set().union(*edges), edges).items()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b C"),
        (None, "a b c"),
        (5, "same id, other text"),
    ]
    rows += [(None, "no id at all"), (None, "no id at all"), (9, None), (8, "")]
    ids, texts = zip(*rows)
    deduplicated = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, texts, ids))
    )
    expected = [
        (5, "a b c"),
        (5, "same id, other text"),
        (None, "no id at all"),
        (8, ""),
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    assert_extra_columns_unchanged(deduplicated)


def test_deduplication_shuffles_texts_once(spark, configure, capsys):
    deduplicated = simhash.drop_near_duplicates(documents(spark, ["a", "b"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated.explain()
    post_join_plan, join, _ = capsys.readouterr().out.partition("Join")
    assert join and "Exchange" not in post_join_plan


def test_deduplication_uses_partial_aggregation_for_hot_keys(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, ["a"] * 900 + ["b"], [1] * 900 + [2])
    )
    deduplicated.explain()
    plan = capsys.readouterr().out
    assert "partial_first" in plan and "Window" not in plan
    assert_same_rows(deduplicated, [(1, "a"), (2, "b")])


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
