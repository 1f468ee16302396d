"""Test embedding groups against all-pairs cosine similarity in double precision."""

import math

import numpy as np
import pytest

from matchledger.llm.embeddings import (
    find_near_duplicate_vectors,
    quantise,
    find_candidate_nodes,
)
from tests.llm.corpus import reference_connected_components, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_margins_bound_quantisation_error(width):
    rng = np.random.default_rng(width)
    unit_vectors = l2_normalise(
        np.vstack([rng.normal(size=(150, width)), rng.standard_cauchy((150, width))])
    )
    codes, scales, margins = quantise(unit_vectors)
    dot_products = (codes.astype(int) @ codes.T.astype(int)) * np.outer(scales, scales)
    assert codes.dtype == np.int8
    assert (
        np.abs(dot_products - unit_vectors @ unit_vectors.T)
        < np.add.outer(margins, margins)
    ).all()


@pytest.mark.parametrize("tile_values", [4000, 1 << 20])
def test_near_duplicates_match_all_pairs_reference(spark, tile_values):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.normal(size=(3000, 24)))
    orthogonal = rng.normal(size=(300, 24))
    orthogonal = l2_normalise(
        orthogonal
        - base_vectors[:300]
        * (orthogonal * base_vectors[:300]).sum(axis=1, keepdims=True)
    )
    cosines = 0.9 + rng.uniform(-1e-5, 1e-5, (300, 1))
    near_threshold = cosines * base_vectors[:300] + np.sqrt(1 - cosines**2) * orthogonal
    cluster = base_vectors[-1] + rng.normal(scale=0.07, size=(400, 24))
    vectors = rng.permutation(
        np.vstack([base_vectors, 50 * near_threshold, cluster, cluster[:40]])
    ).astype("f4")

    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.9
    )
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, group, n == group)
        for n, group in groups.items()
    ]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, tile_values=tile_values), expected
    )


def test_candidates_include_only_possible_near_duplicates(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:30] + rng.normal(scale=0.1, size=(30, 64))]
    )
    nodes = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    candidates = find_candidate_nodes(
        nodes.toDF("node", "embedding"), threshold=0.9, n_tiles=25
    )
    assert_same_rows(
        candidates.select("node"), [(n,) for n in [*range(30), *range(2000, 2030)]]
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = list(enumerate(invalid_vectors, 100))
    rows += [
        (1, [3e38, 3e38]),
        (2, [1e-44, 1e-44]),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0, 0.0]),
    ]
    rows += [(4, [-1.0, 0.0]), (4, [-1.0, -0.0]), (None, [0.0, -1.0])]
    expected = [(n, 0, n, True) for n in range(100, 112)]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)))
        == []
    )
