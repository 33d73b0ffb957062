"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from crawlframe.llm import queries
from crawlframe.llm.embedding_dedup import PivotIndexConfig, near_duplicate_vectors
from tests.llm.support import brute_force_components, with_clashing_columns
from tests.support import index_by_key, make_df, records, read_distinct_rows


def embeddings(spark, vectors, labels, ids=None):
    rows = zip(ids or range(len(vectors)), vectors, labels, strict=True)
    columns = ("vec_id", "embedding", "label")
    return make_df(
        spark, queries.SCHEMAS["embeddings"], (dict(zip(columns, row)) for row in rows)
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_links(vectors, labels):
    unit_vectors = unit(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def groups(df):
    return {
        vec_id: (row["component_id"], row["n_links"])
        for vec_id, row in index_by_key(df, "vec_id").items()
    }


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(2_000, 64)))
    noise = rng.normal(size=(2_000, 64))
    orthogonal = unit(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(2_000) % 4, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        [originals, 7 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    actual = groups(
        near_duplicate_vectors(embeddings(spark, vectors.tolist(), [1] * 4_000))
    )
    link_counts = np.array([actual[n][1] for n in range(4_000)])
    expected = expected_links(vectors, [1] * 4_000)
    assert (link_counts <= expected.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * expected.sum() == 0.98 * 3_000


@pytest.mark.parametrize(("width", "cosine"), [(64, 0.88), (256, 0.915)])
def test_high_recall_in_dense_label_alongside_near_duplicate_label(
    spark, width, cosine
):
    rng = np.random.default_rng(4)
    dense_cluster = 1 + rng.normal(size=(6_000, width)) * math.sqrt(1 / cosine - 1)
    near_duplicates = rng.normal(size=width) + rng.normal(size=(900, width)) * 0.01
    vectors = np.vstack([dense_cluster, near_duplicates])
    labels = [1] * 6_000 + [2] * 900
    actual = groups(near_duplicate_vectors(embeddings(spark, vectors.tolist(), labels)))
    link_counts = np.array([actual[n][1] for n in range(6_000)])
    expected = expected_links(dense_cluster, labels[:6_000]).sum(axis=1)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.95 * expected.sum() > 10_000


def test_link_counts_are_exact_for_tiled_large_group(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(450, 32))
    vectors[:150] = (
        vectors[0] + rng.normal(size=(150, 32)) * np.linspace(0, 0.25, 150)[:, None]
    )
    vectors[150:250] = vectors[1]
    vectors = rng.permutation(vectors)
    labels = [n % 7 // 6 for n in range(450)]
    result_df = near_duplicate_vectors(
        embeddings(spark, vectors.tolist(), labels),
        index=PivotIndexConfig(tile_rows=40),
    )
    adjacency = expected_links(vectors, labels)
    assert groups(result_df) == brute_force_components(
        range(450), lambda left, right: adjacency[left, right]
    )


@pytest.mark.parametrize(
    ("width", "noise"), [(16, 0.02), (256, 0.15)], ids=["tight", "loose"]
)
def test_tiled_row_count_is_linear_in_group_size(spark, tiled_rows, width, noise):
    vectors = 1 + np.random.default_rng(3).normal(size=(2_000, width)) * noise
    df = embeddings(spark, vectors.tolist(), [1] * 2_000)
    actual = groups(near_duplicate_vectors(df, index=PivotIndexConfig(tile_rows=20)))
    assert set(actual.values()) == {(0, 1_999)}
    assert sum(tiled_rows) < 4 * 2_000


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 2.0], None)] * 2
    rows += [
        ([1.0, 2.0], 2),
        ([1.0, 2.0, 0.0], 1),
        ([1.0, 2.0], 1),
        ([1e30, 2e30], 1),
        ([1e-30, 2e-30], 1),
    ]
    result_df = near_duplicate_vectors(
        with_clashing_columns(embeddings(spark, *zip(*rows)))
    )
    assert groups(result_df) == {n: (n, 0) for n in range(16)} | dict.fromkeys(
        (16, 17, 18), (16, 2)
    )
    assert sorted(row["vec_id"] for row in records(result_df) if not row["kept"]) == [
        17,
        18,
    ]


def test_deduplicates_rows_and_drops_null_ids(spark):
    result_df = near_duplicate_vectors(
        embeddings(spark, [[1.0]] * 4, [1] * 4, [5, 5, None, -1])
    )
    assert groups(result_df) == {5: (-1, 1), -1: (-1, 1)}


def test_empty_input_returns_no_rows(spark):
    assert records(near_duplicate_vectors(embeddings(spark, [], []))) == []


def test_stored_embedding_link_counts_match_brute_force(spark, data_dir):
    ids, vectors, labels = zip(
        *(row.values() for row in read_distinct_rows(data_dir, "embeddings"))
    )
    actual = index_by_key(
        queries.embedding_groups(spark, data_dir), "vec_id", "n_links"
    )
    assert actual == dict(zip(ids, expected_links(vectors, labels).sum(axis=1)))
