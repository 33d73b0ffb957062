"""Tests for exact vector search and hard-negative mining against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from crawlframe.llm.core import search
from crawlframe.llm.core.search import TilingConfig
from crawlframe.llm.core.vectors import MAX_SCORE, quantise
from crawlframe.llm.exact_search import build_index
from crawlframe.llm.hard_negatives import MiningConfig, mine_hard_negatives
from crawlframe.settings import ConfigError
from tests.llm.support import with_clashing_columns
from tests.support import to_multiset, make_df, records

SCALE = 16
SMALL_TILES = TilingConfig(max_rows=24, growth=4)


def is_query():
    return col("vec_id") % 3 == 0


def table(spark, rows):
    row_dicts = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    rows = make_df(
        spark, "vec_id bigint, embedding array<double>, label string", row_dicts
    )
    extra_columns = dict.fromkeys(
        ["vector", "norm", "zone", "shard", "rank", "is_anchor"], lit("extra")
    )
    return quantise(
        with_clashing_columns(rows.repartition(3)).withColumns(extra_columns), SCALE
    )


def generate_adversarial_rows(seed):
    """Generate edge-case vectors with many ties, varied norms and one vector in a third of rows."""
    rng = random.Random(seed)
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-0.01],
        [1.0] * 9,
    ]
    edge_cases += [
        [3e7, 1.0, -3e7],
        [3e7, 2.0, -3e7],
        [1e12, 1.0],
        [-1e12, 1e12],
        [0.0, 3e38],
    ]
    vectors = [*edge_cases * 3, *[[0.5, -0.25, 1.0, 0.0]] * 90]
    vectors += [[rng.randint(-2, 2) / 4 for _ in range(4)] for _ in range(70)]
    vectors += [[rng.gauss(0, sigma) for _ in range(4)] for sigma in [0.2, 1, 9] * 25]
    ids = rng.sample(range(-60, 900), len(vectors))
    rows = list(zip(ids, vectors, rng.choices(["a", "a", "b", "c", None], k=len(ids))))
    rows += [
        (999, [1.0, 1.0], "alone"),
        (2**63 - 1, [9.0], "a"),
        (-(2**63), [9.0], "b"),
    ]
    return [
        *rows,
        *rows[40:50],
        (None, [5.0], "a"),
        (1002, [2.0], "a"),
        (1002, [1.0], "b"),
    ]


def generate_clustered_rows(count):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(30, 12)) * 20
    vectors = centroids[rng.integers(30, size=count)] + rng.normal(size=(count, 12))
    return [(i, vector.tolist(), str(i % 4)) for i, vector in enumerate(vectors)]


def reference_ranking(rows):
    """Yield each query's ID and label with all other (vec_id, score, label) rows, best first."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if (
            None not in (vec_id, vector)
            and None not in vector
            and all(map(math.isfinite, vector))
        ):
            entry = [min(math.floor(SCALE * x), MAX_SCORE) for x in vector], label
            valid_rows[vec_id] = min(
                valid_rows.get(vec_id, entry), entry, key=lambda row: row[0]
            )

    def score(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), MAX_SCORE), -MAX_SCORE)

    for query_id, (vector, label) in valid_rows.items():
        if query_id % 3 == 0:
            candidates = [
                (other_id, score(vector, v), other_label)
                for other_id, (v, other_label) in valid_rows.items()
                if other_id != query_id
            ]
            yield query_id, label, sorted(
                candidates, key=lambda candidate: (-candidate[1], candidate[0])
            )


def reference_top_k(rows, k):
    return [
        (query_id, rank, vec_id, score)
        for query_id, _, candidates in reference_ranking(rows)
        for rank, (vec_id, score, _) in enumerate(candidates[:k], 1)
    ]


def reference_triplets(rows, config):
    triplets = []
    for anchor, label, candidates in reference_ranking(
        row for row in rows if row[2] is not None
    ):
        for positive, positive_score, _ in [
            row for row in candidates if row[2] == label
        ][: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            in_band = [
                row
                for row in candidates
                if row[2] != label and low <= 100 * row[1] <= high
            ]
            for rank, (negative, score, _) in enumerate(in_band[: config.negatives], 1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return triplets


@pytest.fixture(params=["one tile", "many zones", "many shards in a zone"])
def tiling(request, monkeypatch):
    if request.param == "many shards in a zone":
        monkeypatch.setattr(search, "MAX_ZONES", 2)
    return TilingConfig() if request.param == "one tile" else SMALL_TILES


def test_top_scores_match_brute_force(spark, tiling):
    vectors_df = table(spark, rows := generate_adversarial_rows(1))
    result_df = build_index(vectors_df, tiling=tiling).top_scores(
        vectors_df.filter(is_query()), 12, 3
    )
    assert to_multiset(records(result_df)) == to_multiset(reference_top_k(rows, 12))


def test_hard_negatives_match_brute_force(spark, tiling):
    rows = generate_adversarial_rows(2)
    config = MiningConfig(positives=12, negatives=4, cluster_rows=6, stride=5)
    result_df = mine_hard_negatives(table(spark, rows), is_query(), config, tiling)
    expected = reference_triplets(rows, config)
    assert len(expected) > 500
    assert to_multiset(records(result_df)) == to_multiset(expected)


def test_annulus_pruning_skips_most_pairs_for_clustered_vectors(spark):
    vectors_df, n_scored = table(
        spark, rows := generate_clustered_rows(1500)
    ), spark.sparkContext.accumulator(0)
    index = build_index(vectors_df, tiling=TilingConfig(max_rows=400))
    result_df = index.top_scores(
        vectors_df.filter(is_query()), 5, annulus_rows=8, scored=n_scored
    )
    assert to_multiset(records(result_df)) == to_multiset(reference_top_k(rows, 5))
    assert index.entries.count() == 1500
    assert 0 < n_scored.value < 0.25 * 500 * 1500


def test_candidate_scan_stops_early_for_clustered_anchors(spark):
    rows = generate_clustered_rows(1500)
    n_scored = spark.sparkContext.accumulator(0)
    config = MiningConfig(cluster_rows=4, stride=16)
    result_df = mine_hard_negatives(
        table(spark, rows), is_query(), config, scored=n_scored
    )
    assert to_multiset(records(result_df)) == to_multiset(
        reference_triplets(rows, config)
    )
    assert 0 < n_scored.value < 0.25 * 500 * 1500


def test_scan_is_bounded_when_cluster_count_matches_topic_count(spark):
    rng = np.random.default_rng(6)
    n_scored = spark.sparkContext.accumulator(0)
    topics = (
        20 * np.eye(24)[rng.integers(24, size=1200)] * rng.uniform(0.7, 1, (1200, 1))
    )
    vectors = topics + rng.normal(size=topics.shape) / 4
    rows = [(i, vector.tolist(), str(i % 4)) for i, vector in enumerate(vectors)]
    config = MiningConfig(cluster_rows=1, max_clusters=24, stride=8)
    result_df = mine_hard_negatives(
        table(spark, rows), is_query(), config, scored=n_scored
    )
    assert to_multiset(records(result_df)) == to_multiset(
        reference_triplets(rows, config)
    )
    assert 0 < n_scored.value < 4 * 400 * 1200 / 24


def test_splits_duplicate_vectors_across_shards(spark):
    index = build_index(
        table(spark, [(i, [1.0], "a") for i in range(200)]), tiling=SMALL_TILES
    )
    shard_sizes = [
        row["count"] for row in records(index.entries.groupBy("zone", "shard").count())
    ]
    assert sum(shard_sizes) == 200 and max(shard_sizes) <= SMALL_TILES.max_rows


def test_unindexed_query_returns_all_entries_when_k_exceeds_index_size(spark):
    index = build_index(table(spark, [(1, [1.0, 0.0], None), (2, [-1.0, 2.0], None)]))
    result_df = index.top_scores(table(spark, [(7, [1.0, 0.0, 500.0], None)]))
    assert to_multiset(records(result_df)) == to_multiset(
        [(7, 1, 1, 256), (7, 2, 2, -256)]
    )
    assert index.top_scores(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], "a"), (3, None, "a")]], ids=["empty", "lone"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows)
    assert (
        build_index(vectors_df).top_scores(table(spark, [(0, [1.0], "a")])).count() == 0
    )
    assert mine_hard_negatives(vectors_df, is_query()).count() == 0


@pytest.mark.parametrize(
    "make",
    [
        lambda: MiningConfig(negatives=0),
        lambda: MiningConfig(low_percent=95),
        lambda: TilingConfig(growth=1),
    ],
)
def test_rejects_invalid_config(make):
    with pytest.raises(ConfigError):
        make()
