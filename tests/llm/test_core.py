"""Test the core primitives against pure-Python reference implementations."""

import re
import subprocess
import sys
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from crawlframe.llm.core.arrays import HashCountTable, mix
from crawlframe.llm.core.bloom import LogFrequencyFilter, build_block
from crawlframe.llm.core.cells import choose_centres, assign_cells
from crawlframe.llm.core.ranks import with_rank
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.similarity import in_tiles, summarise_links
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.suffixes import multikey_quicksort, suffix_array
from crawlframe.llm.core.texts import WORD_PATTERN, count_char_ngrams, split_words
from crawlframe.sources.folders import Folder
from tests.llm.support import brute_force_components
from tests.support import records

hypothesis_settings = settings(deadline=None, max_examples=150)
texts_strategy = st.lists(
    st.none() | st.text("aAbé \n\x00😀.", max_size=30), min_size=1, max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_word_hashes_and_ids_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(WORD_PATTERN, (text or "").replace("A", "a")) for text in texts
    ]
    words = split_words(pa.array(texts, pa.string()))
    flattened = sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    for codes in (words.hashes(), words.numbers()):
        assert (
            len(set(flattened))
            == len(set(codes))
            == len(set(zip(flattened, codes, strict=True)))
        )


@hypothesis_settings
@given(texts_strategy)
def test_char_ngrams_do_not_cross_text_boundaries(texts):
    ngrams = count_char_ngrams(pa.array(texts, pa.string()), (1, 3), 22)
    for text, counts in zip(texts, np.split(ngrams.counts, np.cumsum(ngrams.sizes))):
        normalized = re.sub("[^abé]+", " ", f" {text or ''} ".lower())
        expected = Counter(
            normalized[i : i + n]
            for n in (1, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_sorts_by_bytes_and_marks_group_starts(rows):
    keys = np.repeat(np.array(rows, np.uint8).reshape(-1, 3), [7, 2, 15], axis=1)
    order, group_starts = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)
    assert [tuple(rows[i]) for i in order[group_starts]] == sorted(
        set(map(tuple, rows))
    )


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=50), st.integers(1, 9))
def test_suffix_array_sorts_suffixes_up_to_depth(tokens, depth):
    order, group_starts = suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert [prefixes[i] for i in order[group_starts]] == sorted(set(prefixes))


@hypothesis_settings
@given(
    st.permutations(range(12)),
    st.sets(st.frozensets(st.integers(0, 11), min_size=2, max_size=2)),
)
def test_summarise_links_returns_components_and_link_counts(ids, pairs):
    left, right = np.array([[*pair] for pair in pairs], int).reshape(-1, 2).T
    actual = summarise_links(
        pa.table({"id": ids, "copies": [1] * 12}), left, right
    ).to_pylist()
    expected = brute_force_components(
        ids, lambda a, b: frozenset((ids.index(a), ids.index(b))) in pairs
    )
    assert {row["id"]: (row["leader"], row["n_links"]) for row in actual} == {
        node_id: group for node_id, group in expected.items() if group[1]
    }


@hypothesis_settings
@given(st.lists(st.integers(0, 80), min_size=1, max_size=40), st.integers(1, 20))
def test_pairs_resolved_by_cells_match_exact_distances(points, sample_size):
    """Use 1-D points with a link threshold of 16, so many fall exactly on a ring boundary."""

    def compute_distances(rows, clusters):
        positions = np.array(points)[rows["id"].to_numpy()]
        centres = np.array([positions[members].mean() for members in clusters])
        return abs(np.append(positions, centres)[:, None] - centres) / 16

    rows = [
        {"id": n, "copies": 1, "family": 0, "asks": True} for n in range(len(points))
    ]
    sample = choose_centres(
        pa.Table.from_pylist(rows[:sample_size]), compute_distances
    ).to_pylist()
    sample_by_id = {row["id"]: row for row in sample}
    null_fields = dict.fromkeys(["centre", "gaps"])
    tile = pa.Table.from_pylist(
        [row | sample_by_id.get(row["id"], null_fields) for row in rows]
    )
    for left, right in product(
        assign_cells(tile, compute_distances).to_pylist(), repeat=2
    ):
        if not left["open"] & right["cell"]:
            is_link = abs(points[left["id"]] - points[right["id"]]) <= 16
            assert bool(left["linked"] & right["cell"]) == is_link


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    keys = mix(np.arange(40_000))
    counts = np.random.default_rng(1).zipf(1.7, 20_000)
    block = build_block(keys[:20_000], counts, 10)
    bloom = LogFrequencyFilter([len(block)])
    bloom.fill(0, block)
    errors = bloom.levels(keys) - np.array(
        [int(c).bit_length() for c in counts] + [0] * 20_000
    )
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.03


def test_each_pair_appears_in_exactly_one_bounded_tile(spark, as_if_large):
    df = spark.range(150).selectExpr(
        "id", "id < 140 AS hot", "id % 3 > 0 AS asks", "id % 2 = 0 AS answers"
    )
    grouped = in_tiles(stage(df), ["hot"], lit(1), 15).groupBy("hot", "tile")
    agg_exprs = (
        expr(f"collect_list(id) FILTER (WHERE {side}) AS {side}")
        for side in ("asks", "answers")
    )
    tiles = records(grouped.agg(*agg_exprs))
    pair_counts = Counter(
        pair for tile in tiles for pair in product(tile["asks"], tile["answers"])
    )
    pairs = product(range(150), repeat=2)
    assert pair_counts == {
        (a, b): 1 for a, b in pairs if a % 3 and not b % 2 and (a < 140) == (b < 140)
    }
    assert max(len(tile["asks"]) + len(tile["answers"]) for tile in tiles) < 50


def test_ranks_are_consecutive_across_partitions_of_hot_key(spark, as_if_large):
    df = spark.range(500).selectExpr("greatest(id % 9, 5) AS key", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked = sorted(
            map(
                tuple, with_rank(df, "key", "id").select("key", "id", "_rank").collect()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key_counts = Counter(key for key, _, _ in ranked)
    assert [rank for _, _, rank in ranked] == [
        n for key in sorted(key_counts) for n in range(key_counts[key])
    ]


def test_staged_operator_cleans_up_intermediate_files(spark):
    staged_dfs = []

    @staged
    def double_ids(df):
        staged_dfs.append(stage(df))
        return staged_dfs[0].selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert not Folder(spark, staged_dfs[0].inputFiles()[0].rpartition("/")[0]).names()


def test_broadcast_value_unpickles_without_crawlframe(spark, tmp_path):
    table = share(spark, HashCountTable(np.array([5]), np.array([7])))
    script = """import pickle, sys, numpy
sys.modules["crawlframe"] = None
print(pickle.load(open(sys.argv[1], "rb"))[numpy.array([5, 6], "u8")])"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, table._path], cwd=tmp_path
    )
    assert stdout.strip() == b"[7 0]"
