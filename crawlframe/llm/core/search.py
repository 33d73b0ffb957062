"""Framework for exact top-k search with upper-bound pruning.

Candidates are range-partitioned into zones, and each query ranks the zones by an upper bound on
their scores. It searches the best zone first, then geometrically more in each round, and each round
raises the score threshold for the next. A query therefore returns a few rows per round rather than
a few per zone. Neither queries nor candidates are broadcast or collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from crawlframe.llm.core.arrays import (
    column,
    to_list_array,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
)
from crawlframe.llm.core.staging import stage, staged
from crawlframe.llm.core.vectors import MAX_CELLS, MAX_SCORE, with_computed_columns
from crawlframe.settings import raise_if_invalid

# Caps the size of per-zone metadata. With more shards than this, zones hold multiple shards.
MAX_ZONES = 1 << 16

_MIN_SCORE = -MAX_SCORE - 1
_RESULT_SCHEMA = "query_id long, band long, id long, score long"


@dataclass(frozen=True)
class TilingConfig:
    """Controls how a search is split into tasks. These settings do not affect the result.

    Each task compares one candidate shard with one query block. Both hold at most `max_rows`
    vectors, or fewer for high-dimensional vectors. Each round multiplies the number of zones
    covered by `growth`.
    """

    max_rows: int = 32_768
    growth: int = 16

    def __post_init__(self) -> None:
        invalid_fields = (name for name, value in asdict(self).items() if value < 2)
        raise_if_invalid(
            "tiling", (f"{name} must be 2 or more" for name in invalid_fields)
        )

    def rows(self, dim: int) -> int:
        """Return the maximum number of vectors per candidate shard or query block."""
        return max(min(self.max_rows, 4 * MAX_CELLS // dim), 1)


def partition_into_zones(
    df: DataFrame, count: int, shard_rows: int, *order: Column | str
) -> DataFrame:
    """Range-partition `count` rows by `order` and stage them with `zone` and `shard` columns.

    Each zone has one or a few shards. `id` is the final sort key, so even a large group of
    identical vectors is split across partitions.
    """
    # Sampled ranges vary in size, so leave headroom to keep most zones within one shard.
    num_zones = min(max(math.ceil(1.25 * count / shard_rows), 1), MAX_ZONES)
    sorted_df = df.repartitionByRange(num_zones, *order, "id").sortWithinPartitions(
        *order, "id"
    )
    row_idx = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    shard = floor(row_idx / shard_rows).cast("int")
    return stage(sorted_df.withColumns({"zone": spark_partition_id(), "shard": shard}))


def build_unbounded_bands(queries: DataFrame) -> DataFrame:
    """Return one band per query, covering the full score range."""
    limits = lit(-MAX_SCORE).alias("low"), lit(MAX_SCORE).alias("high")
    return queries.select(
        F.col("id").alias("query_id"), F.col("id").alias("band"), *limits
    )


class TopK:
    """Tracks the top `k` candidates per query and score band within one task.

    Each list is initialised with `k` copies of its threshold, so the last entry is always the
    current threshold.
    """

    def __init__(self, queries: pa.Table, k: int) -> None:
        bands = queries["bands"].combine_chunks()
        lengths = bands.value_lengths().to_numpy()

        def pad_field(name: str, fill_value: int) -> np.ndarray:
            values = np.full((len(lengths), lengths.max()), fill_value, np.int64)
            values[lengths_to_segment_ids(lengths), ranges(0, lengths)] = (
                bands.flatten().field(name).to_numpy()
            )
            return values

        self.query_ids = column(queries, "id")
        self.bands = pad_field("band", 0)
        self.highs = pad_field("high", _MIN_SCORE)
        self.first_bars = pad_field("bar", MAX_SCORE)
        self.first_ids = pad_field("bar_id", 0)
        self.scores = np.repeat(self.first_bars[..., None], k, axis=2)
        self.ids = np.repeat(self.first_ids[..., None], k, axis=2)

    def bars(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's score threshold, below which candidates can be pruned."""
        return self.scores[queries, :, -1].min(axis=1)

    def could_gain(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return whether each upper bound meets the threshold. `bounds` has one row per query."""
        return bounds.clip(-MAX_SCORE) >= self.bars(queries)[:, None]

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray | bool = True,
    ) -> None:
        """Update the top-k lists from a query-by-candidate score matrix, where `mask` is true."""
        max_scores = self.highs[queries].max(axis=1, keepdims=True)
        row, col = np.nonzero(
            mask & (scores >= self.bars(queries)[:, None]) & (scores <= max_scores)
        )
        query = queries[row]
        score = scores[row, col, None]
        candidate_ids = ids[col, None]
        thresholds = self.scores[query, :, -1]
        threshold_ids = self.ids[query, :, -1]
        is_better = (score > thresholds) | (
            (score == thresholds) & (candidate_ids < threshold_ids)
        )
        is_eligible = (score <= self.highs[query]) & (
            candidate_ids != self.query_ids[query, None]
        )
        idx, band = np.nonzero(is_better & is_eligible)
        if len(idx):
            self._merge(
                query[idx] * self.bands.shape[1] + band,
                score[idx, 0],
                candidate_ids[idx, 0],
            )

    def _merge(self, list_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.ids.shape[2]
        changed = np.unique(list_idx)
        current_scores = self.scores.reshape(-1, k)
        current_ids = self.ids.reshape(-1, k)
        list_idx = np.concatenate([list_idx, np.repeat(changed, k)])
        scores = np.concatenate([scores, current_scores[changed].ravel()])
        ids = np.concatenate([ids, current_ids[changed].ravel()])
        order = np.lexsort((ids, ~scores, list_idx))
        top_idx = order[
            np.flatnonzero(run_start_mask(list_idx[order]))[:, None] + np.arange(k)
        ]
        current_scores[changed], current_ids[changed] = scores[top_idx], ids[top_idx]

    def found(self) -> list[np.ndarray]:
        """Return query_id, band, id and score for entries that beat the initial threshold."""
        is_new = (self.scores != self.first_bars[..., None]) | (
            self.ids != self.first_ids[..., None]
        )
        query, band, _ = np.nonzero(is_new)
        return [
            self.query_ids[query],
            self.bands[query, band],
            self.ids[is_new],
            self.scores[is_new],
        ]


class SearchStrategy(NamedTuple):
    """The data and callbacks that define an exact search algorithm.

    `candidates` is the output of `partition_into_zones`, and `zones` lists the zones in use.
    `bounds` returns a score upper bound per query and zone. It must be deterministic, and works on
    a matrix with `cells_per_query` elements per query. `walk` scans a shard for a query block and
    passes every candidate it cannot prune to a `TopK`.
    """

    candidates: DataFrame
    zones: np.ndarray
    bounds: Callable[[pa.RecordBatch], np.ndarray]
    cells_per_query: int
    walk: Callable[[pa.Table, pa.Table, TopK], None]


def search(
    queries: DataFrame,
    bands: DataFrame,
    k: int,
    method: SearchStrategy,
    block_rows: int,
    growth: int,
) -> DataFrame:
    """Return the top `k` candidates by score for each query and band, excluding self-matches.

    Ties are broken by lowest id. `queries` must be staged, and `bands` must have a bounded number
    of (query_id, band, low, high) rows per query. The result has (query_id, band, id, score, rank).
    """
    best = queries.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    ranks = slice(0, 1)
    while ranks.start < len(method.zones):
        best = _search_zones(
            _with_thresholds(queries, bands, best, k),
            best,
            ranks,
            k,
            method,
            block_rows,
        )
        ranks = slice(ranks.stop, ranks.stop * growth)
    return best


def _with_thresholds(
    queries: DataFrame, bands: DataFrame, best: DataFrame, k: int
) -> DataFrame:
    """Add each query's `bands`, with the threshold (bar, bar_id) a candidate must beat in each."""
    band = struct(
        "band",
        "high",
        coalesce("score", F.col("low") - 1).alias("bar"),
        coalesce("id", lit(_MIN_SCORE)).alias("bar_id"),
    )
    thresholds = (
        bands.filter(F.col("low") <= F.col("high"))
        .join(best.filter(F.col("rank") == k), ["query_id", "band"], "left")
        .groupBy("query_id")
        .agg(collect_list(band).alias("bands"), F.min(band["bar"]).alias("bar"))
    )
    return queries.join(thresholds.withColumnRenamed("query_id", "id"), "id")


@staged
def _search_zones(
    queries: DataFrame,
    best: DataFrame,
    ranks: slice,
    k: int,
    method: SearchStrategy,
    block_rows: int,
) -> DataFrame:
    """Search each query's unpruned zones at the given `ranks` and merge the results into `best`."""
    candidates, zones, compute_bounds, cells_per_query, scan_shard = method

    def select_zones(batch: pa.RecordBatch) -> tuple[pa.Array]:
        bounds = compute_bounds(batch).clip(-MAX_SCORE)
        zone_idx = np.argsort(-bounds, axis=1, kind="stable")[:, ranks]
        meets_threshold = (
            np.take_along_axis(bounds, zone_idx, 1) >= column(batch, "bar")[:, None]
        )
        return (
            to_list_array(
                zones[zone_idx[meets_threshold]], meets_threshold.sum(axis=1)
            ),
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 4
        if len(block):
            scan_shard(block, shard, top_k := TopK(block, k))
            columns = top_k.found()
        return pa.table(columns, ["query_id", "band", "id", "score"])

    routed_df = stage(
        with_computed_columns(
            queries, "zones array<int>", select_zones, cells_per_query
        )
    )
    query_zones = routed_df.withColumn("zone", explode("zones")).drop("zones", "bar")
    zone_sizes = query_zones.select("zone").unionByName(
        candidates.select("zone", "shard"), True
    )
    zone_sizes = zone_sizes.groupBy("zone").agg(
        ceil(count_if(isnull("shard")) / block_rows).cast("int").alias("blocks"),
        F.max("shard").alias("last_shard"),
    )
    # One row per zone, so `MAX_ZONES` bounds this broadcast. Hot zones get more query blocks.
    zone_sizes = broadcast(stage(zone_sizes.filter("blocks > 0")))
    blocks = (
        query_zones.join(zone_sizes, "zone")
        .withColumn("block", pmod(F.hash("id"), "blocks"))
        .withColumn("shard", explode(sequence(lit(0), "last_shard")))
    )
    shards = candidates.join(zone_sizes, "zone").withColumn(
        "block", explode(sequence(lit(0), F.col("blocks") - 1))
    )
    left, right = (
        side.drop("blocks", "last_shard").groupBy("zone", "shard", "block")
        for side in (blocks, shards)
    )
    results = (
        left.cogroup(right)
        .applyInArrow(search_shard, _RESULT_SCHEMA)
        .union(best.drop("rank"))
    )
    band_window = Window.partitionBy("query_id", "band").orderBy(desc("score"), "id")
    return results.withColumn("rank", row_number().over(band_window)).filter(
        F.col("rank") <= k
    )
