"""Distributed row numbering for a small number of very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from crawlframe.llm.core.staging import join_lookup_table, stage


def with_rank(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Add `_rank`, the zero-based row number within each non-null `key`, sorted by `order`.

    A window function would sort each key in a single task. Instead, range partitioning splits large
    keys, each partition numbers its own rows, and a prefix sum of row counts gives the offsets.
    `df` is read twice, so it should be staged.
    """
    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    numbered_df = stage(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_rank": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered_df.groupBy(key, "_part").agg(
        count("*").alias("_rows"), F.min("_rank").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_part")
    ) - col("_rows")
    offsets = stage(
        partition_stats.select(
            key, "_part", (preceding_rows - col("_first")).alias("_shift")
        )
    )
    joined_df = join_lookup_table(numbered_df, offsets, [key, "_part"], "_rank")
    return joined_df.withColumn("_rank", col("_rank") + col("_shift")).drop(
        "_part", "_shift"
    )
