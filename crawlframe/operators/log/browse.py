"""Run a batch of log searches, returning one page of results per search.

Evaluating every search against every row would be quadratic. Instead, the log is split into blocks
and each search scans from its cursor, pruning blocks that cannot match, until its page is full.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from crawlframe.functions.columns import null_if_empty, fill_null
from crawlframe.functions.responses import body_digest
from crawlframe.functions.times import JSON_TIMESTAMP_OPTIONS
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.log.blocks import (
    BLOCK_KEY,
    split_into_blocks,
    may_contain_matches,
    bucket_gid,
    prefilter_by_keys,
    summarise_blocks,
)
from crawlframe.operators.log.search import FILTER_NAMES, PAGE_SIZE, passes
from crawlframe.sources.scratch import materialize

_SEARCH_COLUMNS = (
    "rid ts url gid session_id cache_hit method status_code response_length".split()
)
_STRIDE_GROWTH = 8


def browse(
    lookups: DataFrame, log: DataFrame, size: int = PAGE_SIZE, block_rows: int = 256
) -> DataFrame:
    """Return one result page per lookup that has `filters`, with `pos` numbered newest first."""
    searches = _prepare_searches(lookups)
    rows = log.select("instance", *_SEARCH_COLUMNS)
    # Deduplicate identical searches so that each runs once, using its checksum as the id.
    checksum = body_digest(
        to_json(struct("instance", "filters"), JSON_TIMESTAMP_OPTIONS)
    )
    id_map = searches.select(
        col("lookup_id").alias("asker"), checksum.alias("lookup_id")
    )
    unique_searches = searches.withColumn("lookup_id", checksum).distinct()
    pages = _build_pages(
        _scan_from_cursor(
            *split_into_blocks(unique_searches, rows, block_rows), size + 1
        ),
        size,
    )
    joined = SaltedLookup(id_map, ["lookup_id"]).join(
        id_map, pages, "inner", spread_by="asker"
    )
    return joined.withColumn("lookup_id", col("asker")).select(pages.columns)


def _prepare_searches(lookups: DataFrame) -> DataFrame:
    """Select lookups with filters and null out empty strings. `upward` pages toward newer rows."""
    fields = lookups.schema["filters"].dataType
    values = {field.name: col("filters")[field.name] for field in fields}
    values |= {
        f.name: null_if_empty(values[f.name])
        for f in fields
        if f.dataType == StringType()
    }
    return lookups.filter(col("filters").isNotNull()).select(
        "lookup_id",
        "instance",
        struct(*(value.alias(name) for name, value in values.items())).alias("filters"),
        values["start_after"].isNotNull().alias("upward"),
    )


def _matches(candidates: DataFrame) -> DataFrame:
    filters = {name: col("filters")[name] for name in FILTER_NAMES}
    matches = candidates.withColumn("gid", bucket_gid()).filter(passes(filters))
    return matches.select("lookup_id", "upward", "rid", "status_code")


def _nearest_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` matches nearest each cursor. Tasks apply the limit before the shuffle."""
    scan_order = [when(col("upward"), col("rid")), desc("rid")]
    rank = row_number().over(Window.partitionBy("lookup_id").orderBy(scan_order))
    return matches.withColumn("nearness", rank).filter(col("nearness") <= limit)


def _build_pages(matches: DataFrame, size: int) -> DataFrame:
    # These windows see at most `size` + 1 rows per search.
    search_window = Window.partitionBy("lookup_id")
    return (
        _nearest_matches(matches, size + 1)
        .withColumn("has_more", count("*").over(search_window) > size)
        .filter(col("nearness") <= size)
        .withColumn("pos", row_number().over(search_window.orderBy(desc("rid"))))
        .select("lookup_id", "pos", "rid", "status_code", "has_more")
    )


def _scan_from_cursor(
    searches: DataFrame, blocks: DataFrame, min_matches: int
) -> DataFrame:
    """Return at least the `min_matches` matches nearest each cursor, or all if there are fewer.

    Each iteration scans a larger stride of blocks for the searches that still need matches.
    Only the blocks in that stride are shuffled.
    """
    upward = col("upward")
    first = col("first")
    last = col("last")
    pending = materialize(searches.withColumn("missing", lit(min_matches)))
    batches = []
    stride = 2
    summaries = materialize(summarise_blocks(blocks))
    while not batches or not pending.isEmpty():
        low = when(upward, first).otherwise(greatest(first, last - stride + 1))
        high = when(upward, least(last, first + stride - 1)).otherwise(last)
        probes = pending.withColumn("block", explode(sequence(low, high)))
        join = partial(
            SaltedLookup(probes, BLOCK_KEY).join, how="inner", spread_by="lookup_id"
        )
        stride_blocks = prefilter_by_keys(blocks, probes, BLOCK_KEY)
        candidates = join(
            join(probes, summaries).filter(may_contain_matches()), stride_blocks
        )
        batches.append(
            materialize(
                _nearest_matches(_matches(candidates), min_matches).drop("nearness")
            )
        )
        next_state = {
            "first": when(upward, high + 1).otherwise(first),
            "last": when(upward, last).otherwise(low - 1),
            "missing": col("missing") - fill_null("count", 0),
        }
        progress = pending.join(
            batches[-1].groupBy("lookup_id").count(), "lookup_id", "left"
        )
        unfinished = progress.withColumns(next_state).filter(
            (first <= last) & (col("missing") > 0)
        )
        pending = materialize(unfinished.drop("count"))
        stride = stride * _STRIDE_GROWTH
    return reduce(DataFrame.unionByName, batches)
