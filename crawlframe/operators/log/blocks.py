"""Bucket the log so that many searches can be joined to it without each scanning every row.

A bucket (the `shelf` column) holds an instance's log rows for one fingerprint, session, rare status
or method, or URL n-gram; the 'all' bucket holds every row. Each search reads one bucket that is
guaranteed to contain all its matches. Buckets are split into blocks of consecutive rids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    every,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from crawlframe.functions.columns import all_of
from crawlframe.functions.times import floor_div
from crawlframe.operators.core.timeline import (
    Timeline,
    count_before,
    max_before,
    min_after,
)
from crawlframe.sources.scratch import materialize

_BUCKET_KEY = ["instance", "shelf"]
BLOCK_KEY = [*_BUCKET_KEY, "block"]

# A URL substring search reads the bucket for the substring's middle n-gram of this length.
_NGRAM_LENGTH = 6
# Size of the hash table that flags the n-grams used by searches. It filters out most other n-grams
# before they are assigned buckets.
_NGRAM_SLOTS = 1 << 16
# Size of the `prefilter_by_keys` bitmap. Packed into 64-bit words, it bounds the broadcast size.
_PREFILTER_BITS = 1 << 26

# Tie-break order for range endpoints with the same value.
_LOWER_BOUND, _BLOCK_EXTREME, _UPPER_BOUND = range(3)


def split_into_blocks(
    searches: DataFrame, log: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the searches with their `shelf` and `first` and `last` block, and all block rows.

    The long `gid` column is dropped from the rows; see `bucket_gid`.
    """
    search_bucket, row_buckets = _bucket_expressions(searches)
    searches = materialize(searches.withColumn("shelf", search_bucket))
    bucketed = log.withColumn("shelf", explode(row_buckets)).drop("gid")
    candidates = materialize(prefilter_by_keys(bucketed, searches, _BUCKET_KEY))
    timeline = Timeline(candidates, _BUCKET_KEY, ["rid"])
    numbered = timeline.scan(candidates, distinct=True, block=count_before())
    blocks = numbered.withColumn("block", floor_div("block", block_rows))
    # Repartition to spread a busy instance's frequently read blocks across all files and tasks.
    blocks = materialize(blocks.repartition(*BLOCK_KEY))
    return searches.join(_block_ranges(searches, blocks), "lookup_id"), blocks


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling it. May keep a few false positives."""
    slot = pmod(xxhash64(*key), lit(_PREFILTER_BITS))
    word_index = shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_bit_set = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return df.join(broadcast(bitmap), is_bit_set, "semi")


def bucket_gid() -> Column:
    """Extract `gid` from a fingerprint bucket's name. Fingerprint searches always read one."""
    return when(col("shelf").startswith("gid:"), substr("shelf", lit(len("gid:") + 1)))


def summarise_blocks(blocks: DataFrame) -> DataFrame:
    """Compute the per-block statistics used by `may_contain_matches`."""
    return blocks.groupBy(BLOCK_KEY).agg(
        F.min("response_length").alias("shortest"),
        F.max("response_length").alias("longest"),
        collect_set("cache_hit").alias("cache_flags"),
    )


def may_contain_matches() -> Column:
    """Check from a block's statistics whether any of its rows could match a search's `filters`."""
    filters = col("filters")
    predicates = {
        "from_length": col("longest") >= filters["from_length"],
        "to_length": col("shortest") <= filters["to_length"],
        "cache_hit": array_contains("cache_flags", filters["cache_hit"]),
    }
    return all_of(
        filters[name].isNull() | predicate for name, predicate in predicates.items()
    )


def _candidate_buckets(
    gid: Column, session: Column, ngrams: Column, code: Column, method: Column
) -> Column:
    """Return the buckets containing all rows with these values, likely most selective first."""

    def add_prefix(prefix: str, value: Column) -> Column:
        return concat(lit(f"{prefix}:"), value)

    rare_code = when((code != "200") & ~code.startswith("!"), code)
    rare_method = when(method != "GET", method)
    buckets = concat(
        array(add_prefix("gid", gid), add_prefix("session", session)),
        transform(array_distinct(ngrams), lambda ngram: add_prefix("url", ngram)),
        array(
            add_prefix("code", rare_code), add_prefix("method", rare_method), lit("all")
        ),
    )
    return array_compact(buckets)


def _bucket_expressions(searches: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the bucket a search reads and the buckets a log row belongs to."""
    filters = col("filters")
    start = shiftright(length(filters["url"]) - _NGRAM_LENGTH, 1) + 1
    middle_ngram = when(start > 0, substring(filters["url"], start, _NGRAM_LENGTH))

    def hash_to_slot(ngram: Column) -> Column:
        return pmod(F.hash(ngram), lit(_NGRAM_SLOTS))

    slot_flags = bytearray(_NGRAM_SLOTS)
    for (slot,) in searches.select(hash_to_slot(middle_ngram)).distinct().collect():
        slot_flags[slot] = 1

    def is_slot_set(ngram: Column) -> Column:
        return substring(lit(bytes(slot_flags)), hash_to_slot(ngram) + 1, 1) == lit(
            b"\1"
        )

    url_ngrams = regexp_extract_all("url", lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"))
    code = col("status_code").cast("string")
    ngrams = F.filter(url_ngrams, is_slot_set)
    row_buckets = _candidate_buckets(
        col("gid"), col("session_id"), ngrams, code, col("method")
    )
    search_buckets = _candidate_buckets(
        filters["gid"],
        filters["session_id"],
        array(middle_ngram),
        filters["code"],
        filters["method"],
    )
    return search_buckets[0], row_buckets


def _axis_positions(kind: int, rid: Column, timestamp: Column) -> list[Column]:
    """Return sortable positions on the `rid` and `ts` axes. A null bound sorts as unbounded."""
    return [
        struct(
            lit(axis).alias("axis"),
            (value.isNull() & (kind == _UPPER_BOUND)).alias("beyond"),
            (rid if axis == "rid" else lit(None)).alias("rid"),
            (timestamp if axis == "ts" else lit(None)).alias("ts"),
            lit(kind).alias("kind"),
        )
        for axis, value in (("rid", rid), ("ts", timestamp))
    ]


def _block_ranges(searches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the `first` and `last` block within each search's cursor and time bounds, if any.

    Search bounds are sorted together with each block's min and max values. A lower bound keeps
    blocks whose max sorts after it, and an upper bound keeps blocks whose min sorts before it.
    """
    min_max = array(
        *_axis_positions(_BLOCK_EXTREME, F.min("rid"), F.min("ts")),
        *_axis_positions(_BLOCK_EXTREME, F.max("rid"), F.max("ts")),
    )
    bounds = array(
        *_axis_positions(
            _LOWER_BOUND, col("filters.start_after"), col("filters.from_time")
        ),
        *_axis_positions(
            _UPPER_BOUND, col("filters.end_before"), col("filters.to_time")
        ),
    )
    block_endpoints = blocks.groupBy(BLOCK_KEY).agg(min_max.alias("marks"))
    search_endpoints = searches.select(*_BUCKET_KEY, "lookup_id", bounds.alias("marks"))
    combined = block_endpoints.unionByName(search_endpoints, allowMissingColumns=True)
    endpoints = materialize(combined.select(*BLOCK_KEY, "lookup_id", inline("marks")))
    timeline = Timeline(
        endpoints, [*_BUCKET_KEY, "axis"], ["beyond", "rid", "ts", "kind", "lookup_id"]
    )

    is_lower = col("kind") == _LOWER_BOUND
    boundary_block = when(is_lower, col("above")).otherwise(col("below"))
    return (
        timeline.scan(endpoints, above=min_after("block"), below=max_before("block"))
        .filter(col("kind") != _BLOCK_EXTREME)
        .groupBy("lookup_id")
        .agg(
            F.max(when(is_lower, boundary_block)).alias("first"),
            F.min(when(~is_lower, boundary_block)).alias("last"),
            every(boundary_block.isNotNull()).alias("possible"),
        )
        .filter(col("possible") & (col("first") <= col("last")))
        .drop("possible")
    )
