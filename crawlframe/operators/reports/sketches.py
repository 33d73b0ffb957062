"""Bounded-size summaries: distinct counts, quantiles, heavy hitters, membership and similarity."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import is_fetch
from crawlframe.functions.times import utc_day
from crawlframe.keys import CACHE_KEY
from crawlframe.operators.core.skew import SaltedLookup, row_count
from crawlframe.sources.scratch import materialize

# 2**14 registers: at most 16 kB per sketch, with a standard error under 1%.
_HLL_BITS = 14

# Each key sets 5 bits of one 64-bit word. At 13 bits per key, the false positive rate is under 1%.
_BITS_PER_KEY = 13
_BLOOM_NUM_HASHES = 5
_SHARD_WORDS = 8_192

# An instance's signature holds up to 4,000 of its smallest URL hashes. They are selected in four
# buckets because Spark only pushes a window limit below the shuffle for up to 1,000 rows.
_SIGNATURE_PARTS = 4
_PART_SIZE = 1_000
_MAX_HASH = 2**63 - 1

# Candidate generation uses just enough hashes for a pair at the threshold to share the expected
# count on average. The probability that it shares fewer than the minimum is about 1e-8.
_EXPECTED_SHARED_HASHES = 40
_MIN_SHARED_HASHES = 10


def daily_summaries(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (`summary`) of the fingerprints for each instance and day."""
    sketch = hll_sketch_agg(xxhash64("gid"), _HLL_BITS).alias("summary")
    return log.groupBy("instance", utc_day("ts").alias("dt")).agg(sketch)


def estimate_distinct_requests(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct fingerprints from `daily_summaries`."""
    # Window partitions stay small: one row per day for each instance.
    window = Window.partitionBy("instance").orderBy(unix_date("dt"))
    merged_sketch = hll_union_agg("summary")
    return sketches.select(
        "instance",
        "dt",
        hll_sketch_estimate("summary").alias("gids_day"),
        hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "gids_week"
        ),
        hll_sketch_estimate(merged_sketch.over(window)).alias("gids_to_date"),
    )


def size_quantiles(log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate fetched response size quantiles per host, with rank error at most 1/`accuracy`."""
    fetches = log.filter(is_fetch() & (col("response_length") >= 0))
    host_stats = (
        fetches.select("rid", "host", "response_length")
        .distinct()
        .groupBy("host")
        .agg(
            count("*").alias("responses"),
            F.min("response_length").alias("min_bytes"),
            percentile_approx("response_length", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            F.max("response_length").alias("max_bytes"),
        )
    )
    quantiles = [
        col("quantiles")[i].alias(f"p{q}_bytes") for i, q in enumerate((50, 90, 99))
    ]
    return host_stats.select("host", "responses", "min_bytes", *quantiles, "max_bytes")


def hot_urls(log: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return exact counts for URLs that account for at least 1/`one_in` of all attempts."""
    counts = log.groupBy("url").agg(count_distinct("rid").alias("attempts"))
    return counts.filter(
        col("attempts") * one_in >= counts.agg(F.sum("attempts")).scalar()
    )


def _bloom_filter_position(num_words: int) -> list[Column]:
    """Return a key's shard, word index and bit mask in a Bloom filter of `num_words` words."""
    word_index = pmod(xxhash64(*CACHE_KEY), lit(num_words))
    bit_hash = xxhash64(lit("bits"), *CACHE_KEY)
    bits = [
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(_BLOOM_NUM_HASHES)
    ]
    return [
        floor(word_index / _SHARD_WORDS).alias("shard"),
        (word_index % _SHARD_WORDS).cast("int").alias("word"),
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).alias("mask"),
    ]


def build_key_filter(versions: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the cache keys, as (shard, words) rows of bounded size."""
    keys = materialize(versions.select(*CACHE_KEY).distinct())
    num_words = math.ceil(row_count(keys) * _BITS_PER_KEY / 64) + 1
    zero_words = versions.sparkSession.range(num_words).select(
        floor(col("id") / _SHARD_WORDS), (col("id") % _SHARD_WORDS).cast("int"), lit(0)
    )
    return (
        keys.select(_bloom_filter_position(num_words))
        .union(zero_words)
        .groupBy("shard", "word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy("shard")
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
    )


def probe_key_filter(requests: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter for each requested key. `maybe_cached` has no false negatives."""
    num_words = key_filter.agg(F.sum(F.size("words"))).first()[0]
    filter_words = key_filter.select("shard", posexplode("words").alias("word", "bits"))
    all_bits_set = col("bits").bitwiseAND(col("mask")) == col("mask")
    return (
        requests.groupBy(*CACHE_KEY)
        .agg(count_distinct("rid").alias("requests"))
        .select("*", *_bloom_filter_position(num_words))
        .join(filter_words, ["shard", "word"])
        .select(*CACHE_KEY, "requests", all_bits_set.alias("maybe_cached"))
    )


def instance_overlap(log: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Find instance pairs whose URL sets have a Jaccard similarity of at least `min_overlap`.

    Similarity is exact for instances with few URLs and has a standard error under 0.01 otherwise.
    To avoid false negatives from that error, pairs somewhat below the threshold may be included.
    """
    signatures = materialize(_build_signatures(log))
    relaxed_threshold = 0.7 * min_overlap
    pairs = materialize(_candidate_pairs(signatures, min_overlap))
    joined = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        side_signatures = signatures.toDF(
            *(f"{name}_{side}" for name in signatures.columns)
        )
        joined = SaltedLookup(pairs, [f"instance_{side}"]).join(
            joined, side_signatures, "inner", f"instance_{other_side}"
        )

    cutoff = least("limit_a", "limit_b")
    union_hashes = F.filter(
        array_union("hashes_a", "hashes_b"), lambda value: value <= cutoff
    )
    jaccard = F.size(array_intersect("hashes_a", "hashes_b")) / F.size(union_hashes)
    estimates = joined.select("instance_a", "instance_b", jaccard.alias("overlap"))
    return estimates.filter(col("overlap") >= relaxed_threshold)


def _build_signatures(log: DataFrame) -> DataFrame:
    """Collect each instance's URL `hashes` up to a cutoff (`limit`) that bounds signature size."""
    url_hashes = log.select("instance", xxhash64("url").alias("hash")).distinct()
    bucketed = url_hashes.withColumn("part", pmod("hash", lit(_SIGNATURE_PARTS)))
    rank = row_number().over(Window.partitionBy("instance", "part").orderBy("hash"))
    cutoff = F.min(when(col("rank") == _PART_SIZE, col("hash")))
    return (
        bucketed.withColumn("rank", rank)
        .filter(col("rank") <= _PART_SIZE)
        .groupBy("instance")
        .agg(
            collect_list("hash").alias("hashes"),
            fill_null(cutoff, _MAX_HASH).alias("limit"),
        )
        .withColumn("hashes", F.filter("hashes", lambda value: value <= col("limit")))
    )


def _candidate_pairs(signatures: DataFrame, min_overlap: float) -> DataFrame:
    """Generate candidate pairs using prefix filtering (Bayardo, Ma and Srikant, 2007).

    A qualifying pair shares at least a known number k of its smallest hashes, so it still matches
    if each instance drops k - 1 of them. Each drops its most frequent hashes, which would
    otherwise make the self-join produce nearly every pair.
    """

    def required_matches(size: Column, fraction: float) -> Column:
        return least(ceil(F.round(size * fraction, 9)), lit(_MIN_SHARED_HASHES))

    smallest = F.slice(
        sort_array("hashes"), 1, math.ceil(_EXPECTED_SHARED_HASHES / min_overlap)
    )
    url_hashes = signatures.select("instance", explode(smallest).alias("hash"))
    hash_counts = url_hashes.groupBy("hash").agg(count("*").alias("visitors"))
    # Each window partition is bounded by the size of one signature.
    window = Window.partitionBy("instance")
    prefixes = materialize(
        SaltedLookup(url_hashes, ["hash"])
        .join(url_hashes, hash_counts, "inner", spread_by="instance")
        .withColumn("size", count("*").over(window))
        .withColumn("left_out", required_matches(col("size"), min_overlap) - 1)
        .withColumn("rank", row_number().over(window.orderBy(desc("visitors"), "hash")))
        .filter((col("rank") > col("left_out")) & (col("visitors") > 1))
        .select("hash", struct("instance", "size", "left_out").alias("a"))
    )
    min_matches = required_matches(
        col("a.size") + col("b.size"), min_overlap / (1 + min_overlap)
    )
    return (
        SaltedLookup(prefixes, ["hash"])
        .join(prefixes, prefixes.withColumnRenamed("a", "b"), "inner", spread_by="a")
        .filter(col("a.instance") < col("b.instance"))
        .groupBy("a", "b")
        .count()
        .filter(col("count") + greatest("a.left_out", "b.left_out") >= min_matches)
        .select(
            col("a.instance").alias("instance_a"), col("b.instance").alias("instance_b")
        )
    )
