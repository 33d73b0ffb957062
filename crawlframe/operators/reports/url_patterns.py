"""Infer URL templates for each site and propose rules to skip those not worth fetching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from crawlframe.functions import headers, urls
from crawlframe.functions.columns import fill_null, sum_if
from crawlframe.functions.responses import is_success, content_length_or_zero
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.proxy.rules import with_first_matching_rule
from crawlframe.sources.config import Rule
from crawlframe.sources.scratch import materialize

_MEASURES = ("attempts", "failures", "intercepted", "bytes_fetched", "asset_bytes")


def _escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that `text` is matched literally."""
    return regexp_replace(text, r"[\\.^$|?*+()\[\]{}]", r"\\$0")


def _traffic_by_path(log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    media_type = headers.media_type(
        headers.get_first_logged_header("response_headers", "Content-Type")
    )
    attempts = with_first_matching_rule(
        log.filter(~col("cache_hit")),
        rules,
        "rid",
        urls.origin_of("url").alias("site"),
        urls.path_of("url").alias("path"),
        "status_code",
        content_length_or_zero().alias("bytes"),
        (~media_type.rlike("html|json|xml|text/plain|text/csv")).alias("is_asset"),
    )
    return (
        attempts.distinct()
        .groupBy("site", "path")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_success()).alias("failures"),
            count("rule_no").alias("intercepted"),
            F.sum("bytes").alias("bytes_fetched"),
            sum_if(col("is_asset"), "bytes").alias("asset_bytes"),
        )
    )


def _infer_path_templates(paths: DataFrame, min_distinct: int) -> DataFrame:
    """Infer a `template` and a matching `path_regex` for each path.

    Digit sequences always become placeholders. A whole segment becomes a placeholder if its
    position has at least `min_distinct` distinct values across the site's paths of the same
    depth, unless at least that many paths share the segment.
    """
    position_keys = ["site", "length", "pos"]
    tokens = split(substr("path", lit(2)), "/")
    segments = paths.select(
        "site", "path", size(tokens).alias("length"), posexplode(tokens)
    )
    segments = segments.withColumn("word", regexp_replace("col", "[0-9]+", "0")).drop(
        "col"
    )
    frequencies = segments.groupBy(*position_keys, "word").agg(count("*").alias("uses"))
    cardinality = frequencies.groupBy(*position_keys).agg(count("*").alias("variety"))
    stats = SaltedLookup(segments, [*position_keys, "word"]).join(
        segments, frequencies, "inner", spread_by="path"
    )
    stats = SaltedLookup(segments, position_keys).join(
        stats, cardinality, "inner", spread_by="path"
    )

    is_variable = (
        (col("variety") >= min_distinct)
        & (col("uses") < min_distinct)
        & (col("word") != "")
    )
    literal = when(
        is_variable, regexp_extract("word", r"\.[A-Za-z0]{1,5}\z", 0)
    ).otherwise(col("word"))
    segment_pattern = struct(
        "pos",
        concat_ws(
            "", when(is_variable, "{name}"), replace(literal, lit("0"), lit("{n}"))
        ),
        concat_ws(
            "",
            when(is_variable, "[^/?#]+"),
            replace(_escape_regex(literal), lit("0"), lit("[0-9]+")),
        ),
    ).cast("struct<pos: int, shown: string, regex: string>")
    return (
        stats.groupBy("site", "path")
        .agg(sort_array(collect_list(segment_pattern)).alias("pieces"))
        .select(
            "site",
            "path",
            concat_ws("/", lit(""), "pieces.shown").alias("template"),
            concat_ws("/", lit(""), "pieces.regex").alias("path_regex"),
        )
    )


def discover_url_patterns(
    log: DataFrame,
    rules: Sequence[Rule],
    min_distinct: int = 4,
    min_attempts: int = 3,
    min_wasted_bytes: int = 1_000_000,
) -> DataFrame:
    """Aggregate traffic by site and URL template, adding a rule `proposal` and its `url_regex`.

    'deny' proposes a scope pattern for a template that always fails. 'stub' proposes an
    interception rule for one whose bytes are nearly all assets, such as images and archives. No
    rule is proposed for templates that the existing rules already cover.
    """
    paths = materialize(_traffic_by_path(log, rules))
    templates = (
        paths.join(_infer_path_templates(paths, min_distinct), ["site", "path"])
        .groupBy("site", "template")
        .agg(
            F.min("path_regex").alias("path_regex"),
            count("*").alias("paths"),
            *(F.sum(name).alias(name) for name in _MEASURES),
        )
    )
    attempts = col("attempts")
    asset_bytes = col("asset_bytes")
    proposal = (
        when(col("intercepted") == attempts, "covered")
        .when((attempts >= min_attempts) & (col("failures") == attempts), "deny")
        .when(
            (asset_bytes >= min_wasted_bytes)
            & (asset_bytes >= 0.9 * col("bytes_fetched")),
            "stub",
        )
    )
    regex = concat(lit("^"), _escape_regex(col("site")), "path_regex", lit("([?#]|$)"))
    return templates.select(
        "site",
        "template",
        "paths",
        *_MEASURES,
        fill_null(proposal, "keep").alias("proposal"),
        regex.alias("url_regex"),
    )
