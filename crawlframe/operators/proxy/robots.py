"""Check requests against their site's stored robots.txt, following RFC 9309."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    lag,
    left,
    length,
    lit,
    lower,
    posexplode,
    position,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from crawlframe.functions import urls
from crawlframe.functions.columns import fill_null
from crawlframe.keys import PAGE_ORDER
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_latest_records

_ROBOTS_PATH = "/robots.txt"
_DIRECTIVE_PATTERN = (
    r"(?is)\A\uFEFF?\s*(user-agent|allow|disallow)\s*:\s*([^#]*[^#\s])?"
)


def robots_rules(pages: DataFrame, user_agent: str = "*") -> DataFrame:
    """Return one row per `origin` with the `rules` for a user agent, highest precedence first.

    Falls back to the rules for '*' if the file does not list the user agent.
    """
    files = pages.filter(col("url").endswith(_ROBOTS_PATH))
    latest = get_latest_records(
        files.select("url", *PAGE_ORDER, "status_code", "body"), ["url"], PAGE_ORDER
    )
    lines = (
        latest.filter(col("status_code") == 200)
        .select("url", posexplode(split("body", r"[\r\n]+")).alias("line_no", "line"))
        .withColumn("field", lower(regexp_extract("line", _DIRECTIVE_PATTERN, 1)))
        .withColumn("value", regexp_extract("line", _DIRECTIVE_PATTERN, 2))
        .filter(col("field") != "")
    )

    # Each window partition and collected list is bounded by the number of lines in one file.
    file_window = Window.partitionBy("url").orderBy("line_no")
    is_agent_line = col("field") == "user-agent"
    lines = lines.withColumn(
        "opens", is_agent_line & ~lag(is_agent_line, 1, False).over(file_window)
    )
    group_start = F.max(when(col("opens"), col("line_no"))).over(file_window)
    has_agent = bool_or(is_agent_line & (lower("value") == user_agent.lower()))
    effective_agent = when(
        has_agent.over(Window.partitionBy("url")), user_agent.lower()
    ).otherwise("*")
    lines = lines.withColumn("ours", effective_agent)
    matches_agent = is_agent_line & (lower("value") == col("ours"))
    last_match_line = F.max(when(matches_agent, col("line_no"))).over(file_window)
    rule = struct(
        (-length("value")).alias("brevity"),
        (col("field") == "disallow").alias("disallows"),
        "value",
        col("value").endswith("$").alias("anchored"),
        split(regexp_replace("value", r"\$\z", ""), r"\*").alias("pieces"),
    )
    return (
        lines.withColumn("applies", last_match_line >= group_start)
        .filter(col("applies") & ~is_agent_line & (col("value") != ""))
        .groupBy("url")
        .agg(sort_array(collect_list(rule)).alias("rules"))
        .select(left("url", length("url") - len(_ROBOTS_PATH)).alias("origin"), "rules")
    )


def _matches(rule: Column, target: Column) -> Column:
    """Match the literal segments between wildcards from left to right, without backtracking."""

    def consume_segment(remaining: Column, segment: Column) -> Column:
        pos = position(segment, remaining)
        return when(pos > 0, substr(remaining, pos + length(segment)))

    segments = rule["pieces"]
    is_anchored = rule["anchored"]
    unanchored = F.slice(
        segments, 2, greatest(size(segments) - 1 - is_anchored.cast("int"), lit(0))
    )
    remaining = aggregate(
        unanchored, consume_segment(target, segments[0]), consume_segment
    )
    return target.startswith(segments[0]) & (
        when(~is_anchored, remaining.isNotNull())
        .when(size(segments) == 1, remaining == "")
        .otherwise(remaining.endswith(element_at(segments, -1)))
    )


def check_robots(
    requests: DataFrame, pages: DataFrame, user_agent: str = "*"
) -> DataFrame:
    """Return whether each request is `allowed` and its highest-precedence matching `pattern`."""
    targets = requests.select(
        "rid",
        urls.origin_of("url").alias("origin"),
        urls.request_target("url").alias("target"),
    )
    first_match = get(F.filter("rules", lambda rule: _matches(rule, col("target"))), 0)
    return (
        SaltedLookup(targets, ["origin"])
        .join(targets.distinct(), robots_rules(pages, user_agent))
        .select("rid", first_match.alias("rule"))
        .select(
            "rid",
            (~fill_null("rule.disallows", False)).alias("allowed"),
            col("rule.value").alias("pattern"),
        )
    )
