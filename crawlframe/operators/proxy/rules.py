"""Match interception rules and scope patterns to decide which requests to stub or drop."""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crawlframe.functions.columns import (
    ColumnOrName,
    typed_literal,
    fill_null,
    sql_text,
    sum_if,
)
from crawlframe.functions.responses import content_length_or_zero
from crawlframe.operators.core.patterns import PatternIndex
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.settings import raise_if_invalid
from crawlframe.sources.config import (
    UNIX_LINES_FLAG,
    Rule,
    matches_any_pattern,
    find_invalid_patterns,
)
from crawlframe.sources.inputs import SCHEMAS


def _build_rule_index(rules: Sequence[Rule]) -> PatternIndex:
    """Index the rules' URL patterns. Negated rules are skipped, as they match absent literals."""
    return PatternIndex(
        {i: rule.url_regex for i, rule in enumerate(rules) if not rule.negate}
    )


def _evaluate_unindexed_rules(
    sql_func: str, rules: Sequence[Rule], index: PatternIndex
) -> Column:
    """Apply `sql_func` to the positions of the unindexed rules, passing null for non-matches.

    Building one SQL string inside a lambda takes a single JVM call and avoids code generation,
    even for thousands of rules. Each pattern is still compiled only once.
    """

    def build_predicate(rule: Rule) -> str:
        pattern = sql_text(UNIX_LINES_FLAG + rule.url_regex)
        url_predicate = f"{'NOT ' * bool(rule.negate)}address RLIKE {pattern}"
        return (
            f"method = {sql_text(rule.method)} AND {url_predicate}"
            if rule.method
            else url_predicate
        )

    unindexed = ((i, rule) for i, rule in enumerate(rules) if i not in index.numbers)
    positions = "".join(
        f"if({build_predicate(rule)}, {i}, NULL), " for i, rule in unindexed
    )
    return expr(
        f"transform(array(url), address -> {sql_func}({positions}int(NULL)))[0]"
    )


def _indexed_match(rules: Sequence[Rule]) -> Column:
    """Return the rule position for a `PatternIndex.matches` row if the HTTP method also matches."""
    methods = typed_literal([rule.method or None for rule in rules], "array<string>")
    method_matches = fill_null(get(methods, "pattern_no") == col("method"), True)
    return when(method_matches, col("pattern_no"))


def with_first_matching_rule(
    requests: DataFrame, rules: Sequence[Rule], *columns: ColumnOrName
) -> DataFrame:
    """Select `columns` and add `rule_no`, the position of the first matching rule or null.

    Rules must be sorted by priority. Small rule sets are evaluated sequentially. In large sets,
    only negated rules and those without a literal are; the rest are joined to candidate requests,
    and the matches are aggregated to the one with the lowest priority value.
    """
    index = _build_rule_index(rules)
    unindexed_match = (
        _evaluate_unindexed_rules("coalesce", rules, index)
        if rules
        else lit(None).cast("int")
    )
    if not index.numbers:
        return requests.select(*columns, unindexed_match.alias("rule_no"))
    # Use explode to evaluate this once: Spark would recompute a projection for each candidate.
    request_struct = explode(
        array(struct(*columns, unindexed_match.alias("rule_no")))
    ).alias("request")
    candidates = index.matches(requests.select(request_struct, "method", "url"), "url")
    best_matches = candidates.groupBy("request").agg(
        F.min(_indexed_match(rules)).alias("indexed")
    )
    first_match = least("request.rule_no", "indexed")
    return best_matches.select(
        col("request").withField("rule_no", first_match).alias("row")
    ).select("row.*")


def get_rule_field(rules: Sequence[Rule], name: str) -> Column:
    """Return field `name` of the rule at position `rule_no`. A missing body defaults to empty."""
    values = [getattr(rule, name) for rule in rules]
    if name == "response_body":
        values = [b64encode(body or b"").decode() for body in values]
    data_type = StructType.fromDDL(SCHEMAS["intercept_rules"])[
        name
    ].dataType.simpleString()
    return get(typed_literal(values, f"array<{data_type}>"), "rule_no")


def rule_usage(log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Dry-run the rules on the log, counting matches, first matches and bytes avoided per rule."""
    index = _build_rule_index(rules)
    bytes_saved = when(~col("cache_hit"), content_length_or_zero()).alias("bytes")
    unindexed_matches = array_compact(
        _evaluate_unindexed_rules("array", rules, index)
    ).alias("tried")
    attempt_struct = explode(
        array(struct("rid", "host", bytes_saved, unindexed_matches))
    ).alias("attempt")
    all_matches = sort_array(concat("attempt.tried", "indexed"))
    ranked_matches = (
        index.matches(log.select(attempt_struct, "method", "url"), "url")
        .filter(isnotnull("pattern_no") | (size("attempt.tried") > 0))
        .groupBy("attempt")
        .agg(collect_set(_indexed_match(rules)).alias("indexed"))
        .select(
            "attempt.host",
            "attempt.bytes",
            posexplode(all_matches).alias("rank", "rule_no"),
        )
    )
    all_rules = log.sparkSession.range(len(rules)).select(
        col("id").cast("int").alias("rule_no")
    )
    is_first_match = col("rank") == 0
    usage = (
        ranked_matches.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            count("rank").alias("matched"),
            count_if(is_first_match).alias("won"),
            count_distinct(when(is_first_match, col("host"))).alias("hosts"),
            sum_if(is_first_match, "bytes").alias("bytes_avoided"),
        )
    )
    state = when(col("matched") == 0, "unused").when(col("won") == 0, "shadowed")
    return usage.select(
        *(
            get_rule_field(rules, name).alias(name)
            for name in ("priority", "rule_name")
        ),
        "matched",
        "won",
        "hosts",
        "bytes_avoided",
        state.otherwise("active").alias("state"),
    )


def allowed_hosts(crawl_starts: DataFrame) -> DataFrame:
    """Return the distinct allowed hosts across all crawls."""
    return crawl_starts.select(explode("allowed_hosts").alias("host")).distinct()


def filter_in_scope(
    requests: DataFrame, hosts: DataFrame, allow: Sequence[str], deny: Sequence[str]
) -> DataFrame:
    """Return the distinct requests that match an allowed host or URL pattern and no deny pattern.

    `allowed_by` records whether the host or a pattern matched. Cost grows slowly with the number
    of patterns, since a `PatternIndex` prefilters the ones to evaluate.
    """
    allow = list(dict.fromkeys(allow))
    deny = list(dict.fromkeys(deny))
    invalid_patterns = find_invalid_patterns(requests.sparkSession, [*allow, *deny])
    raise_if_invalid("scope patterns", map(repr, invalid_patterns))
    index = PatternIndex(dict(enumerate([*allow, *deny])))

    def matches_unindexed(patterns: Sequence[str], offset: int) -> Column:
        unindexed = [
            pattern
            for i, pattern in enumerate(patterns, offset)
            if i not in index.numbers
        ]
        return matches_any_pattern("url", unindexed)

    candidates = requests.filter(~matches_unindexed(deny, len(allow)))
    if index.numbers:
        # Deny patterns are numbered last, so the highest match tells whether any of them matched.
        matches = index.matches(candidates, "url").groupBy(requests.columns)
        candidates = matches.agg((F.max("pattern_no") < len(allow)).alias("allowed"))
        candidates = candidates.filter(fill_null("allowed", True))
    else:
        candidates = candidates.distinct().withColumn("allowed", lit(False))
    host_allowlist = hosts.select("host", lit("host").alias("allowed_by")).distinct()
    allowed_by_pattern = when(col("allowed") | matches_unindexed(allow, 0), "pattern")
    return (
        SaltedLookup(requests, ["host"])
        .join(candidates, host_allowlist)
        .select(
            *requests.columns,
            coalesce("allowed_by", allowed_by_pattern).alias("allowed_by"),
        )
        .filter(col("allowed_by").isNotNull())
    )
