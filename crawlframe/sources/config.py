"""Manually maintained configuration: interception rules, URL patterns, proxies and user agents.

Configuration is loaded and validated before a job starts, then distributed to tasks as column
expressions or broadcast tables. Row count and size limits are enforced at load time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    btrim,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from crawlframe.functions.columns import ColumnOrName, any_of, as_column, typed_literal
from crawlframe.settings import UA_TYPES, ConfigError, raise_if_invalid

MAX_RULES = 10_000
MAX_LINES = 1_000_000
MAX_BYTES = 32 << 20

UNIX_LINES_FLAG = "(?d)"

_ASCII_SPACE = " \t\n\v\f\r"

# Backreferences, named groups, unterminated quoting and comments change meaning in an alternation.
_UNCOMBINABLE_PATTERN = re.compile(r"\\[1-9kQ]|\(\?<[A-Za-z]|\(\?[A-Za-z]*x")


def _collect_with_limit(df: DataFrame, max_rows: int, subject: str) -> list[Row]:
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows or arrow_table.nbytes > MAX_BYTES:
        raise ConfigError(
            f"the {subject} have more than {max_rows} rows or {MAX_BYTES} bytes"
        )
    return [Row(**row) for row in arrow_table.to_pylist()]


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches anywhere in `text`. Only LF is treated as a line terminator."""
    return as_column(text).rlike(UNIX_LINES_FLAG + pattern)


def matches_any_pattern(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Check whether any validated pattern matches, combining them into one regex where possible."""
    standalone = [
        pattern for pattern in patterns if _UNCOMBINABLE_PATTERN.search(pattern)
    ]
    combined = "|".join(
        f"(?:{p})"
        for p in dict.fromkeys(patterns)
        if not _UNCOMBINABLE_PATTERN.search(p)
    )
    return any_of(
        matches_pattern(text, pattern)
        for pattern in filter(None, [combined, *standalone])
    )


def find_invalid_patterns(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Find the patterns that Spark's regex engine rejects, using recursive bisection."""
    pattern_col = explode(typed_literal(list(patterns), "array<string>")).alias(
        "pattern"
    )
    try:
        spark.range(0, 1, 1, 1).select(pattern_col).filter("'' RLIKE pattern").collect()
    except (PySparkException, Py4JJavaError):
        if len(patterns) <= 1:
            return list(patterns)
        mid = len(patterns) // 2
        return find_invalid_patterns(spark, patterns[:mid]) + find_invalid_patterns(
            spark, patterns[mid:]
        )
    return []


@dataclass(frozen=True)
class Rule:
    """An interception rule that stubs matching requests. The lowest matching `priority` wins.

    `negate` inverts the URL pattern only. A rule without a method applies to all methods.
    """

    priority: int
    rule_name: str
    url_regex: str
    method: str | None = None
    negate: bool = False
    status_code: int = 200
    response_headers: Sequence[Mapping[str, str]] | None = None
    response_body: bytes | None = None


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Load rules sorted by priority, raising a `ConfigError` that lists every invalid rule."""
    rules = [
        Rule(**row.asDict())
        for row in _collect_with_limit(rules_df, MAX_RULES, "rules")
    ]
    patterns = [rule.url_regex for rule in rules if rule.url_regex is not None]
    invalid_patterns = {None, *find_invalid_patterns(rules_df.sparkSession, patterns)}
    priority_counts = Counter(rule.priority for rule in rules)
    errors = []
    for rule in rules:
        checks = {
            "has no name": rule.rule_name is None,
            "needs a priority of its own": rule.priority is None
            or priority_counts[rule.priority] > 1,
            f"has the bad pattern {rule.url_regex!r}": rule.url_regex
            in invalid_patterns,
            f"has the bad status {rule.status_code}": rule.status_code
            not in range(100, 1000),
        }
        errors += [
            f"{rule.rule_name!r} {message}"
            for message, failed in checks.items()
            if failed
        ]
    raise_if_invalid("interception rules", errors)
    return sorted(rules, key=lambda rule: rule.priority)


@dataclass(frozen=True)
class Pool:
    """Trimmed, non-blank list entries keyed by line number. Duplicates increase sampling weight."""

    name: str
    lines: Mapping[int, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, name: str, lines: Mapping[int, str]) -> Pool:
        """Build a pool from raw lines, trimming whitespace and dropping blank lines."""
        trimmed = (
            (line_id, line.strip(_ASCII_SPACE))
            for line_id, line in sorted(lines.items())
        )
        return cls(name, {line_id: entry for line_id, entry in trimmed if entry})

    @property
    def entries(self) -> list[str]:
        """The entries in line order."""
        return list(self.lines.values())

    def required(self) -> Pool:
        """Return this pool, raising `ConfigError` if it is empty."""
        if not self.lines:
            raise ConfigError(f"the list {self.name!r} has no entries")
        return self

    def draw(self, seed: int, *key_columns: ColumnOrName) -> Column:
        """Return the `slot` of a uniformly sampled entry.

        Sampling hashes `key_columns`, so it is deterministic across task retries and reruns.
        """
        key_hash = xxhash64(lit(f"{seed}:{self.name}"), *key_columns)
        return pmod(key_hash, lit(max(len(self.lines), 1))).cast("int")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a broadcast lookup table of (slot, line_id, entry) rows.

        Unlike literals, its values never appear in the query plan.
        """
        columns = {
            "slot": pa.array(range(len(self.lines)), pa.int32()),
            "line_id": pa.array(list(self.lines), pa.int64()),
            "entry": pa.array(self.entries, pa.string()),
        }
        return broadcast(spark.createDataFrame(pa.table(columns)))


def list_entries(config_lines: DataFrame, name: str) -> DataFrame:
    """Return the trimmed, non-blank entries of the named list as a DataFrame."""
    entry = btrim("entry", lit(_ASCII_SPACE))
    return config_lines.filter((col("list_name") == name) & (entry != "")).select(
        entry.alias("entry")
    )


def load_pools(config_lines: DataFrame, *names: str) -> list[Pool]:
    """Load a pool for each named list from a (line_id, list_name, entry) table."""
    rows = _collect_with_limit(
        config_lines.filter(col("list_name").isin(*names)), MAX_LINES, "list lines"
    )
    return [
        Pool.of(name, {row.line_id: row.entry for row in rows if row.list_name == name})
        for name in names
    ]


def read_proxy_file(spark: SparkSession, path: str | None) -> Pool:
    """Read proxies from a text file, one per line.

    Returns an empty pool if `path` is None, and raises `ConfigError` if the file has no entries.
    """
    if path is None:
        return Pool("proxies")
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", "\n"))
    )
    lines_by_id = {
        index + 1: line
        for index, line in _collect_with_limit(lines, MAX_LINES, "proxies")
    }
    return Pool.of("proxies", lines_by_id).required()


def read_agent_file(spark: SparkSession, path: str) -> list[Pool]:
    """The user agents of a JSON file like {"desktop": ["…"], "mobile": ["…"]}."""
    try:
        ((text,),) = _collect_with_limit(
            spark.read.text(path, wholetext=True), 1, "user agents"
        )
        agents_by_type = json.loads(text)
        if not all(isinstance(agents_by_type[name], list) for name in UA_TYPES):
            raise ValueError("each type needs a list")
        return [
            Pool.of(name, dict(enumerate(agents_by_type[name], start=1)))
            for name in UA_TYPES
        ]
    except (
        PySparkException,
        ValueError,
        LookupError,
        TypeError,
        AttributeError,
    ) as error:
        raise ConfigError(
            f"the user agents in {path} are unreadable: {error}"
        ) from error


@dataclass(frozen=True)
class Identities:
    """The proxy pool and per-type user-agent pools for outbound requests.

    With no proxies, requests are sent directly; with no user agents, the caller's is preserved.
    """

    proxies: Pool = field(default_factory=lambda: Pool("proxies"))
    agents: Sequence[Pool] = field(
        default_factory=lambda: [Pool(name) for name in UA_TYPES]
    )


def load_identities(
    config_lines: DataFrame,
    proxy_file: str | None = None,
    agent_file: str | None = None,
) -> Identities:
    """Load the 'proxies', 'desktop' and 'mobile' pools, all of which must be non-empty.

    `proxy_file` and `agent_file` override the corresponding lists in `config_lines`.
    """
    proxies, *agents = load_pools(config_lines, "proxies", *UA_TYPES)
    if proxy_file is not None:
        proxies = read_proxy_file(config_lines.sparkSession, proxy_file)
    if agent_file is not None:
        agents = read_agent_file(config_lines.sparkSession, agent_file)
    return Identities(proxies.required(), [pool.required() for pool in agents])
