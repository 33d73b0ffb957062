"""Document quality rules recorded as a failure bitmask, using only built-in Spark functions.

Scanning the text is the expensive step, so it happens once: a metrics table stores each document's
metrics and one bit per failed rule. A policy is a versioned mask over those bits. Applying a
policy, comparing policies or running a rule ablation then reads only the metrics table.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_or,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crawlframe.functions.columns import bind, fill_null, sum_if
from crawlframe.llm.core.texts import WORD_PATTERN, extract_words
from crawlframe.settings import raise_if_invalid


class Rule(NamedTuple):
    """A quality rule, where `fails` is a SQL predicate on the metrics. Never reuse a `bit`."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(3, "symbols", "100 * n_symbols > 25 * n_words"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(7, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(8, "too_many_words", "n_words > 100000"),
)
_RULE_BITS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A named `version` of the list of `rules` that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        raise_if_invalid(
            "policy",
            (
                f"no rule is named {name!r}"
                for name in self.rules
                if name not in _RULE_BITS
            ),
        )

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(_RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASIC = Policy("basic-1", ("too_few_words", "repeated_words"))
STANDARD = Policy(
    "standard-1", tuple(name for name in _RULE_BITS if name != "too_many_words")
)
STRICT = Policy("strict-1", tuple(_RULE_BITS))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute metrics and `failure_bits` per (doc_id, text) row. Materialise the result before use.

    `word_chars`, `n_symbols`, `n_letters` and `n_capitals` count code points. `n_lines` counts the
    lines containing a word, and `n_dup_lines` those that duplicate an earlier one. `n_repeat_words`
    counts the words covered by repeated word trigrams.

    Null text is treated as empty and fails `too_few_words`. Each input row produces one output row,
    regardless of its doc_id. Other columns are ignored, and empty input gives empty output.
    """
    text = fill_null("text", "")
    tokenized = docs.select(
        "doc_id",
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping a-z and whitespace leaves little of typical prose for character counts to scan.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("unusual", f"[^{char_class}]+", ""))

    word_chars = length(concat_ws("", "words"))
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_letters": word_chars - length("unusual") + count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    metric_columns = (
        expr.cast("long").alias(name) for name, expr in metric_exprs.items()
    )
    return with_failure_bits(tokenized.select("doc_id", *metric_columns))


def with_failure_bits(metrics: DataFrame) -> DataFrame:
    """Evaluate all rules into `failure_bits`. Can refresh a stored table without the text."""
    bits = (shiftleft(F.expr(rule.fails).cast("long"), rule.bit) for rule in RULES)
    return metrics.withColumn("failure_bits", sum(bits))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `policy` version, a `kept` flag and any rejection `reasons` to each document."""
    reasons = (
        when(policy.violations().bitwiseAND(bit) != 0, name)
        for name, bit in _RULE_BITS.items()
    )
    return metrics.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.violations() == 0,
            "reasons": array_compact(array(*reasons)),
        }
    )


def ablate_rules(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Summarise the impact of each rule in a policy, omitting rules with no failures.

    `failed` counts the documents that fail the rule. `rescued` and `rescued_words` count the
    documents and words that would be kept without it. `implied_bits` holds the other rules that
    every failing document also fails, and `overlap_bits` those that at least one fails.
    """
    patterns = metrics.groupBy(policy.violations().alias("bits")).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = create_map(*(lit(value) for pair in _RULE_BITS.items() for value in pair))
    failures = patterns.select("*", explode(rules).alias("rule", "bit")).filter(
        "bits & bit != 0"
    )
    other_bits = col("bits").bitwiseXOR(col("bit"))
    return failures.groupBy("rule").agg(
        F.sum("documents").alias("failed"),
        sum_if(other_bits == 0, "documents").alias("rescued"),
        sum_if(other_bits == 0, "words").alias("rescued_words"),
        bit_and(other_bits).alias("implied_bits"),
        bit_or(other_bits).alias("overlap_bits"),
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Aggregate document counts, word counts and violation bits by old and new policy outcome."""
    outcomes = (old.violations() == 0).alias("kept_before"), (
        new.violations() == 0
    ).alias("kept")
    return metrics.groupBy(*outcomes).agg(
        count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        bit_or(old.violations().bitwiseOR(new.violations())).alias("deciding_bits"),
    )


def _filter_adjacent_duplicates(sorted_array: Column, key) -> Column:
    """Return the elements of a sorted array that share a `key` with an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(get(items, i - 1)), key(get(items, i + 1))
            ),
        )

    return bind(sorted_array, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting integers is far cheaper than sorting strings, so trigrams are first sorted by hash, with
    their position in the low bits. Only those with duplicate hashes are compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at"))

    starts = sequence(lit(0), size(words) - 3)
    keys = transform(
        starts, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = _filter_adjacent_duplicates(
        sort_array(keys), lambda key: shiftright(key, 32)
    )
    repeated = _filter_adjacent_duplicates(
        sort_array(transform(candidates, decode_key)), lambda t: t["text"]
    )
    covered = flatten(
        transform(repeated, lambda t: array(t["at"], t["at"] + 1, t["at"] + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)
