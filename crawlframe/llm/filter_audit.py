"""Audit document filter overlap by measuring what each filter removes in every execution order.

Filters are evaluated once per document to produce a failure bitmask. Results for every order are
derived from the counts per bitmask. With five filters, each group has at most 32 bitmasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    ceil,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    size,
    struct,
    unhex,
    xxhash64,
)

from crawlframe.functions.columns import typed_literal, fill_null, sum_if
from crawlframe.llm.core.staging import join_lookup_table, stage, staged
from crawlframe.llm.core.texts import extract_words
from crawlframe.settings import raise_if_invalid

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


class Filter(NamedTuple):
    """A document filter identified by one `letter`, with a `fails(text, words)` predicate.

    If `fails` is None, the filter removes exact duplicates, keeping the smallest doc_id per text.
    """

    letter: str
    fails: Callable[[Column, Column], Column] | None = None


FILTERS = (
    Filter("A", lambda text, words: size(words) < 50),
    Filter(
        "B",
        lambda text, words: _count(array_distinct(words)) * 100 < _count(words) * 65,
    ),
    Filter("C", lambda text, words: _count_uppercase(text) * 20 > length(text)),
    Filter("D", lambda text, words: text.rlike("[#$%&*|]")),
    Filter("E"),
)

# Maps each loss metric to the label column that must equal 1 for a removed document to count.
LOSS_LABELS = {"good_lost": "quality", "toxic_lost": "toxic"}


def _count(items: Column) -> Column:
    return size(items).cast("long")


def _count_uppercase(text: Column) -> Column:
    return regexp_count(text, lit("[A-Z]")).cast("long")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter] = FILTERS,
    part: str = "source",
    losses: Mapping[str, str] = LOSS_LABELS,
) -> DataFrame:
    """Return metrics per part, order and step; see `failure_patterns`, `evaluate_filter_orders`."""
    return evaluate_filter_orders(
        failure_patterns(docs, labels, filters, part, losses), filters
    )


@staged
def failure_patterns(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter] = FILTERS,
    part: str = "source",
    losses: Mapping[str, str] = LOSS_LABELS,
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Count total and labelled `documents`, grouped by `part` and failure bitmask (`bits`).

    Bit 0 is the first filter. Duplicates are detected across the whole table, regardless of part or
    whether the original passes. Each task compares about `task_bytes` of one text's duplicates.

    Null text and part values are treated as ''. Every row is counted, including repeated rows. Rows
    with the same doc_id are not duplicates of each other, and rows with a null doc_id match neither
    duplicates nor labels. If a document has several label rows, any value of 1 counts. Other
    columns are ignored, and empty input produces empty output.
    """
    _validate_filters(filters)
    text = fill_null("text", "")
    texts_df = docs.select(
        "doc_id",
        fill_null(col(part).cast("string"), "").alias("part"),
        unhex(md5(text)).alias("variant"),
        _text_hash(text).alias("hash"),
        text.alias("text"),
    )
    # `variant` distinguishes rows with the same doc_id but different text.
    key_cols = ["doc_id", "part", "variant"]
    predicate_bits = (
        shiftleft(
            fill_null(rule.fails(col("text"), col("words")), False).cast("int"), bit
        )
        for bit, rule in enumerate(filters)
        if rule.fails
    )
    metrics = octet_length("text").alias("bytes"), sum(predicate_bits, lit(0)).alias(
        "bits"
    )
    evaluated_df = stage(
        texts_df.withColumn("words", extract_words("text")).select(
            *key_cols, "hash", *metrics
        )
    )

    failures_df = evaluated_df.select(*key_cols, "bits", lit(1).alias("rows"))
    if dedup_bits := sum(
        1 << bit for bit, rule in enumerate(filters) if not rule.fails
    ):
        duplicates_df = _find_exact_duplicates(texts_df, evaluated_df, task_bytes)
        failures_df = failures_df.union(
            duplicates_df.select(*key_cols, lit(dedup_bits), lit(0))
        )
    combined_df = failures_df.groupBy(*key_cols).agg(
        bit_or("bits").alias("bits"), F.sum("rows").alias("rows")
    )
    label_flags = (
        bool_or(col(label) == 1).alias(name) for name, label in losses.items()
    )
    label_flags_df = labels.groupBy("doc_id").agg(struct(*label_flags).alias("is"))
    return (
        stage(combined_df)
        .join(stage(label_flags_df), "doc_id", "left")
        .groupBy("part", "bits")
        .agg(
            F.sum("rows").alias("documents"),
            *(sum_if(col("is")[name], "rows").alias(name) for name in losses),
        )
    )


def _text_hash(text: Column) -> Column:
    return xxhash64(text)


def _find_exact_duplicates(
    texts_df: DataFrame, evaluated_df: DataFrame, task_bytes: int
) -> DataFrame:
    """Return rows whose hash and text match a row with a smaller doc_id.

    Only texts with a repeated hash enter the semi join. Its right side needs just the smallest
    doc_id per text, and is replicated across salts to handle skew from heavily duplicated texts.
    """
    # Each shuffled row has about 64 bytes of overhead in addition to its text.
    num_salts = ceil(F.sum(col("bytes").cast("long") + 64) / task_bytes).alias("salts")
    is_repeated = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    repeated_df = stage(
        evaluated_df.groupBy("hash")
        .agg(num_salts, is_repeated)
        .filter("recurs")
        .drop("recurs")
    )
    candidates_df = stage(
        join_lookup_table(texts_df, repeated_df, ["hash"], "doc_id", "inner")
    )

    salted_df = candidates_df.withColumn(
        "salt", pmod(xxhash64("doc_id"), "salts")
    ).alias("later")
    originals_df = (
        candidates_df.groupBy("hash", "text", "salts")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .alias("earlier")
    )
    keys_match = [
        col(f"later.{name}") == col(f"earlier.{name}")
        for name in ("hash", "salt", "text")
    ]
    # Force a sort-merge join: duplicates compress well, so Spark could wrongly broadcast them.
    return salted_df.join(
        originals_df.hint("merge"),
        [*keys_match, col("earlier.doc_id") < col("later.doc_id")],
        "left_semi",
    )


def evaluate_filter_orders(
    patterns: DataFrame, filters: Sequence[Filter] = FILTERS
) -> DataFrame:
    """Compute metrics for each `filter_order` and 1-based `step` from `failure_patterns` counts.

    `kept` counts documents remaining after the step, `removed` counts those it drops, and the loss
    columns count the labelled documents among those dropped. `redundant` counts documents that fail
    this filter but were already removed, and `unique_fails` those that fail only this filter.
    `shapley` is the filter's total removals across all orders. All-zero rows are included.
    """
    _validate_filters(filters)
    filter_bits = {rule.letter: 1 << bit for bit, rule in enumerate(filters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[letter],
            "earlier": sum(filter_bits[previous] for previous in order[:i]),
        }
        for order in permutations(filter_bits)
        for i, letter in enumerate(order)
    ]
    steps_col = typed_literal(
        steps, "array<struct<filter_order string, step int, own int, earlier int>>"
    )
    fails, failed_earlier = (
        col("bits").bitwiseAND(col(mask)) != 0 for mask in ("own", "earlier")
    )
    # If a document fails n filters, each one is the first to remove it in 1/n of all orders.
    contribution = expr(
        f"documents * ({math.factorial(len(filter_bits))} div greatest(bit_count(bits), 1))"
    )
    loss_cols = patterns.drop("part", "bits", "documents").columns
    return (
        patterns.select("*", inline(steps_col))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(~fails & ~failed_earlier, "documents").alias("kept"),
            sum_if(fails & ~failed_earlier, "documents").alias("removed"),
            sum_if(fails & failed_earlier, "documents").alias("redundant"),
            sum_if(col("bits") == col("own"), "documents").alias("unique_fails"),
            *(sum_if(fails & ~failed_earlier, name).alias(name) for name in loss_cols),
            sum_if(fails, contribution).alias("shapley"),
        )
    )


def _validate_filters(filters: Sequence[Filter]) -> None:
    letters = {rule.letter for rule in filters if len(rule.letter) == 1}
    checks = {
        f"there must be 1 to {MAX_FILTERS}": not 0 < len(filters) <= MAX_FILTERS,
        "each needs one letter of its own": len(letters) < len(filters),
    }
    raise_if_invalid(
        "filters", (message for message, failed in checks.items() if failed)
    )
