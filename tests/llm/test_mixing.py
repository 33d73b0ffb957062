"""Tests for weighted source mixing."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from crawlframe.llm import queries
from crawlframe.llm.mixing import MixConfig, mix_sources, plan_mix
from crawlframe.settings import ConfigError
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset, records


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {None: 500, "b": 10, "a": 400, "B": 90, "c": 0}
    # In sort order, the weights are B=1, a=2, b=3, c=1 and null=2; b and c reach their caps.
    assert queries.TRAINING_MIX.targets(sizes) == {
        "B": 194,
        "a": 388,
        "b": 30,
        "c": 0,
        None: 388,
    }
    assert MixConfig({"a": 1, "b": 1}, budget=10).targets(sizes) == dict.fromkeys(
        sizes, 0
    ) | {"a": 1200, "b": 30}


def test_rejects_negative_weight():
    with pytest.raises(ConfigError):
        MixConfig({"a": -1}).targets({"a": 1})


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * int(rng.paretovariate(1.5) * 5) for _ in range(900)),
    ]
    sources = rng.choices(
        ["hot", "mid", "", None, "é"], [60, 20, 10, 8, 2], k=len(texts)
    )
    ids = [rng.choice([None, 1, n, n, n]) for n in range(len(texts))]
    return with_clashing_columns(
        documents(spark, [*texts, None], source=[*sources, "blank"], doc_id=[*ids, 0])
    )


def test_copy_counts_match_sampling_rate_within_rounding(docs, as_if_large):
    plan = records(plan_mix(docs, queries.TRAINING_MIX))
    assert len(plan) == docs.count()
    for source in {row["source"] for row in plan}:
        rows = sorted(
            (row for row in plan if row["source"] == source),
            key=lambda row: row["size"],
        )
        target = rows[0]["target"]
        source_size = sum(row["size"] for row in rows)
        rate = target / max(source_size, 1)
        assert {row["source_size"] for row in rows} == {source_size}
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - target)
            <= rows[-1]["size"]
        )
        for max_size in {row["size"] for row in rows}:
            copy_counts = [row["copies"] for row in rows if row["size"] <= max_size]
            assert abs(sum(copy_counts) - rate * len(copy_counts)) < 1


def test_plan_matches_sequential_systematic_sampling(docs):
    plan = records(plan_mix(docs, queries.TRAINING_MIX))
    sizes = {row["source"]: row["source_size"] for row in plan}
    for source, target in queries.TRAINING_MIX.targets(sizes).items():
        actual, expected = Counter(), Counter()
        total = Fraction(random.Random(repr((0, source))).random())
        rows = (row for row in plan if row["source"] == source)
        for *sort_key, copies in sorted(
            (
                r["size"],
                r["fingerprint"],
                r["doc_id"] is not None,
                r["doc_id"],
                r["copies"],
            )
            for r in rows
        ):
            previous_total = total
            total = total + target / max(sizes[source], 1)
            expected[tuple(sort_key)] += math.floor(total) - math.floor(previous_total)
            actual[tuple(sort_key)] += copies
        assert actual == expected


def test_plan_depends_on_seed_but_not_partitioning(docs):
    def collect_plan(df, seed):
        return to_multiset(
            records(plan_mix(df, MixConfig(queries.rotating_weights, seed=seed)))
        )

    assert (
        collect_plan(docs.repartition(7), 0)
        == collect_plan(docs, 0)
        != collect_plan(docs, 1)
    )


def test_mixed_row_counts_match_plan(docs):
    mixed_df = mix_sources(docs, queries.TRAINING_MIX)
    planned_counts = Counter()
    for row in records(plan_mix(docs, queries.TRAINING_MIX)):
        planned_counts[row["doc_id"], row["source"]] += row["copies"]
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row["doc_id"], row["source"]) for row in records(mixed_df))
        == +planned_counts
    )


def test_empty_input_returns_empty_mix(spark):
    assert records(mix_sources(documents(spark, []), queries.TRAINING_MIX)) == []


def test_source_mix_on_stored_documents(spark, data_dir, stored_documents):
    rows = records(queries.source_mix(spark, data_dir))
    sizes = {
        doc_id: len(row["text"].encode().split())
        for doc_id, row in stored_documents.items()
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(sum(sizes.values()))
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(sizes.values()), rel=0.03
    )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
