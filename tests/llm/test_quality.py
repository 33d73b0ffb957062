"""Tests for quality metrics and filter policies. The low-quality texts here are synthetic."""

import re
from collections import Counter

import pytest

from crawlframe.llm.core.staging import stage
from crawlframe.llm.quality import (
    BASIC,
    STANDARD,
    STRICT,
    Policy,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
)
from crawlframe.settings import ConfigError
from tests.llm.support import (
    documents,
    generate_adversarial_texts,
    with_clashing_columns,
)
from tests.support import to_multiset, index_by_key, records

WORDS = [
    "".join("abcdefghij"[int(digit)] for digit in f"{n:06}") for n in range(100_001)
]
TEXTS = [
    " ".join(WORDS[:50]),
    " ".join(WORDS[:49]),
    " ".join(WORDS[:25] * 2 + WORDS[25:75]),
    " ".join(WORDS[:25] * 2 + WORDS[25:74]),
    " | ".join(WORDS[:60]),
    " ".join(WORDS[:60]).upper(),
    "BUY NOW\n" * 30,
    None,
    " ".join(WORDS),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return stage(
        compute_quality_metrics(with_clashing_columns(documents(spark, TEXTS)))
    )


def test_metrics_match_python_reference(spark):
    def compute_expected_metrics(text):
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
        )

    texts = [*TEXTS[:-1], *generate_adversarial_texts(2)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = records(compute_quality_metrics(documents(spark, texts)).select(*columns))
    assert to_multiset(actual) == to_multiset(
        (n, *compute_expected_metrics(text or "")) for n, text in enumerate(texts)
    )


def test_metrics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        ["a b c d\n\n \na b c d\n \na b c d \né😀<#", "a a a a"] * 2,
        doc_id=[1, None] * 2,
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = to_multiset(records(compute_quality_metrics(docs).select(*columns)))
    assert actual == {(1, 13, 16, 2, 1, 12): 2, (None, 4, 4, 0, 0, 4): 2}


def test_policy_reports_failed_rules(ledger):
    assert index_by_key(apply_policy(ledger, STRICT), "doc_id", "reasons") == {
        0: [],
        1: ["too_few_words"],
        2: [],
        3: ["repeated_words"],
        4: ["symbols"],
        5: ["shouting"],
        6: ["repeated_words", "duplicate_lines", "shouting"],
        7: ["too_few_words"],
        8: ["too_many_words"],
    }
    assert {row["doc_id"] for row in records(apply_policy(ledger).filter("kept"))} == {
        0,
        2,
        8,
    }


def test_ablation_matches_policy_with_rule_removed(ledger):
    ablations = index_by_key(ablate_rules(ledger), "rule")
    baseline_count = apply_policy(ledger).filter("kept").count()
    assert {rule: row["failed"] for rule, row in ablations.items()} == {
        "too_few_words": 2,
        "repeated_words": 2,
        "duplicate_lines": 1,
        "symbols": 1,
        "shouting": 2,
    }
    for rule, row in ablations.items():
        ablated_policy = Policy("trial", tuple(set(STANDARD.rules) - {rule}))
        assert (
            row["rescued"]
            == apply_policy(ledger, ablated_policy).filter("kept").count()
            - baseline_count
        )
    combined_policy = Policy("both", ("repeated_words", "shouting"))
    assert ablations["duplicate_lines"]["implied_bits"] == combined_policy.mask


def test_compare_policies_counts_documents_by_outcome(ledger):
    comparison_df = compare_policies(ledger, BASIC, STANDARD).select(
        "kept_before", "kept", "documents"
    )
    assert set(to_multiset(records(comparison_df))) == {
        (True, True, 3),
        (True, False, 2),
        (False, False, 4),
    }


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_quality_metrics(stage(documents(spark, ["a"]))).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1


def test_handles_empty_input_and_rejects_unknown_rules(spark):
    assert records(ablate_rules(compute_quality_metrics(documents(spark, [])))) == []
    with pytest.raises(ConfigError):
        Policy("typo", ("symbol",))
