"""Test the filter audit against a brute-force run of every filter order on every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import array_contains, length, lit

from crawlframe.llm import filter_audit
from crawlframe.llm.filter_audit import (
    Filter,
    audit_filters,
    failure_patterns,
    evaluate_filter_orders,
)
from crawlframe.llm.queries import SCHEMAS
from crawlframe.settings import ConfigError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, records


def make_labels_df(spark, *rows):
    columns = ("doc_id", "quality", "toxic")
    return make_df(spark, SCHEMAS["labels"], [dict(zip(columns, row)) for row in rows])


def expected_failed_filters(doc_id, text, all_docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = (
        other
        for other_id, other in all_docs
        if None not in (other_id, doc_id) and other_id < doc_id
    )
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {letter for letter, failed in failures.items() if failed}


def reference_audit(ids, texts, sources, labels):
    all_docs = [(doc_id, text or "") for doc_id, text in zip(ids, texts)]
    doc_failures = [
        (doc_id, expected_failed_filters(doc_id, text, all_docs))
        for doc_id, text in all_docs
    ]
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    rows, totals = [], Counter()
    for group_key in {source or "" for source in sources}:
        group_docs = [
            doc
            for doc, source in zip(doc_failures, sources)
            if (source or "") == group_key
        ]
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if letter in failed]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                redundant = sum(letter in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {letter} for _, failed in group_docs)
                losses = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = len(remaining), len(removed), redundant, unique, *losses
                rows.append((group_key, "".join(order), step, *counts))
                totals[group_key, letter] += len(removed)
    return [(*row, totals[row[0], row[1][row[2] - 1]]) for row in rows]


@pytest.fixture(scope="module")
def corpus():
    """Build texts on both sides of every threshold, a third of them duplicates, with edge-case IDs and labels."""
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 19 + "B",
        "é" * 18 + "B",
        "😀" * 19 + "B",
        "É" * 9,
    ]
    texts += [" ".join(vocabulary[:n]) for n in (49, 50)]
    texts += [" ".join(vocabulary[:n] + ["w0"] * (100 - n)) for n in (64, 65)]
    for _ in range(120):
        text = (generate_text(rng, rng.choice([8, 70])) + " ") * rng.choice([1, 1, 3])
        text = rng.choice([str, str, str.upper])(text) + rng.choice(["", "", *"#$%&*|"])
        texts += [text] * rng.choice([1, 1, 2])
    texts += [generate_text(rng, 60)] * 100
    ids = [*rng.sample(range(-50, 1000), len(texts)), None, None, 2000, 2000, 2000]
    texts += [texts[-1], "only without an id", "twice", "twice", texts[-1]]
    sources = rng.choices(["web", "web", "books", "", None], k=len(texts))
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc_id in ids[::2]
    ]
    return (
        ids,
        texts,
        sources,
        [*labels, *labels[:9], (ids[0], 1, 1), (None, 1, 1), (5000, 1, 1)],
    )


def make_input_tables(spark, ids, texts, sources, labels):
    return documents(spark, texts, doc_id=ids, source=sources), make_labels_df(
        spark, *labels
    )


def test_audit_matches_brute_force_for_every_filter_order(spark, corpus):
    docs, labels_df = map(with_clashing_columns, make_input_tables(spark, *corpus))
    extra_columns = dict.fromkeys(
        ["part", "hash", "bits", "salt", "rows"], lit("extra")
    )
    result_df = audit_filters(
        docs.withColumns(extra_columns), labels_df.withColumns(extra_columns)
    )
    assert to_multiset(records(result_df)) == to_multiset(reference_audit(*corpus))


def test_salting_and_hash_collisions_do_not_change_results(
    spark, corpus, as_if_large, monkeypatch
):
    monkeypatch.setattr(filter_audit, "_text_hash", lambda text: length(text) % 3)
    result_df = evaluate_filter_orders(
        failure_patterns(*make_input_tables(spark, *corpus), task_bytes=4_000)
    )
    assert to_multiset(records(result_df)) == to_multiset(reference_audit(*corpus))


def test_supports_custom_filters_grouping_and_loss_columns(spark):
    docs = documents(spark, ["buy now", "buy now", "hello", "hello"], lang=["en"] * 4)
    filters = [
        Filter("S", lambda text, words: array_contains(words, "buy")),
        Filter("K"),
    ]
    result_df = audit_filters(
        docs, make_labels_df(spark, (3, 1, 0)), filters, "lang", {"lost": "quality"}
    )
    assert to_multiset(records(result_df)) == to_multiset(
        [
            ("en", "SK", 1, 2, 2, 0, 1, 0, 3),
            ("en", "SK", 2, 1, 1, 1, 1, 1, 3),
            ("en", "KS", 1, 2, 2, 0, 1, 1, 3),
            ("en", "KS", 2, 1, 1, 1, 1, 0, 3),
        ]
    )


def test_empty_tables(spark):
    assert (
        audit_filters(documents(spark, []), make_labels_df(spark, (1, 1, 1))).count()
        == 0
    )
    unlabelled = records(
        audit_filters(documents(spark, ["one"]), make_labels_df(spark))
    )
    assert len(unlabelled) == 600 and not any(row["good_lost"] for row in unlabelled)


@pytest.mark.parametrize("letters", ["", "AA", ["AB"], "ABCDEFGH"])
def test_invalid_filters_raise_config_error(spark, letters):
    with pytest.raises(ConfigError):
        audit_filters(
            documents(spark, []),
            make_labels_df(spark),
            [Filter(letter) for letter in letters],
        )
