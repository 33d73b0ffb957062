"""Tests for substring deduplication against a brute-force index of every byte window."""

import hashlib
import random
import re

import pytest

from crawlframe.llm import queries, substring_dedup
from crawlframe.llm.substring_dedup import (
    cut_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    documents,
    generate_adversarial_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, index_by_key, records


def brute_force_dedup(rows, length):
    """Yield (doc_id, removed spans, remaining bytes) for each (doc_id, text) row."""
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", duplicate_mask)
        )
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, length=50, ids=None):
    ids = ids or range(len(texts))
    actual = records(cut_repeated_passages(documents(spark, texts, doc_id=ids), length))
    assert to_multiset(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in actual
    ) == to_multiset(brute_force_dedup(zip(ids, texts), length))


@pytest.mark.parametrize("length", [1, 13, 50, 300])
def test_removes_exactly_the_duplicated_bytes(spark, length):
    assert_matches_brute_force(spark, generate_adversarial_texts(length), length)


@pytest.mark.parametrize("ranges", [5, 1_000])
def test_finds_matches_across_bucket_boundaries(
    spark, as_if_large, monkeypatch, ranges
):
    monkeypatch.setattr(substring_dedup, "_MAX_RANGES", ranges)
    assert_matches_brute_force(
        spark,
        [text for text in generate_adversarial_texts(2) if len(text or "") < 600][:250],
    )


def test_handles_repetitive_texts_with_small_alphabet(spark, as_if_large):
    rng = random.Random(3)
    fragments = ["a" * 9, "ab" * 7, "\0" * 11, "b"]
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(60)],
        30,
    )


def test_finds_matches_across_chunks_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_STRETCH_BYTES", 211)
    assert_matches_brute_force(spark, generate_adversarial_texts(7))


def test_match_requires_minimum_length_within_one_document(spark):
    text = generate_text(random.Random(4), 40, "abcdefgh")
    assert_matches_brute_force(
        spark, [text[:30], text[30:60], text[:60], text[:49] + "!", "?" + text[10:60]]
    )


def test_handles_null_and_duplicate_doc_ids(spark):
    text_a, text_b = (generate_text(random.Random(seed), 30) for seed in (1, 2))
    texts = [
        text_a,
        text_a,
        text_a,
        text_b,
        f"{text_b} {text_a}",
        "short",
        text_a,
        text_a,
    ]
    assert_matches_brute_force(spark, texts, ids=[None, -5, -5, 2, 2, 2, 2**62, 2**62])


def test_output_is_valid_utf8_and_preserves_columns(spark):
    passage = generate_text(random.Random(5), 30)
    docs = with_clashing_columns(
        documents(spark, [f"{passage}é", f"a{passage}èb", passage, None, ""])
    )
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by_key(deduplicated_df, "doc_id", "text") == {
        0: f"{passage}é",
        1: "ab",
        3: None,
        4: "",
    }
    assert (
        index_by_key(cut_repeated_passages(docs), "doc_id", "kept_bytes")[1]
        == b"a\xa8b"
    )


def test_partial_utf8_sequences_do_not_merge_into_new_character(spark):
    passage = generate_text(random.Random(6), 30)
    deduplicated_df = remove_repeated_passages(
        documents(spark, [f"©{passage}é", f"aé{passage}èb"])
    )
    assert index_by_key(deduplicated_df, "doc_id", "text")[1] == "ab"


def test_empty_input_returns_no_rows(spark):
    assert records(cut_repeated_passages(documents(spark, []))) == []


def test_repeated_passages_on_stored_documents(spark, data_dir, stored_documents):
    rows = [(doc_id, row["text"]) for doc_id, row in stored_documents.items()]
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(rows, 50):
        n_removed = sum(length for _, length in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_multiset(
        records(queries.repeated_passages(spark, data_dir))
    ) == to_multiset(expected)
