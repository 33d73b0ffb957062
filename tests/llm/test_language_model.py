"""Test n-gram language model scores against a Counter-based reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from crawlframe.llm import language_model, queries
from crawlframe.llm.core.buckets import BUCKET_BYTES_SETTING
from crawlframe.llm.core.texts import WORD_PATTERN
from crawlframe.llm.language_model import fit_ngram_model, score_texts
from crawlframe.session import configured
from crawlframe.sources.folders import input_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, index_by_key, records

END_TOKEN = b" "


def extract_ngrams(text, order):
    """Yield each token's n-grams, shortest first, along with those of the previous token."""
    prev_ngrams = [(END_TOKEN,)] * order
    for token in [
        *re.findall(WORD_PATTERN.encode(), (text or "").encode().lower()),
        END_TOKEN,
    ]:
        ngrams = [(token,)] + [(n, prev_ngrams[n], token) for n in range(order - 1)]
        yield ngrams, prev_ngrams
        prev_ngrams = ngrams


def reference_score(text, counts, order):
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1
    score = 0

    def get_quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    context_counts = [get_quantised_count((END_TOKEN,))] * order
    for ngrams, _ in extract_ngrams(text, order):
        ngram_counts = [get_quantised_count(ngrams[0])]
        probability = (ngram_counts[0] + 1) / total
        for ngram, context_count in zip(ngrams[1:], context_counts):
            ngram_counts.append(
                min(get_quantised_count(ngram), ngram_counts[-1], context_count)
            )
            probability = (ngram_counts[-1] + 200 * probability) / (context_count + 200)
        score = score + math.log10(probability)
        context_counts = ngram_counts
    return score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(150)),
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantised_reference_with_oversized_bloom_filter(
    spark, texts, order
):
    model = fit_ngram_model(documents(spark, texts[::2]), order, bits_per_entry=4_000)
    counts = Counter(
        g
        for text in texts[::2]
        for ngrams, _ in extract_ngrams(text, order)
        for g in ngrams
    )
    actual = index_by_key(
        score_texts(documents(spark, texts), model), "doc_id", "score"
    )
    assert actual == pytest.approx(
        {n: reference_score(text, counts, order) for n, text in enumerate(texts)}
    )


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, texts, as_if_large
):
    ids = [n // 2 or None for n in range(len(texts))]
    docs = with_clashing_columns(documents(spark, texts, doc_id=ids))
    model = fit_ngram_model(docs.filter("doc_id % 3 > 0"))
    expected = records(score_texts(docs, model))
    assert len(expected) == len(texts)
    scored_df = score_texts(docs, model, max_broadcast_bytes=0, max_broadcast_words=50)
    assert to_multiset(records(scored_df)) == to_multiset(expected)


def test_rare_words_use_exact_counts_with_broadcast_bloom_filter(spark, texts):
    docs = documents(spark, texts)
    model = fit_ngram_model(docs.filter("doc_id % 3 > 0"))
    scored_df = score_texts(docs, model, max_broadcast_words=50)
    assert to_multiset(records(scored_df)) == to_multiset(
        records(score_texts(docs, model))
    )


def test_scoring_without_broadcast_has_bounded_disk_usage(spark, monkeypatch):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(9_999)}" for _ in range(400)) for _ in range(200)
    ]
    docs = documents(spark, texts)
    corpus_bytes = sum(map(len, texts))
    model = fit_ngram_model(docs)
    stage = language_model.stage
    stage_metrics = []
    expected = records(score_texts(docs, model))

    def stage_spy(df):
        staged_df = stage(df)
        stage_metrics.append((input_bytes(staged_df), staged_df.count()))
        return staged_df

    monkeypatch.setattr(language_model, "stage", stage_spy)
    monkeypatch.setattr(language_model, "_PARCEL_BYTES", 10_000, raising=False)
    with configured(spark, {BUCKET_BYTES_SETTING: 30_000}):
        actual = records(score_texts(docs, model, max_broadcast_bytes=0))
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(n_bytes for n_bytes, _ in stage_metrics) < corpus_bytes
    assert max(n_rows for _, n_rows in stage_metrics) < len(texts) / 2


def test_shuffling_words_increases_perplexity(spark):
    rng = random.Random(2)
    phrases = [generate_text(rng, 6) for _ in range(20)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(101)]
    model = fit_ngram_model(documents(spark, texts[1:]))
    words = texts[0].split()
    shuffled = " ".join(rng.sample(words, len(words)))
    scores = index_by_key(
        score_texts(documents(spark, [texts[0], shuffled]), model), "doc_id"
    )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["perplexity"] < scores[1]["perplexity"] / 5


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_ngram_model(documents(spark, []))
    assert records(score_texts(documents(spark, []), model)) == []
    assert to_multiset(records(score_texts(documents(spark, ["a b"]), model))) == {
        (0, 3, 0, 0, 0, 1): 1
    }


def test_model_outperforms_baseline_on_held_out_documents(spark, data_dir):
    rows = records(queries.ngram_scores(spark, data_dir).filter("held_out"))
    assert sum(row["score"] > row["base_score"] for row in rows) > 0.8 * len(rows)
    assert all(row["score"] < 0 for row in rows)
