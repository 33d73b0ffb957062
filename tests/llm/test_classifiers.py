"""Test toxicity scoring and language ID on held-out rows, with synthetic insults and languages."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crawlframe.llm import queries
from crawlframe.llm.core.texts import count_char_ngrams
from crawlframe.llm.language_id import fit_language_centroids, identify_language
from crawlframe.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.support import index_by_key, make_df, records

SYLLABLES = {
    "soft": ("la", "mi", "no", "lu", "ma"),
    "hard": ("krz", "tok", "gru", "pst", "dak"),
    "hard, other script": ("крз", "ток", "гру", "пст", "дак"),
}


def make_labels_df(spark, labels):
    rows = ({"doc_id": doc_id, "toxic": label} for doc_id, label in labels)
    return make_df(spark, queries.SCHEMAS["labels"], rows)


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)} {'zorgbutt' * (n % 4 == 0)} {generate_text(rng, 9)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (200, 0),
    ]
    return fit_toxicity_model(
        with_clashing_columns(documents(spark, [*texts, None])),
        make_labels_df(spark, labels),
    )


def test_detects_single_insult_at_end_of_long_text(spark, insult_model):
    long_text = generate_text(random.Random(2), 150_000)
    texts = [f"{long_text} ZorgButt!", "zorgbutts", long_text, *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, texts)), insult_model
    )
    scores = index_by_key(scored_df, "doc_id", "toxicity")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {0, 1}
    assert all(0 <= scores[doc_id] <= 1 for doc_id in range(len(texts)))


def test_toxicity_scores_match_sliding_window_reference(spark):
    rng = random.Random(6)
    clean_text = generate_text(rng, 3_000)
    weights = {word[:4]: -0.01 for word in clean_text.split() if len(word) >= 4}
    weights |= {"zorg": 1.5, "butt": 1.0}

    def get_feature_index(ngram):
        left, right = (
            count_char_ngrams(pa.array([f"{c}{ngram}{c}"]), (4,), 22) for c in "xy"
        )
        return np.intersect1d(left.features, right.features).item()

    def reference_score(text):
        windows = [
            text[i : i + 200].lower() for i in range(0, max(len(text) - 100, 1), 100)
        ]
        window_ngrams = (set(re.findall("(?=(....))", window)) for window in windows)
        return 1 / (
            1
            + math.exp(
                2
                - max(
                    sum(weights.get(g, 0) for g in ngrams) for ngrams in window_ngrams
                )
            )
        )

    features = np.array([get_feature_index(ngram) for ngram in weights])
    model = ToxicityModel((4,), features, np.array(list(weights.values())), -2)
    texts = [
        "",
        clean_text,
        *(
            f"{clean_text[:i]} ZorgButt {clean_text[i:]}"
            for i in (0, 195, len(clean_text))
        ),
    ]
    scores = index_by_key(
        score_toxicity(documents(spark, texts), model, 200), "doc_id", "toxicity"
    )
    assert scores == pytest.approx(dict(enumerate(map(reference_score, texts))))
    assert sum(weights.values()) < 2 and [scores[n] >= 0.5 for n in range(5)] == [
        0,
        0,
        1,
        1,
        1,
    ]


def test_duplicate_rows_and_null_ids_get_same_score(spark, insult_model):
    docs = documents(spark, ["zorgbutt"] * 3, doc_id=[1, 1, None]).withColumn(
        "toxicity", lit("old")
    )
    first, *others = (
        row["toxicity"] for row in records(score_toxicity(docs, insult_model))
    )
    assert others == [first, first]
    assert records(score_toxicity(documents(spark, []), insult_model)) == []


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, toxic):
    docs = documents(spark, ["a", "b", None])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, labels))
    )
    (score,) = {row["toxicity"] for row in records(scored_df)}
    assert (score >= 0.5) == toxic


@pytest.mark.parametrize("edits", [0, 1])
def test_heavily_duplicated_toxic_text_does_not_mask_other_insults(spark, edits):
    rng = random.Random(5)
    # The insults are synthetic strings of random letters.
    insults = ["".join(rng.choices("bcdfghjpqwxz", k=8)) for _ in range(10)]

    def make_text_with(word):
        return f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}"

    original = make_text_with("zorgbutt")
    texts = [make_text_with(word) for word in [""] * 360 + insults * 4]
    held_out_df = documents(
        spark, [make_text_with(word) for word in insults + [""] * 50]
    )

    def fit_and_score(duplicates):
        labels_df = make_labels_df(
            spark, [(n, int(n >= 360)) for n in range(len(texts + duplicates))]
        )
        model = fit_toxicity_model(documents(spark, texts + duplicates), labels_df)
        return index_by_key(score_toxicity(held_out_df, model), "doc_id", "toxicity")

    scores = fit_and_score([mutate_text(rng, original, edits) for _ in range(200)])
    flagged_ids = {doc_id for doc_id, score in scores.items() if score >= 0.5}
    assert flagged_ids <= set(range(len(insults))) and len(flagged_ids) >= 0.9 * len(
        insults
    )
    assert scores == pytest.approx(fit_and_score([original]), abs=0.02)


def test_learns_to_separate_near_duplicates_with_different_labels(spark):
    clean_texts = [generate_text(random.Random(seed), 60) for seed in range(20)]
    docs = documents(spark, clean_texts + [f"{text} zorgbutt" for text in clean_texts])
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(n, n // 20) for n in range(40)])
    )
    scores = index_by_key(score_toxicity(docs, model), "doc_id", "toxicity")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(20, 40)
    )


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir, stored_labels):
    predictions = index_by_key(
        queries.toxicity_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    pairs = [
        (predictions[doc_id], row["toxic"])
        for doc_id, row in stored_labels.items()
        if doc_id in predictions
    ]
    assert sum(predicted == label for predicted, label in pairs) >= 0.95 * len(pairs)
    assert pairs.count((1, 1)) > pairs.count((0, 1))


@pytest.fixture(scope="module")
def centroids(spark):
    rng = random.Random(3)
    variants = rng.choices(list(SYLLABLES), k=150)
    texts = [
        generate_text(rng, rng.randint(5, 200), SYLLABLES[variant])
        for variant in variants
    ]
    languages = [variant[:4] for variant in variants]
    docs = documents(
        spark, [*texts, None, "123", "abc"], lang=[*languages, "none", "none", None]
    )
    return fit_language_centroids(with_clashing_columns(docs), max_rows_per_language=60)


def test_language_with_two_scripts_has_centroid_per_script(spark, centroids):
    rng = random.Random(4)
    texts = [
        generate_text(rng, n_words, SYLLABLES[variant])
        for n_words in (30, 100_000)
        for variant in SYLLABLES
    ]
    predictions = index_by_key(
        identify_language(documents(spark, texts), centroids), "doc_id"
    )
    assert [predictions[n]["lang_pred"] for n in range(6)] == [
        "soft",
        "hard",
        "hard",
    ] * 2
    assert all(
        row["lang_score"] > 0.9 and not row["lang_rejected"]
        for row in predictions.values()
    )


def test_language_predictions_match_dense_tfidf_nearest_centroid(spark):
    rng = random.Random(7)
    languages = rng.choices(list(SYLLABLES), k=30)
    texts = [
        generate_text(rng, rng.randint(5, 60), SYLLABLES[lang]) for lang in languages
    ]
    texts += [f"{left} {right}" for left, right in zip(texts, texts[1:])]
    counts = np.zeros((len(texts), 1 << 15))
    for row, text in zip(counts, texts):
        ngrams = count_char_ngrams(pa.array([text]), (1, 2, 3), 15)
        row[ngrams.features] = ngrams.counts

    def l2_normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    vectors = l2_normalize(
        np.sqrt(counts) * (1 + np.log(31 / (1 + (counts[:30] > 0).sum(axis=0))))
    )
    membership = np.array([[lang == name for lang in languages] for name in SYLLABLES])
    cosines = vectors @ l2_normalize(membership @ vectors[:30]).T
    docs = documents(spark, texts, lang=languages + [None] * 29)
    predictions = index_by_key(
        identify_language(docs, fit_language_centroids(docs, centroids_per_language=1)),
        "doc_id",
    )
    for doc_id, row in predictions.items():
        assert row["lang_pred"] == list(SYLLABLES)[cosines[doc_id].argmax()]
        assert row["lang_score"] == pytest.approx(cosines[doc_id].max(), abs=1e-5)


def test_rejects_out_of_distribution_texts_and_marks_non_alphabetic_as_undetermined(
    spark, centroids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(5), 80, ("wy", "fe", "qi", "la", "zz")),
    ]
    docs = with_clashing_columns(
        documents(spark, texts * 2, doc_id=[None] * 2 * len(texts))
    )
    predictions = records(
        identify_language(docs.withColumn("lang_score", lit("old")), centroids)
    )
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("soft", "hard") if has_letter else ("und",))
        assert row["lang_rejected"] and 0 <= row["lang_score"] <= 1


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_centroids(documents(spark, []))
    predictions_df = identify_language(documents(spark, ["abc"]), model)
    assert index_by_key(predictions_df, "doc_id", "lang_pred") == {0: "und"}
    assert records(identify_language(documents(spark, []), model)) == []


def test_language_accuracy_on_held_out_documents(
    spark, data_dir, stored_documents, stored_labels
):
    predictions = index_by_key(queries.document_languages(spark, data_dir), "doc_id")
    held_out = {
        doc_id: row["lang_pred"]
        for doc_id, row in predictions.items()
        if row["held_out"]
    }
    correct = [
        lang == stored_documents[doc_id]["lang"] for doc_id, lang in held_out.items()
    ]
    assert sum(correct) >= 0.97 * len(correct)
    rejected = [
        predictions[doc_id]["rejected"]
        for doc_id, row in stored_labels.items()
        if row["quality"]
    ]
    assert sum(rejected) <= 0.01 * len(rejected)
