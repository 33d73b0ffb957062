"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Each text is represented as a set of hashed n-grams, scaled by their toxic-to-clean log-count ratios
and used as logistic regression features (Wang and Manning, 2012). Long texts get the maximum score
over sliding windows, so clean content cannot dilute a toxic passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, median, xxhash64
from pyspark.sql.types import StructType

from crawlframe.functions.columns import fill_null
from crawlframe.llm.core.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    column,
    to_list_array,
    mix,
    segment_sums,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import join_lookup_table, stage
from crawlframe.llm.core.texts import (
    count_char_ngrams,
    readable,
    slice_batches,
    iter_text_slices,
)
from crawlframe.settings import ConfigError
from crawlframe.sources.scratch import scratch_scope

_HASH_BITS = 22
_COUNT_BLOCKS = 64
# MinHash fingerprint count and shingle length for near-duplicate detection.
_NUM_FINGERPRINTS = 31
_SHINGLE_LENGTH = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: n-gram `lengths`, hashed `features`, their `weights` and an `intercept`."""

    lengths: tuple[int, ...]
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ngram_lengths: tuple[int, ...] = (4, 5, 6),
    max_training_rows: int = 200_000,
    max_features: int | None = None,
    regularisation: float = 1.0,
) -> ToxicityModel:
    """Train on the (doc_id, text) rows labelled 0 or 1 in the (doc_id, toxic) `labels`.

    Samples up to `max_training_rows` labelled ids by hash and uses their full text. Null labels and
    ids are ignored, and an id with both labels is treated as toxic. Exact and near duplicates with
    the same label share the weight of one example. Keeps all n-grams significantly associated with
    the label, or the top `max_features` of them. If either class is missing, returns a constant
    model that predicts the smoothed fraction of toxic examples.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("double")).alias("label")
    )
    with scratch_scope():
        sampled_labels = stage(
            valid_labels.orderBy(xxhash64("doc_id")).limit(max_training_rows)
        )
        examples = join_lookup_table(
            docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "text", "inner"
        )
        examples = _downweight_near_duplicates(
            examples.select("label", readable("text").alias("text"))
        )
        class_totals = dict(examples.groupBy("label").sum("weight").collect())
        clean_weight = class_totals.get(0, 0)
        toxic_weight = class_totals.get(1, 0)
        log_odds = math.log((toxic_weight + 0.5) / (clean_weight + 1))
        constant_model = ToxicityModel(
            ngram_lengths, np.empty(0, np.int64), np.empty(0), log_odds
        )
        if not (clean_weight and toxic_weight):
            return constant_model
        # Each task emits a full count table or gradient, so coalesce to one partition per core.
        examples = examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
        frequencies = _document_frequencies(examples, ngram_lengths)
        features, log_ratios = _select_features(
            frequencies, clean_weight, toxic_weight, max_features
        )
        if not len(features):
            return constant_model
        reg_param = regularisation / (clean_weight + toxic_weight)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40, weightCol="weight"
        )
        fitted_model = estimator.fit(
            _build_feature_vectors(examples, ngram_lengths, features, log_ratios)
        )
    weights = log_ratios * fitted_model.coefficients.toArray()
    return ToxicityModel(ngram_lengths, features, weights, fitted_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, window_size: int = 4_000
) -> DataFrame:
    """Add or replace a `toxicity` column that scores the full `text` from 0 to 1.

    The score is the maximum over sliding windows of `window_size` characters with 50% overlap. Rows
    are scored independently. Null or empty text is scored using only the intercept. Empty input
    produces empty output.
    """
    if window_size < 2:
        raise ConfigError("the window must have at least two characters")
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.value
        weights = np.zeros(1 << _HASH_BITS, np.float32)
        weights[model.features] = model.weights
        feature_mask = weights != 0

        def compute_margins(windows: pa.Array) -> Iterator[np.ndarray]:
            for chunk in iter_text_slices(windows):
                ngrams = count_char_ngrams(
                    windows[chunk], model.lengths, _HASH_BITS, feature_mask
                )
                yield segment_sums(weights[ngrams.features].astype(float), ngrams.sizes)

        for texts in batches:
            for chunk in iter_text_slices(texts):
                windows, first_indices = _split_into_windows(texts[chunk], window_size)
                max_margins = np.maximum.reduceat(
                    np.concatenate(list(compute_margins(windows))), first_indices
                )
                yield pa.array((1 + np.tanh((max_margins + model.intercept) / 2)) / 2)

    # Mark the UDF non-deterministic so a downstream filter on the score does not evaluate it twice.
    return docs.withColumn("toxicity", toxicity.asNondeterministic()(readable("text")))


def _split_into_windows(
    texts: pa.Array, window_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return sliding windows (at least one per non-null text) and each text's first window index."""
    windows = []
    first_indices = []
    step = window_size // 2
    for text in texts.to_pylist():
        first_indices.append(len(windows))
        windows += (
            text[start : start + window_size]
            for start in range(0, max(len(text) - step, 1), step)
        )
    return pa.array(windows), np.array(first_indices)


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a `weight` to each (label, text) row: the inverse of its same-label near-duplicate count.

    The count is estimated as the median number of examples sharing each of the text's fingerprints.
    This avoids pairwise comparisons, and overlap of less than two thirds of a text rarely counts.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["id", "label"]).append_column(
                "prints", _minhash_fingerprints(batch)
            )

    examples = stage(examples.withColumn("id", xxhash64("label", "text")))
    fingerprints = stage(
        examples.mapInArrow(
            compute_fingerprints, "id long, label double, prints array<long>"
        )
    )
    fingerprints = fingerprints.select("id", "label", explode("prints").alias("print"))
    duplicate_counts = stage(
        fingerprints.groupBy("label", "print").count().filter("count > 1")
    )
    fingerprint_counts = join_lookup_table(
        fingerprints, duplicate_counts, ["label", "print"], "id"
    )
    weights = fingerprint_counts.groupBy("id").agg(
        (1 / median(fill_null("count", 1))).alias("weight")
    )
    return join_lookup_table(examples, stage(weights), ["id"], "text", "inner")


def _minhash_fingerprints(batch: pa.RecordBatch) -> pa.ListArray:
    """Compute fingerprints for each text by summing pairs of MinHash values over its shingles.

    Texts with Jaccard similarity 0.7 share about half their fingerprints. A text shorter than one
    shingle falls back to its `id`, so it only matches exact duplicates.
    """
    ngrams = count_char_ngrams(batch["text"], (_SHINGLE_LENGTH,), _HASH_BITS)
    has_shingles = ngrams.sizes > 0
    shingles = mix(ngrams.features)
    starts = lengths_to_offsets(ngrams.sizes)[:-1][has_shingles]
    fingerprints = mix(column(batch, "id")[:, None] + np.arange(_NUM_FINGERPRINTS))
    fingerprints[has_shingles] = 0
    for permutation in range(2 * _NUM_FINGERPRINTS):
        shingles += GOLDEN_GAMMA
        shingles *= GOLDEN_GAMMA
        fingerprints[has_shingles, permutation // 2] += np.minimum.reduceat(
            shingles, starts
        )
    return to_list_array(
        fingerprints.view(np.int64).ravel(), np.full(len(batch), _NUM_FINGERPRINTS)
    )


def _document_frequencies(
    examples: DataFrame, ngram_lengths: tuple[int, ...]
) -> np.ndarray:
    """Return the weighted document frequency of each feature per class."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _HASH_BITS, np.float32)
        for batch in slice_batches(batches):
            ngrams = count_char_ngrams(batch["text"], ngram_lengths, _HASH_BITS)
            label = np.repeat(column(batch, "label").astype(np.int64), ngrams.sizes)
            weight = np.repeat(column(batch, "weight").astype(np.float32), ngrams.sizes)
            np.add.at(counts, label << _HASH_BITS | ngrams.features, weight)
        for block, block_counts in enumerate(np.split(counts, _COUNT_BLOCKS)):
            if block_counts.any():
                yield pa.record_batch(
                    {"block": [block], "counts": [block_counts.tobytes()]}
                )

    def sum_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["counts"])
        total = sum(np.frombuffer(buffer, np.float32) for buffer in buffers)
        yield pa.record_batch({"block": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    totals = (
        examples.mapInArrow(count_features, schema)
        .groupBy("block")
        .applyInArrow(sum_counts, schema)
    )
    counts = np.zeros((_COUNT_BLOCKS, (2 << _HASH_BITS) // _COUNT_BLOCKS), np.float32)
    for block, total in totals.collect():
        counts[block] = np.frombuffer(total, np.float32)
    return counts.reshape(2, -1)


def _select_features(
    frequencies: np.ndarray,
    clean_weight: float,
    toxic_weight: float,
    max_features: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by G-test and return their sorted ids and log-count ratios."""
    features = np.flatnonzero(frequencies.any(axis=0))
    feature_counts = frequencies[:, features]
    class_totals = np.array([[clean_weight], [toxic_weight]])
    g_scores = np.zeros(len(features))
    for observed in (feature_counts, (class_totals - feature_counts).clip(0)):
        expected = observed.sum(axis=0) * class_totals / class_totals.sum()
        g_scores += 2 * (
            observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
        ).sum(axis=0)
    # Of n features unrelated to the label, fewer than sqrt(n) reach G = ln(n). Very small training
    # sets cannot reach it at all, so cap the threshold relative to the best score.
    threshold = min(math.log(len(features) + 1), g_scores.max(initial=0) / 3)
    candidates = np.flatnonzero(g_scores > threshold)
    selected = np.sort(
        candidates[np.argsort(-g_scores[candidates], kind="stable")[:max_features]]
    )
    smoothed_rates = (
        feature_counts[:, selected] + class_totals / class_totals.sum()
    ) / class_totals
    return features[selected], np.log(smoothed_rates[1] / smoothed_rates[0])


def _build_feature_vectors(
    examples: DataFrame,
    ngram_lengths: tuple[int, ...],
    features: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    """Return each example's `label`, `weight` and `features`, a sparse vector of log-count ratios.

    The estimator reads the result twice, but recomputing it is cheaper than persisting it.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = np.zeros(1 << _HASH_BITS, bool)
        feature_mask[features] = True
        for batch in slice_batches(batches):
            ngrams = count_char_ngrams(
                batch["text"], ngram_lengths, _HASH_BITS, feature_mask
            )
            indices = np.searchsorted(features, ngrams.features).astype(np.int32)
            sparse_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(features), np.int32),
                "indices": to_list_array(indices, ngrams.sizes),
                "values": to_list_array(log_ratios[indices], ngrams.sizes),
            }
            vectors = pa.record_batch(sparse_fields).to_struct_array()
            yield batch.select(["label", "weight"]).append_column("features", vectors)

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return examples.mapInArrow(vectorise, schema)
