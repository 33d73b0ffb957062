"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Spherical k-means fits
a few centroids per language to cover its scripts, registers or spellings. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected as an outlier if it is
much further away than that language's training examples of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from crawlframe.functions.columns import fill_null
from crawlframe.llm.core.arrays import (
    lengths_to_offsets,
    column,
    to_list_array,
    flatten_list_array,
    lengths_to_segment_ids,
    segment_sums,
)
from crawlframe.llm.core.sharing import share
from crawlframe.llm.core.staging import stage
from crawlframe.llm.core.texts import (
    NgramFeatures,
    count_char_ngrams,
    readable,
    slice_batches,
    iter_text_slices,
)
from crawlframe.settings import ConfigError
from crawlframe.sources.scratch import scratch_scope

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_LENGTHS = (1, 2, 3)
_HASH_BITS = 15
_MAX_CENTROIDS = 1_024
_KMEANS_ROUNDS = 6

# Short texts deviate from their centroid through sampling noise: the squared tangent of the angle
# is inversely proportional to the n-gram count, until topic and style dominate at about this count.
_STABLE_NGRAM_COUNT = 1_000
_RADIUS_QUANTILE = 0.8


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted model: unit `centroids` as columns, a language and `radius` for each, and `idf` weights."""

    languages: list[str]
    centroids: np.ndarray
    radius: np.ndarray
    idf: np.ndarray


def fit_language_centroids(
    docs: DataFrame, centroids_per_language: int = 4, max_rows_per_language: int = 1_000
) -> LanguageCentroids:
    """Fit centroids on the (text, lang) rows with a non-null language and at least one letter.

    Up to `max_rows_per_language` distinct texts per language are sampled by hash and used without
    truncation. If no rows qualify, the model classifies every text as undetermined.
    """
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    labelled_df = labelled_df.select(
        col("lang").cast("string"), "text", sample_key.alias("draw")
    )
    lang_counts = labelled_df.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = lang_counts.limit(_MAX_CENTROIDS + 1).collect()
    if not 0 <= len(lang_counts) * centroids_per_language <= _MAX_CENTROIDS:
        raise ConfigError(f"these languages need more than {_MAX_CENTROIDS} centroids")
    # Downsample to slightly above the limit first, since the window puts each language in one task.
    lang_fractions = [
        value
        for lang, count in lang_counts
        for value in (lang, 1.5 * max_rows_per_language / count)
    ]
    sample_fraction = create_map(*map(lit, lang_fractions or ["", 0.0]))[col("lang")]
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_df = (
        labelled_df.filter(col("draw") < sample_fraction)
        .distinct()
        .withColumn("place", row_number)
    )
    with scratch_scope():
        examples_df = stage(
            _with_ngram_features(
                sampled_df.filter(col("place") <= max_rows_per_language)
            )
        )
        feature_counts = (
            examples_df.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
        )
        feature_counts, doc_frequency = feature_counts.toArrow(), np.zeros(
            1 << _HASH_BITS
        )
        doc_frequency[column(feature_counts, "feature")] = column(
            feature_counts, "count"
        )
        idf = (1 + np.log((1 + examples_df.count()) / (1 + doc_frequency))).astype(
            np.float32
        )

        fitted = examples_df.groupBy("lang").applyInArrow(
            lambda group: _fit_language(
                group.sort_by("place"), idf, centroids_per_language
            ),
            "lang string, number long, centroid array<float>, radius double",
        )
        fitted = fitted.toArrow().sort_by(
            [("lang", "ascending"), ("number", "ascending")]
        )
    centroids = (
        flatten_list_array(fitted["centroid"])[0].reshape(-1, 1 << _HASH_BITS).T.copy()
    )
    return LanguageCentroids(
        fitted["lang"].to_pylist(), centroids, column(fitted, "radius"), idf
    )


def identify_language(
    docs: DataFrame, model: LanguageCentroids, tolerance: float = 5.0
) -> DataFrame:
    """Add `lang_pred`, `lang_score` and `lang_rejected`, replacing any columns of those names.

    The columns hold the language of the centroid nearest to the full `text`, the cosine similarity
    in [0, 1], and whether the distance exceeds `tolerance` times the language's radius. Ties go to
    the first language in code point order. A text that is null or has no letters gets 'und' and a
    score of 0, and is rejected. Rows are classified independently; empty input gives empty output.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield _classify(texts[text_slice], broadcast_model.value, tolerance)

    # Mark the UDF non-deterministic so that a later filter on its result does not evaluate it twice.
    prediction = predict_language.asNondeterministic()(
        when(col("text").rlike(_LETTER_PATTERN), readable("text"))
    )
    predictions_df = docs.withColumn("lang_pred", prediction)
    defaults = {"lang_pred": UNDETERMINED, "lang_score": 0.0, "lang_rejected": True}
    return predictions_df.withColumns(
        {
            name: fill_null(predictions_df["lang_pred"][name], default)
            for name, default in defaults.items()
        }
    )


class _SparseVectors(NamedTuple):
    """Sparse unit vectors, with the n-gram count of each source text."""

    features: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each vector to each centroid column."""
        offsets = lengths_to_offsets(self.sizes).tolist()
        row_slices = map(slice, offsets, offsets[1:])
        cosines = [
            self.weights[row] @ centroids.take(self.features[row], 0)
            for row in row_slices
        ]
        return np.array(cosines, float).clip(0, 1)

    def distances(self, cosines: np.ndarray) -> np.ndarray:
        """Convert cosine similarities to distances normalized for text length."""
        squared_tangent = 1 / cosines.clip(1e-6) ** 2 - 1
        return squared_tangent * self.grams / (self.grams + _STABLE_NGRAM_COUNT)

    def sums(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Sum the vectors by cluster, returning one column per cluster."""
        num_clusters = cluster_ids.max() + 1
        flat_idx = self.features * num_clusters + np.repeat(cluster_ids, self.sizes)
        return np.bincount(flat_idx, self.weights, num_clusters << _HASH_BITS).reshape(
            -1, num_clusters
        )


def _build_tfidf_vectors(ngrams: NgramFeatures, idf: np.ndarray) -> _SparseVectors:
    weights = np.sqrt(ngrams.counts, dtype=np.float32) * idf.take(ngrams.features)
    weights /= np.repeat(
        np.sqrt(segment_sums(weights * weights, ngrams.sizes)), ngrams.sizes
    )
    return _SparseVectors(
        ngrams.features,
        weights,
        ngrams.sizes,
        segment_sums(ngrams.counts, ngrams.sizes),
    )


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix[:, matrix.any(axis=0)]
    return np.ascontiguousarray(matrix / np.linalg.norm(matrix, axis=0), np.float32)


def _with_ngram_features(examples_df: DataFrame) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ngrams = count_char_ngrams(batch["text"], _NGRAM_LENGTHS, _HASH_BITS)
            feature_columns = {
                name: to_list_array(getattr(ngrams, name), ngrams.sizes)
                for name in NgramFeatures._fields[:2]
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "place": batch["place"], **feature_columns}
            )

    texts_df = examples_df.select("lang", "place", readable("text").alias("text"))
    return texts_df.mapInArrow(
        extract_features,
        "lang string, place int, features array<int>, counts array<long>",
    )


def _fit_language(examples: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Fit one language's centroids with spherical k-means and estimate its radius."""
    features, sizes = flatten_list_array(examples["features"])
    vectors = _build_tfidf_vectors(
        NgramFeatures(features, flatten_list_array(examples["counts"])[0], sizes), idf
    )
    # Initialize from a random partition, not single texts, so an outlier doesn't get its own centroid.
    cluster_ids = np.arange(len(sizes)) % num_clusters
    for _ in range(_KMEANS_ROUNDS):
        cluster_ids = vectors.cosines(
            _normalize_columns(vectors.sums(cluster_ids))
        ).argmax(axis=1)
    centroids = _normalize_columns(vectors.sums(cluster_ids))

    # Use a leave-one-out estimate for the radius: each example's angle to the sum of all the others
    # approximates that of an unseen text.
    vector_sum = vectors.sums(np.zeros(len(sizes), int))[:, 0]
    dot_products = np.bincount(
        lengths_to_segment_ids(sizes), vectors.weights * vector_sum[features]
    )
    leave_one_out_norms = np.sqrt(
        (vector_sum @ vector_sum - 2 * dot_products + 1).clip(1e-3)
    )
    radius = np.quantile(
        vectors.distances(((dot_products - 1) / leave_one_out_norms).clip(0, 1)),
        _RADIUS_QUANTILE,
    )
    num_centroids = centroids.shape[1]
    return pa.table(
        {
            "lang": pa.repeat(examples["lang"][0], num_centroids),
            "number": np.arange(num_centroids),
            "centroid": to_list_array(
                centroids.T.ravel(), np.full(num_centroids, 1 << _HASH_BITS)
            ),
            "radius": np.full(num_centroids, radius),
        }
    )


def _classify(
    texts: pa.Array, model: LanguageCentroids, tolerance: float
) -> pa.StructArray:
    """Return a prediction per text, or null if the text is null or the model has no languages."""
    field_names = ["lang_pred", "lang_score", "lang_rejected"]
    if not model.languages:
        return pa.nulls(
            len(texts),
            pa.struct(zip(field_names, (pa.string(), pa.float64(), pa.bool_()))),
        )
    vectors = _build_tfidf_vectors(
        count_char_ngrams(texts, _NGRAM_LENGTHS, _HASH_BITS), model.idf
    )
    cosines = vectors.cosines(model.centroids)
    nearest_idx = cosines.argmax(axis=1)
    scores = cosines.max(axis=1)
    is_rejected = vectors.distances(scores) > tolerance * model.radius[nearest_idx]
    predictions = [pa.array(model.languages).take(nearest_idx), scores, is_rejected]
    return pa.StructArray.from_arrays(predictions, field_names, mask=texts.is_null())
