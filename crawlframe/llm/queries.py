"""Queries that apply each corpus operator to a full input table with production settings.

Like all jobs, these are functions of `(spark, data_dir)`. Where possible, an adjacent `.sql` file
defines a result's exact columns in DuckDB SQL, and the tests compare the two implementations.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from crawlframe.llm.core.staging import stage
from crawlframe.llm.core.vectors import quantise
from crawlframe.llm.embedding_dedup import near_duplicate_vectors
from crawlframe.llm.exact_search import build_index
from crawlframe.llm.filter_audit import audit_filters
from crawlframe.llm.hard_negatives import mine_hard_negatives
from crawlframe.llm.jaccard_join import jaccard_groups
from crawlframe.llm.language_id import fit_language_centroids, identify_language
from crawlframe.llm.language_model import fit_ngram_model, score_texts
from crawlframe.llm.main_text import extract_main_text
from crawlframe.llm.mixing import MixConfig, Source, plan_mix
from crawlframe.llm.packing import pack_pieces
from crawlframe.llm.quality import (
    BASIC,
    STANDARD,
    apply_policy,
    compute_quality_metrics,
)
from crawlframe.llm.substring_dedup import cut_repeated_passages
from crawlframe.llm.tokenizing import token_pieces
from crawlframe.llm.toxicity import fit_toxicity_model, score_toxicity
from crawlframe.settings import ConfigError
from crawlframe.sources.folders import input_file_count, repartition_across_cores

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

SEQUENCE_TOKENS = 2048


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [index % 3 + 1 for index in range(len(sources))]


TRAINING_MIX = MixConfig(rotating_weights, budget=1.0, max_epochs=3.0)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # A single small file often has one row group, which Spark would process in a single task.
    return repartition_across_cores(df) if input_file_count(df) == 1 else df


def load_sql(name: str) -> str:
    """Read `<name>.sql` from this package."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding site boilerplate, ads and comments."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(*texts.columns[:3], n_chars, *texts.columns[3:])


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a 0.93 cosine similarity threshold; keep one per group."""
    return near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by three-word shingles at a 0.9 Jaccard threshold."""
    return jaccard_groups(read_corpus(spark, data_dir), threshold=0.9, shingle_words=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of the labels out for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out,
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    plan = plan_mix(read_corpus(spark, data_dir), TRAINING_MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model of the corpus, a seventh of which is held out."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = fit_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cut_repeated_passages(read_corpus(spark, data_dir), min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a fifth of the labels out for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(5, 0)
    return identify_language(
        docs, fit_language_centroids(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out,
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document into pieces and add a checksum of each piece's token ids.

    The tokenizer is read from `tokenizer_dir`, by default the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ConfigError("pass tokenizer_dir or set TOKENIZER_DIR")
    pieces = token_pieces(
        docs, f"{resolved_dir}/byte_bpe_50k.json", SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = training_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and apply the standard policy."""
    metrics = stage(compute_quality_metrics(read_corpus(spark, data_dir)))
    return apply_policy(metrics, STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (BASIC.violations() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five document filters remove from each source under all 120 orderings."""
    return audit_filters(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every hundredth embedding.

    To simulate label noise, every seventh row is first reassigned to the next of the ten labels.
    """
    vec_id = col("vec_id")
    label = col("label").cast("long")
    noisy_label = when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = quantise(
        read_corpus(spark, data_dir, "embeddings").withColumn("label", noisy_label), 256
    )
    return mine_hard_negatives(vectors, is_anchor=vec_id % 100 == 0)


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner products between every hundredth embedding and all the others."""
    vectors = quantise(read_corpus(spark, data_dir, "embeddings"), 1024)
    return build_index(vectors).top_scores(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )
