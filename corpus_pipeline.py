"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. `run` materializes each stage's output as
Parquet, so losing an executor only recomputes the current stage. Every stage except the last
returns exactly the `documents` columns, and every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from crawlframe.cli import main
from crawlframe.llm.core.staging import staged
from crawlframe.llm.jaccard_join import drop_near_duplicates
from crawlframe.llm.language_id import fit_language_centroids, identify_language
from crawlframe.llm.mixing import mix_sources
from crawlframe.llm.packing import assemble_sequences, pack_with_ids
from crawlframe.llm.queries import (
    SEQUENCE_TOKENS,
    TRAINING_MIX,
    read_corpus,
    training_pieces,
)
from crawlframe.llm.substring_dedup import remove_repeated_passages
from crawlframe.sources.tables import Table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is far from every language centroid.

    Rows with a null `lang` are classified like any others, and duplicate rows are preserved. If no
    document is labelled, there are no centroids to compare against and all rows are kept.
    """
    if not (model := fit_language_centroids(docs)).languages:
        return docs.select(COLUMNS)
    classified_df = identify_language(docs.select(COLUMNS), model)
    return classified_df.filter(~col("lang_rejected")).select(COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Documents without words are kept, identical rows are deduplicated, and rows with a null doc_id
    are dropped.
    """
    return drop_near_duplicates(docs.select(COLUMNS), threshold=0.8, shingle_words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur under a lower doc_id, and drop documents left empty.

    Rows with null or empty text, or a null doc_id, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS), min_bytes=50)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return mix_sources(docs.select(COLUMNS), TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk its token `ids` and its position in a training sequence.

    Duplicate rows and rows with null text are packed like any others.
    """
    return pack_with_ids(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    If `output_dir` is set, also write the tables `mixed_documents` (the input to packing) and
    `sequences` (the token ids of each training sequence).
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        stage_input_df = docs
        docs = staged(lambda df, stage=stage_fn: stage(spark, df, sf_dir))(docs)
    if output_dir:
        Table(spark, f"{output_dir}/mixed_documents").replace(stage_input_df)
        Table(spark, f"{output_dir}/sequences").replace(assemble_sequences(docs))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
