"""Detect bot challenge pages served with HTTP 200 instead of the requested content."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from crawlframe.functions.columns import fill_null
from crawlframe.sources.scratch import materialize


def fit_challenge_classifier(
    pages: DataFrame, num_features: int = 2**15
) -> PipelineModel:
    """Fit a logistic regression on the words and HTML tags of pages with an `is_challenge` label.

    Challenge pages are rare, so both classes are balanced to the same total weight.
    """
    labelled = pages.filter(col("is_challenge").isNotNull()).dropDuplicates(["page_id"])
    # Add one empty page per class so fitting works even if the input is missing a class.
    priors = pages.sparkSession.range(0, 2, 1, 1).select(
        lit(""), col("id").cast("boolean")
    )
    examples = materialize(
        labelled.select(fill_null("body", "").alias("body"), "is_challenge").union(
            priors
        )
    )
    class_counts = dict(examples.groupBy("is_challenge").count().collect())
    weighted = examples.select(
        "body",
        col("is_challenge").cast("double").alias("label"),
        when(col("is_challenge"), class_counts[False] / class_counts[True])
        .otherwise(1.0)
        .alias("weight"),
    )
    stages = [
        RegexTokenizer(
            inputCol="body",
            outputCol="tokens",
            pattern=r"<?\p{L}[\p{L}\p{N}]*",
            gaps=False,
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=0.05,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted)


def score_challenges(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """Replace each page's `body` with a `score` from 0 to 1 and a boolean `flagged` column."""
    scored = model.transform(pages.withColumn("body", fill_null("body", "")))
    score = vector_to_array(col("probability"))[1].alias("score")
    passthrough_cols = pages.drop("body").columns
    return scored.select(*passthrough_cols, score).withColumn(
        "flagged", col("score") >= 0.5
    )
