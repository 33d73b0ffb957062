"""Predict the probability that a fetch is blocked or throttled, using pre-request features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from crawlframe.functions.columns import fill_null
from crawlframe.functions.responses import is_blocked, is_fetch
from crawlframe.functions.times import SECOND_US, micros_between
from crawlframe.functions.urls import host_of
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.timeline import Timeline, last_before, sum_before
from crawlframe.operators.reports.blocking import logged_agent, logged_proxy
from crawlframe.sources.scratch import materialize

_SITE_KEY = ("instance", "host")
_CATEGORICAL_FEATURES = ["agent", "proxy"]
_NUMERIC_FEATURES = ["past_rate", "just_blocked", "just_served", "lately_blocked"]


def _recency_weight(event_ts: Column, half_life_s: int) -> Column:
    """Return an exponential decay weight: 1 at `ts`, halved every half-life, and 0 if null."""
    return fill_null(
        F.pow(0.5, micros_between(event_ts, "ts") / (half_life_s * SECOND_US)), 0.0
    )


def build_fetch_features(log: DataFrame) -> DataFrame:
    """Return each fetch with its `blocked` label, user agent, proxy and site history features.

    History is aggregated per timestamp to avoid label leakage between same-microsecond fetches.
    """
    fetches = materialize(
        log.filter(is_fetch())
        .select(
            "rid",
            *_SITE_KEY,
            "ts",
            is_blocked().alias("blocked"),
            logged_agent().alias("agent"),
            host_of(logged_proxy()).alias("proxy"),
        )
        .distinct()
    )
    counts_by_ts = fetches.groupBy(*_SITE_KEY, "ts").agg(
        count("*").alias("fetches"), count_if("blocked").alias("blocks")
    )
    history = Timeline(fetches, _SITE_KEY, ["ts"]).scan(
        counts_by_ts,
        past_fetches=sum_before("fetches"),
        past_blocks=sum_before("blocks"),
        last=last_before(struct("ts", (col("blocks") / col("fetches")).alias("share"))),
        last_block=last_before(when(col("blocks") > 0, col("ts"))),
    )
    recency = _recency_weight(col("last.ts"), 600)
    last_block_rate = fill_null("last.share", 0.0)
    history_features = history.select(
        *_SITE_KEY,
        "ts",
        ((col("past_blocks") + 1) / (col("past_fetches") + 10)).alias("past_rate"),
        (recency * last_block_rate).alias("just_blocked"),
        (recency * (1 - last_block_rate)).alias("just_served"),
        _recency_weight(col("last_block"), 600).alias("lately_blocked"),
    )
    return materialize(
        SaltedLookup(fetches, [*_SITE_KEY, "ts"]).join(
            fetches, history_features, "inner"
        )
    )


def fit_block_risk(features: DataFrame, num_features: int = 2**12) -> PipelineModel:
    """Fit a logistic regression on `build_fetch_features` output, hashed to `num_features` slots.

    Hosts are represented only by their history, so model size does not grow with the host count.
    """
    # Add one featureless example per class so fitting works even if the log is missing a class.
    priors = features.sparkSession.range(2).select(
        col("id").cast("boolean").alias("blocked")
    )
    examples = features.unionByName(priors.coalesce(1), allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        outputCol="features",
        numFeatures=num_features,
    )
    regression = LogisticRegression(
        regParam=5 / examples.count(), standardization=False, maxIter=30, tol=1e-4
    )
    labelled = examples.withColumn("label", col("blocked").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score_block_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the block `risk`, from 0 to 1, for each fetch."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(features).select("rid", "host", "blocked", risk)
