"""Predict fetch latency as a baseline multiplied by a host effect and a request kind effect.

The model is a table of log-scale (factor, level, effect) rows, so it scales to any number of
hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    when,
)

from crawlframe.functions import urls
from crawlframe.functions.columns import fill_null
from crawlframe.functions.times import SECOND_US, micros_between
from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.proxy.cache import with_responses
from crawlframe.operators.reports.traffic import FETCH_TIMEOUT_S
from crawlframe.sources.scratch import materialize

_FACTORS = ("overall", "host", "kind")


def add_request_features(requests: DataFrame) -> DataFrame:
    """Return each request's `rid`, `ts`, `host` and `kind` (HTTP method and file extension)."""
    extension = lower(regexp_extract(urls.path_of("url"), r"\.([A-Za-z0-9]{1,5})\z", 1))
    kind = concat_ws(" ", "method", extension).alias("kind")
    return requests.select("rid", "ts", "host", kind)


def with_latency(features: DataFrame, results: DataFrame) -> DataFrame:
    """Add each rid's latency in seconds as `actual_s`, if positive and within the timeout."""
    seconds = micros_between("ts", "response_ts") / SECOND_US
    valid_latency = when((seconds > 0) & (seconds <= FETCH_TIMEOUT_S), seconds).alias(
        "actual_s"
    )
    return with_responses(features, results).select(*features.columns, valid_latency)


def _with_factor_effect(
    df: DataFrame, source: DataFrame, model: DataFrame, factor: str
) -> DataFrame:
    """Add the `effect` for each row's level of `factor`, defaulting to 0 for unseen levels."""
    effects = model.filter(col("factor") == factor)
    if factor == "overall":
        return df.withColumn(
            "effect", fill_null(effects.select("effect").scalar(), 0.0)
        )
    levels = effects.select(col("level").alias(factor), "effect")
    joined = SaltedLookup(source, [factor]).join(df, levels, spread_by="*")
    return joined.withColumn("effect", fill_null("effect", 0.0))


def fit_fetch_time(training_df: DataFrame, regularization: float = 1.0) -> DataFrame:
    """Fit each factor in turn to the residuals of the previous factors.

    `regularization` is a pseudocount of zero-residual requests added to each level, which shrinks
    the effects of rarely seen hosts towards 0.
    """
    group_stats = materialize(
        training_df.filter(col("actual_s").isNotNull())
        .groupBy("host", "kind")
        .agg(count("*").alias("requests"), F.sum(log("actual_s")).alias("unexplained"))
    )
    residuals, model = group_stats, None
    for factor in _FACTORS:
        level = lit("") if factor == "overall" else col(factor)
        effect = (F.sum("unexplained") / (F.sum("requests") + regularization)).alias(
            "effect"
        )
        effects = residuals.groupBy(
            lit(factor).alias("factor"), level.alias("level")
        ).agg(effect)
        model = effects if model is None else model.unionByName(effects)
        fitted = col("requests") * col("effect")
        residuals = _with_factor_effect(residuals, group_stats, effects, factor)
        residuals = residuals.withColumn(
            "unexplained", col("unexplained") - fitted
        ).drop("effect")
    return model


def predict_fetch_time(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add `predicted_s` to the output of `add_request_features`."""
    df = features.withColumn("predicted_s", lit(1.0))
    for factor in _FACTORS:
        df = _with_factor_effect(df, features, model, factor)
        df = df.withColumn("predicted_s", col("predicted_s") * exp("effect")).drop(
            "effect"
        )
    return df
