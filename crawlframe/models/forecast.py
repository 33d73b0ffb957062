"""Forecast next week's daily fetches per instance from a linear trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    unix_date,
    when,
)

from crawlframe.functions.times import utc_day

_DAYS_PER_WEEK = 7
_EPSILON = 1e-6


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def forecast_fetches(log: DataFrame) -> DataFrame:
    """Return the least-squares `forecast` and daily `slope` for the seven days after the log ends.

    With one intercept per weekday, the slope comes from regressing the counts on day offsets
    centred within each weekday, so one aggregation fits all instances. Days without fetches count
    as 0. Returns no rows if the log spans under two weeks, which is too short to separate the
    trend from the weekday effect.
    """
    day = unix_date(utc_day("ts"))
    first_day, last_day = log.agg(F.min(day), F.max(day)).first()
    if first_day is None or last_day - first_day + 1 < 2 * _DAYS_PER_WEEK:
        schema = "instance string, dt date, forecast double, slope double"
        return log.sparkSession.createDataFrame([], schema)

    span = last_day - first_day + 1
    days_by_weekday = [
        range(weekday, span, _DAYS_PER_WEEK) for weekday in range(_DAYS_PER_WEEK)
    ]
    midpoints = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_squares = sum(
        (offset - midpoints[offset % _DAYS_PER_WEEK]) ** 2 for offset in range(span)
    )
    weekday = col("offset") % _DAYS_PER_WEEK
    centred_offset = col("offset") - get(lit(midpoints), weekday)

    is_fetch = ~col("cache_hit")
    fits = (
        log.select("rid", "instance", "cache_hit", (day - first_day).alias("offset"))
        .distinct()
        .groupBy("instance")
        .agg(
            (F.sum(is_fetch.cast("int") * centred_offset) / sum_squares).alias("slope"),
            array(
                *(count_if(is_fetch & (weekday == w)) for w in range(_DAYS_PER_WEEK))
            ).alias("totals"),
        )
    )
    level = get("totals", weekday) / get(
        lit([len(days) for days in days_by_weekday]), weekday
    )
    forecast = greatest(level + col("slope") * centred_offset, lit(0.0))
    return fits.withColumn(
        "offset", explode(lit(list(range(span, span + _DAYS_PER_WEEK))))
    ).select(
        "instance",
        date_from_unix_date(col("offset") + first_day).alias("dt"),
        _zero_if_negligible(forecast).alias("forecast"),
        _zero_if_negligible(col("slope")).alias("slope"),
    )
