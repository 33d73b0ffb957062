"""Filters relative to a table's latest timestamp, built as literals to allow row group pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from crawlframe.functions.times import DAY_US


def end_of_last_day(df: DataFrame, time_col: str) -> int:
    """Return the end of the latest UTC day in `time_col`, in epoch microseconds."""
    latest_us = df.agg(unix_micros(F.max(time_col))).first()[0] or 0
    return (latest_us // DAY_US + 1) * DAY_US


def in_days_before(end_us: int, time_col: str, days: int) -> Column:
    """Check whether `time_col` is no more than `days` days before `end_us`."""
    return col(time_col) >= timestamp_micros(lit(end_us - days * DAY_US))


def in_last_days(df: DataFrame, time_col: str, days: int) -> Column:
    """Check whether `time_col` is within the `days` UTC days ending with the latest day in `df`."""
    return in_days_before(end_of_last_day(df, time_col), time_col, days)
