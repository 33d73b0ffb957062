"""Join streaming requests to their responses, or mark them timed out after the client timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.functions.responses import has_response
from crawlframe.functions.times import micros_between
from crawlframe.operators.reports.traffic import FETCH_TIMEOUT_S
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import Table
from crawlframe.streaming.sinks import append_once, build_batch_writer

DEFAULT_LATENESS = "10 minutes"

_CLOSING = "closing"


class ResponsePairing:
    """Logs one row per request: its earliest response within the timeout, or `timed_out`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, timeout_s: int = FETCH_TIMEOUT_S
    ) -> None:
        self.output_dir = output_dir
        self.pairs = Table(spark, f"{output_dir}/pairs")
        self.timeout = timedelta(seconds=timeout_s)

    def follow(
        self, requests: DataFrame, results: DataFrame, lateness: str = DEFAULT_LATENESS
    ) -> DataStreamWriter:
        """Return a writer that appends a pair once both watermarks pass the request's timeout."""
        request_stream = requests.select("rid", "instance", "ts").withWatermark(
            "ts", lateness
        )
        result_stream = results.withWatermark("response_ts", lateness)
        # The window does not change the grouping, but tells Spark when a group is complete.
        pairs = self._pair(request_stream, result_stream, window("ts", "1 second"))
        return build_batch_writer(
            pairs, self.output_dir, lambda batch: append_once(self.pairs, batch)
        )

    def close(self, requests: DataFrame, results: DataFrame) -> None:
        """Finalize pending requests after the streams have permanently stopped.

        This covers requests whose timeout the watermark never passed, and any dropped as late data.
        """
        pending = requests.select("rid", "instance", "ts").distinct()
        if self.pairs.exists():
            pending = pending.join(self.pairs.read(), "rid", "anti")
        pending = materialize(pending)
        min_ts_us = pending.agg(unix_micros(F.min("ts"))).first()[0]
        recent_results = results.filter(
            col("response_ts") >= timestamp_micros(lit(min_ts_us or 0))
        )
        self.pairs.append(self._pair(pending, recent_results), _CLOSING)

    def is_closed(self) -> bool:
        """Return whether `close` has run, after which the streams must not be resumed."""
        return self.pairs.has(_CLOSING)

    def _pair(
        self, requests: DataFrame, results: DataFrame, *extra_group_keys: Column
    ) -> DataFrame:
        responses = results.filter(has_response()).select(
            col("rid").alias("answered_rid"), "response_ts", "result_id", "status_code"
        )
        within_timeout = col("response_ts").between(
            col("ts"), col("ts") + lit(self.timeout)
        )
        latency = micros_between("ts", "response_ts").alias("latency_us")
        return (
            requests.join(
                responses, (col("rid") == col("answered_rid")) & within_timeout, "left"
            )
            .groupBy("rid", "instance", *extra_group_keys)
            .agg(F.min(struct(latency, "result_id", "status_code")).alias("first"))
            .select(
                "rid",
                "instance",
                "first.result_id",
                "first.status_code",
                "first.latency_us",
                col("first.result_id").isNull().alias("timed_out"),
            )
        )
