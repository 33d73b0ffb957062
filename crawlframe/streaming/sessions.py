"""Sticky sessions that persist across micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.actions import run_concurrently
from crawlframe.operators.proxy import cookies, sessions
from crawlframe.sources.config import Identities
from crawlframe.sources.scratch import materialize
from crawlframe.sources.seen import SeenRids
from crawlframe.sources.session_store import SessionStore
from crawlframe.sources.tables import Table
from crawlframe.streaming.sinks import MicroBatch, build_batch_writer


class LiveSessions:
    """Enriches incoming requests with their session's user agent, proxy and cookies.

    Sessions are stored in tables rather than in Spark's per-key state, which would route all
    requests for a hot session through a single task.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, pools: Identities, seed: int = 0
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.pools = pools
        self.seed = seed
        self.requests = Table(spark, f"{output_dir}/requests")
        self.store = SessionStore(spark, f"{output_dir}/sessions")
        self.seen = SeenRids(spark, f"{output_dir}/seen")

    def follow(
        self, requests: DataFrame, read_results: Callable[[], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer for requests that have a session, reloading fetch results per batch."""

        def process_batch(batch: MicroBatch) -> None:
            if not self.requests.has(batch.label):
                self.requests.append(self._carry(batch, read_results()), batch.label)
            state_updates = sessions.get_state_updates(
                self.requests.read_label(batch.label)
            )
            save_state = partial(self.store.save, state_updates, batch.label)
            run_concurrently(
                self.spark, save_state, partial(self.seen.remember, *batch)
            )

        session_requests = requests.filter(cookies.has_session()).select(
            *sessions.EXCHANGE_COLUMNS
        )
        return build_batch_writer(session_requests, self.output_dir, process_batch)

    def _carry(self, batch: MicroBatch, results: DataFrame) -> DataFrame:
        def build_exchanges() -> DataFrame:
            requests, pruning_filter = self.seen.unseen(*batch)
            return materialize(
                cookies.with_set_cookies(requests, results.filter(pruning_filter))
            )

        exchanges, saved_state = run_concurrently(
            self.spark, build_exchanges, partial(self.store.read, batch.rows)
        )
        state = sessions.advance_state(exchanges, saved_state, self.pools, self.seed)
        return sessions.with_session_context(exchanges, state).drop("cookies")
