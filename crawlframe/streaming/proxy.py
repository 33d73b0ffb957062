"""End-to-end proxy job for batch or streaming captures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.actions import run_concurrently
from crawlframe.functions.columns import fill_null
from crawlframe.keys import CACHE_KEY
from crawlframe.operators.log.entries import build_log_entries
from crawlframe.operators.proxy import (
    cache,
    captures,
    counters,
    outbound,
    outcomes,
    sessions,
)
from crawlframe.settings import DEFAULT_SETTINGS, ProxySettings
from crawlframe.sources.config import Identities, Rule
from crawlframe.sources.pruning import prune_files_by_keys
from crawlframe.sources.request_log import RequestLog
from crawlframe.sources.scratch import materialize, scratch_scope
from crawlframe.sources.seen import SeenRids
from crawlframe.sources.session_store import SessionStore
from crawlframe.sources.tables import Table
from crawlframe.streaming.cache import EntryStore
from crawlframe.streaming.sinks import MicroBatch, build_batch_writer

# Looks up the cache entries for a DataFrame of requests.
_EntryLookup = Callable[[DataFrame], DataFrame]


class ProxyJob:
    """Validates captures, assigns IDs, serves each by stub, cache or fetch, and records the result.

    The `replies` table is written first. The seen rids, log, cache, sessions and counters are
    derived from each of its commits, under that commit's label, before the next commit. This makes
    the job idempotent: it can be interrupted at any point and rerun with the same captures.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: Sequence[Rule],
        pools: Identities,
        settings: ProxySettings = DEFAULT_SETTINGS,
    ) -> None:
        if not pools.proxies.lines:
            settings = replace(
                settings, defaults=replace(settings.defaults, use_proxy=False)
            )
        self.spark, self.output_dir = spark, output_dir
        self.rules = rules
        self.pools = pools
        self.settings = settings
        self.quarantine = Table(spark, f"{output_dir}/quarantine")
        self.replies = Table(spark, f"{output_dir}/replies")
        self.log = RequestLog(spark, f"{output_dir}/request_log", share_folders=True)
        self.cache = Table(spark, f"{output_dir}/cache_versions")
        self.entries = EntryStore(spark, output_dir)
        self.seen = SeenRids(spark, f"{output_dir}/seen")
        self.sessions = SessionStore(spark, f"{output_dir}/sessions")
        self.session_requests = Table(spark, f"{output_dir}/session_requests")
        self.counters = Table(spark, f"{output_dir}/counters")

    def start_from(self, store: SessionStore | None) -> None:
        """Initialize sessions from `store`, unless the job already has its own session state."""
        if store is not None and not self.sessions.table.exists():
            self.sessions.replace(store.sessions())

    def serve(
        self, raw_captures: DataFrame, versions: DataFrame, results: DataFrame
    ) -> None:
        """Process captures in event-time order, after those from all previous calls.

        `versions` is the pre-existing cache, and `results` holds the fetch results.
        """

        def lookup_entries(requests: DataFrame) -> DataFrame:
            own_versions = self.cache.read() if self.cache.exists() else None
            return cache.entries_for(requests, versions, own_versions)

        with scratch_scope():
            self._serve(raw_captures, lookup_entries, versions, results)

    def follow(
        self,
        raw_captures: DataFrame,
        versions: DataFrame,
        read_results: Callable[[], DataFrame],
    ) -> DataStreamWriter:
        """Return a writer that serves each micro-batch, reloading fetch results per batch.

        The cache is reduced once to a table of current entries, and each batch joins only the keys
        it needs. Bodies are not copied, and are read only from the files needed for a batch's hits.
        """

        def process_batch(batch: MicroBatch) -> None:
            self._serve(batch.rows, self.entries.entries_for, versions, read_results())

        self.load_entries(versions)
        return build_batch_writer(raw_captures, self.output_dir, process_batch)

    def load_entries(self, versions: DataFrame) -> None:
        """Load the stored cache and responses previously fetched by `serve` into the entry store."""
        if self.cache.exists() and not self.entries.exists():
            self.entries.add(self.cache.read())
        self.entries.start_from(versions)

    def sent(self) -> DataFrame:
        """Return each cache miss with its outbound session, cookies, user agent and proxy."""
        snapshots = (
            self.session_requests.read() if self.session_requests.exists() else None
        )
        return outbound.as_sent_requests(
            self.replies.read(), snapshots, self.pools, self.settings.seed
        )

    def totals(self) -> DataFrame:
        """Return the six counters plus `unanswered` and `rejected` request counts per instance."""
        rejected = self.quarantine.read().select("instance", lit(1).alias("rejected"))
        counter_names = [*counters.COUNTERS, "unanswered", "rejected"]
        combined = self.counters.read().unionByName(rejected, allowMissingColumns=True)
        return combined.groupBy("instance").agg(
            *(fill_null(F.sum(name), 0).alias(name) for name in counter_names)
        )

    def _serve(
        self,
        raw_captures: DataFrame,
        lookup_entries: _EntryLookup,
        versions: DataFrame,
        results: DataFrame,
    ) -> None:
        self._record_replies()
        validated = captures.validate_captures(raw_captures)
        rejected = captures.rejected_captures(validated)
        queued_requests = captures.build_queued_requests(validated, self.settings)
        run_concurrently(
            self.spark,
            partial(self.quarantine.append_new, rejected, ["capture_id"]),
            partial(self._reply, queued_requests, lookup_entries, versions, results),
        )
        self._record_replies()

    def _reply(
        self,
        queued_requests: DataFrame,
        lookup_entries: _EntryLookup,
        versions: DataFrame,
        results: DataFrame,
    ) -> None:
        last_commit_number = max(
            (commit.number for commit in self.replies.commits()), default=0
        )
        requests, pruning_filter = self.seen.unseen(
            queued_requests, last_commit_number + 1
        )
        requests = materialize(requests)
        results = results.filter(pruning_filter)
        entries = lookup_entries(requests)
        lookup_requests = (
            requests
            if self.settings.cache_enabled
            else requests.withColumn("max_age_s", lit(0))
        )
        resolved = materialize(
            outcomes.serve_in_order(lookup_requests, self.rules, entries, results)
        )
        hit_rids = resolved.filter("from_cache").select(col("source_rid").alias("rid"))
        caches = [versions, self.cache.read()] if self.cache.exists() else [versions]
        cached_versions = reduce(
            DataFrame.unionByName,
            (prune_files_by_keys(table, hit_rids) for table in caches),
        )
        responses = outcomes.attach_content(
            resolved, self.rules, cached_versions, results
        )
        replies = requests.join(responses.drop(*CACHE_KEY), "rid")
        self.replies.append(outcomes.as_replies(replies, self.settings))

    def _record_replies(self) -> None:
        # Counters are written last, and only the latest replies commit can be missing them.
        for commit in self.replies.commits()[-1:]:
            if not self.counters.has(label := f"replies{commit.number}"):
                replies = self.replies.read([commit])
                run_concurrently(
                    self.spark,
                    partial(self._store_fetched, replies, label),
                    partial(self._log_with_sessions, replies, label),
                    partial(self.seen.remember, replies, commit.number),
                )
                cache_enabled = self.settings.cache_enabled
                counts = counters.count_outcomes(
                    replies, "instance", cache_enabled=cache_enabled
                )
                self.counters.append(counts, label)

    def _store_fetched(self, replies: DataFrame, label: str) -> None:
        if self.settings.cache_enabled:
            fetched = cache.as_versions(
                replies.filter(col("outcome") == "fetched"), "ts"
            )
            self.cache.append(fetched, label)
            if self.entries.exists():
                self.entries.add(fetched, label)

    def _log_with_sessions(self, replies: DataFrame, label: str) -> None:
        snapshots, writes = None, []
        if self.settings.sessions_enabled:
            snapshots = self._session_snapshots(replies, label)
            writes.append(
                partial(
                    self.sessions.save, sessions.get_state_updates(snapshots), label
                )
            )
        if self.settings.log_enabled:
            entries = build_log_entries(replies, snapshots, self.pools, self.settings)
            writes.append(partial(self.log.append, entries, label))
        run_concurrently(self.spark, *writes)

    def _session_snapshots(self, replies: DataFrame, label: str) -> DataFrame:
        """Persist and return snapshots, which cannot be recomputed once session state is updated."""
        if not self.session_requests.has(label):
            exchanges = sessions.exchanges_from_replies(replies)
            saved_state = self.sessions.read(exchanges)
            state = sessions.advance_state(
                exchanges, saved_state, self.pools, self.settings.seed
            )
            self.session_requests.append(
                sessions.session_snapshots(exchanges, state), label
            )
        return self.session_requests.read_label(label)
