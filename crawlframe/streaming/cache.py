"""Streaming updates to the response cache."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.actions import run_concurrently
from crawlframe.keys import CACHE_KEY, VERSION_ORDER
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.operators.proxy import cache, outcomes
from crawlframe.sources.folders import fingerprint_inputs
from crawlframe.sources.scratch import materialize
from crawlframe.sources.seen import SeenRids
from crawlframe.sources.state import StateTable, keep_latest
from crawlframe.sources.tables import Table
from crawlframe.streaming.sinks import MicroBatch, build_batch_writer


def _merge_cache_entries(old: Column, new: Column) -> Column:
    first_stored_at = least(old["first_stored_at"], new["first_stored_at"])
    return keep_latest(*VERSION_ORDER)(old, new).withField(
        "first_stored_at", first_stored_at
    )


class CurrentEntries:
    """Maintains the latest version per key, tolerating out-of-order and duplicate input."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.output_dir = output_dir
        self.table = StateTable(
            spark, f"{output_dir}/entries", CACHE_KEY, _merge_cache_entries
        )

    def follow(self, versions: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each batch into the table, including headers and bodies."""

        def upsert_batch(batch: MicroBatch) -> None:
            first_stored_at = F.min("stored_at").alias("first_stored_at")
            self.table.merge(
                get_latest_records(
                    batch.rows, CACHE_KEY, VERSION_ORDER, first_stored_at
                ),
                batch.label,
            )

        return build_batch_writer(versions, self.output_dir, upsert_batch)


class EntryStore:
    """Stores the current cache entry for each key, without the response content.

    The job's `own` entries take precedence over the `stored` entries from the initial cache. They
    are kept in separate tables, so a batch never rewrites the potentially large stored cache.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        merge_fn = keep_latest(*VERSION_ORDER)
        self.stored = StateTable(
            spark, f"{output_dir}/stored_entries", CACHE_KEY, merge_fn
        )
        self.own = StateTable(spark, f"{output_dir}/entries", CACHE_KEY, merge_fn)

    def exists(self) -> bool:
        """Return whether either entry table has been written."""
        return self.stored.exists() or self.own.exists()

    def start_from(self, versions: DataFrame) -> None:
        """Load the stored cache, unless the same input has already been loaded."""
        if not self.stored.folder.has(marker := f"_{fingerprint_inputs(versions)}"):
            self.stored.merge(_get_latest_versions(versions))
            self.stored.folder.create_text(marker, "")

    def add(self, versions: DataFrame, label: str = "") -> None:
        """Upsert the job's own versions. Idempotent; a `label` lets a retry skip the merge."""
        self.own.merge(_get_latest_versions(versions), label)

    def entries_for(self, requests: DataFrame) -> DataFrame:
        """Look up the `entry` for each requested key, omitting keys that have none."""
        matches = self.stored.matching(requests)
        if self.own.exists():
            own_matches = self.own.matching(requests).withColumn("is_own", lit(True))
            combined = own_matches.unionByName(matches.withColumn("is_own", lit(False)))
            matches = get_latest_records(combined, CACHE_KEY, ["is_own"])
        return matches.select(*CACHE_KEY, cache.as_entry("stored_at").alias("entry"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    projected = versions.select(*CACHE_KEY, *VERSION_ORDER, "status_code")
    return get_latest_records(projected, CACHE_KEY, VERSION_ORDER)


class LiveCache:
    """Classifies incoming requests as hits or misses against a read-through cache.

    Entries are stored in a table rather than in Spark's per-key state, which would route all
    requests for a hot key through a single task.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.output_dir = spark, output_dir
        self.verdicts = Table(spark, f"{output_dir}/verdicts")
        self.entries = EntryStore(spark, output_dir)
        self.seen = SeenRids(spark, f"{output_dir}/seen")

    def follow(
        self,
        requests: DataFrame,
        versions: DataFrame,
        read_results: Callable[[], DataFrame],
    ) -> DataStreamWriter:
        """Seed the cache from `versions` and return a writer that reloads results per batch."""

        def process_batch(batch: MicroBatch) -> None:
            classify_requests = partial(self._judge, batch, read_results())
            run_concurrently(
                self.spark, classify_requests, partial(self.seen.remember, *batch)
            )

        self.entries.start_from(versions)
        return build_batch_writer(
            requests.select(*cache.LOOKUP_COLUMNS), self.output_dir, process_batch
        )

    def _judge(self, batch: MicroBatch, results: DataFrame) -> None:
        """Write verdicts before updating the cache, since they depend on its previous state."""
        if not self.verdicts.has(batch.label):
            requests, pruning_filter = self.seen.unseen(*batch)
            requests = materialize(requests)
            entries = self.entries.entries_for(requests)
            verdicts = outcomes.apply_read_through_cache(
                requests, results.filter(pruning_filter), entries
            ).select(
                "rid",
                *CACHE_KEY,
                "ts",
                "verdict",
                col("entry.rid").alias("entry_rid"),
                when(col("verdict") != "hit", col("response")).alias("stored"),
            )
            self.verdicts.append(verdicts, batch.label)
        misses = self.verdicts.read_label(batch.label).filter(col("stored").isNotNull())
        self.entries.add(misses.select(*CACHE_KEY, "stored.*"), batch.label)
