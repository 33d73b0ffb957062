"""Storage for the version history of scraped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.core.skew import SaltedLookup
from crawlframe.operators.core.versions import get_latest_records
from crawlframe.operators.pages.records import fetched_records, record_history
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import COMMIT_COLUMN, Table


class RecordStore:
    """Stores the record from each fetch and the `versions` derived from those records.

    Per-fetch records are retained because a late-arriving fetch can split an existing version.
    Adding fetches never reduces the version count, so a URL's recomputed versions supersede all of
    its previous ones by version number.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.fetches = Table(spark, f"{path}/fetched_records")
        self.changes = Table(spark, f"{path}/record_history")

    def versions(self) -> DataFrame:
        """Return the latest committed row for each version of each record."""
        history_df = self.changes.read_with_commit()
        return get_latest_records(
            history_df, ["repo_url", "version_no"], [COMMIT_COLUMN]
        ).drop(COMMIT_COLUMN)

    def merge(self, pages_df: DataFrame) -> None:
        """Append records from new fetches and recompute versions for the affected URLs only."""
        if self.fetches.exists():
            pages_df = pages_df.join(self.fetches.read(), "page_id", "anti")
        self.fetches.append(fetched_records(pages_df))

        commits = self.fetches.commits()
        records_df = self.fetches.read()
        labels = [commit.label for commit in self.changes.commits()]
        last_merged = max(map(int, filter(None, labels)), default=0)
        if last_merged:
            new_df = self.fetches.read(
                [commit for commit in commits if commit.number > last_merged]
            )
            affected_urls_df = new_df.select("repo_url").distinct()
            lookup = SaltedLookup(records_df, ["repo_url"])
            records_df = materialize(
                lookup.join(records_df, affected_urls_df, "semi", spread_by="page_id")
            )
        self.changes.append(record_history(records_df), str(commits[-1].number))
