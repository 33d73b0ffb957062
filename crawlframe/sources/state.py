"""State persisted across batches in a bucketed Parquet table, updated by join-based upserts."""

from __future__ import annotations

import statistics
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, pmod, struct, when
from pyspark.sql.types import StructType

from crawlframe.session import configured
from crawlframe.sources.folders import input_bytes
from crawlframe.sources.scratch import register_cleanup, scratch_scope
from crawlframe.sources.tables import SUCCESS_MARKER_SETTING, Commit, Table

BUCKET_BYTES_SETTING = "spark.crawlframe.stateBucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

_BUCKET_COLUMN = "bucket"
_ESTIMATED_ROW_BYTES = 128

# Allows a bucketed join when the join keys are a superset of the bucketing columns.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Merges a key's stored and incoming rows. Inputs and result are structs of the non-key columns.
MergeFunction = Callable[[Column, Column], Column]


def keep_latest(*order_cols: str) -> MergeFunction:
    """Build a merge function that keeps the latest row by `order_cols`, which may be nested fields.

    On a tie, the incoming row is kept.
    """

    def get_sort_key(row: Column) -> Column:
        def get_field(path: str) -> Column:
            parent, _, field_name = path.rpartition(".")
            return (get_field(parent) if parent else row)[field_name]

        return struct(
            *(get_field(path).alias(f"by{i}") for i, path in enumerate(order_cols))
        )

    return lambda old, new: when(get_sort_key(old) > get_sort_key(new), old).otherwise(
        new
    )


class StateTable(Table):
    """A table with one row per `key` and `subkey`, partitioned by hash bucket of the non-null `key`.

    A batch reads and rewrites only the buckets containing its keys. The partitions match Spark's
    native buckets, so only the batch is shuffled, never the state. The bucket count doubles as the
    state grows, keeping each bucket's size near `spark.crawlframe.stateBucketBytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_fn: MergeFunction,
        subkey: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, [_BUCKET_COLUMN])
        self.key = list(key)
        self.subkey = list(subkey)
        self.combine = merge_fn

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the full state."""
        return super().read(commits).drop(_BUCKET_COLUMN)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in `df`. Valid only within the current `scratch_scope`."""
        keys_df = df.select(self.key).distinct().repartition(self.buckets(), *self.key)
        return self._scan(self._touched_by(df)).join(keys_df, self.key, "semi")

    def merge(self, updates_df: DataFrame, label: str = "") -> None:
        """Upsert rows, which must be unique by key and subkey. Labelled merges are idempotent."""
        if not self.exists():
            self._write(
                self._bucketed(updates_df, self._buckets_for(updates_df)), "all", label
            )
        elif not (label and self.has(label)):
            with scratch_scope(), configured(
                self.spark, _CO_PARTITION_CONF if self.subkey else {}
            ):
                self._grow()
                num_buckets = self.buckets()
                bucket_ids = self._touched_by(updates_df)
                merged_df = self._joined(
                    self._scan(bucket_ids),
                    updates_df.repartition(num_buckets, *self.key),
                )
                kind = "all" if len(bucket_ids) == num_buckets else "parts"
                self._write(self._with_bucket(merged_df, num_buckets), kind, label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the state. The label defaults to the last one, so that merge isn't reapplied."""
        return self._rewrite(df, self._buckets_for(df), label)

    def buckets(self) -> int:
        """Return the number of buckets."""
        return self._schema()[_BUCKET_COLUMN].metadata["of"]

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout(self.commits()[-1]))

    def _joined(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        value_cols = stored_df.drop(*self.key, *self.subkey).columns
        # Wrap the subkey columns in a struct to make the join null-safe.
        subkey = [struct(*self.subkey).alias("subkey")] if self.subkey else []
        old_df = stored_df.select(*self.key, *subkey, struct(*value_cols).alias("old"))
        new_df = updates_df.select(*self.key, *subkey, struct(*value_cols).alias("new"))
        is_matched = isnotnull("old") & isnotnull("new")
        merged_row = coalesce(
            when(is_matched, self.combine(col("old"), col("new"))), "new", "old"
        )
        merged_df = old_df.join(new_df, old_df.columns[:-1], "full").withColumn(
            "row", merged_row
        )
        return merged_df.select(
            *self.key, *(f"subkey.{name}" for name in self.subkey), "row.*"
        )

    def _with_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        bucket = pmod(F.hash(*self.key), lit(num_buckets))
        return df.select(
            "*", bucket.alias(_BUCKET_COLUMN, metadata={"of": num_buckets})
        )

    def _bucketed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return self._with_bucket(df.repartition(num_buckets, *self.key), num_buckets)

    def _touched_by(self, df: DataFrame) -> list[int]:
        if (num_buckets := self.buckets()) == 1:
            return [0]
        buckets_df = (
            self._with_bucket(df.select(self.key), num_buckets)
            .select(_BUCKET_COLUMN)
            .distinct()
        )
        return sorted(bucket for (bucket,) in buckets_df.collect())

    def _locations(self) -> dict[str, str]:
        """Map each non-empty `bucket=<number>` partition to its current table-relative path."""
        commits = self.commits()
        return {
            name: f"{c.folder}/{name}" for c in commits for name in self._partitions(c)
        }

    def _scan(self, bucket_ids: Sequence[int]) -> DataFrame:
        table = self._in_catalog(self._schema(), self.folder.path)
        locations = self._locations()
        partitions = [
            name
            for bucket in bucket_ids
            if (name := f"{_BUCKET_COLUMN}={bucket}") in locations
        ]
        if partitions:
            clauses = (
                f"PARTITION ({name}) LOCATION {self._url(locations[name])}"
                for name in partitions
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
        predicate = f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        return self.spark.table(table).filter(predicate).drop(_BUCKET_COLUMN)

    def _save(self, df: DataFrame, path: str) -> None:
        with scratch_scope():
            df.write.insertInto(self._in_catalog(df.schema, path))

    def _in_catalog(self, schema: StructType, path: str) -> str:
        """Register `path` as an external table for the current `scratch_scope` and return its name.

        Spark can only get bucketing metadata from the catalog.
        """
        table = f"spark_catalog.default.crawlframe_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS ('{SUCCESS_MARKER_SETTING}' = 'true') PARTITIONED BY ({_BUCKET_COLUMN})
            CLUSTERED BY ({", ".join(self.key)}) INTO {schema[_BUCKET_COLUMN].metadata["of"]} BUCKETS
            LOCATION {self._url(path.removeprefix(self.folder.path))}"""
        )
        # The table is external, so dropping it does not delete any files.
        register_cleanup(lambda: self.spark.sql(f"DROP TABLE {table}"))
        return table

    def _url(self, name: str) -> str:
        return (
            "'"
            + self.folder.url_of(name).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )

    def _doublings(self, size_bytes: float) -> int:
        """Return the smallest power of two that splits `size_bytes` into target-sized buckets."""
        target_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return 1 << int(min(size_bytes / target_bytes, MAX_BUCKETS - 1)).bit_length()

    def _buckets_for(self, df: DataFrame) -> int:
        if self._doublings(input_bytes(df)) == 1:
            return 1
        return self._doublings(df.count() * _ESTIMATED_ROW_BYTES)

    def _grow(self) -> None:
        """Split all buckets if the median size of a sample of them exceeds the target.

        Using the median prevents a single skewed key from triggering a split.
        """
        sample_sizes = [
            self.folder.size_of(name) for name in list(self._locations().values())[:5]
        ]
        num_buckets = self.buckets()
        target_buckets = min(
            num_buckets * self._doublings(statistics.median_low(sample_sizes or [0])),
            MAX_BUCKETS,
        )
        if target_buckets > num_buckets:
            self._rewrite(self.read(), target_buckets)

    def _rewrite(self, df: DataFrame, num_buckets: int, label: str = "") -> DataFrame:
        last_label = self.commits()[-1].label if self.exists() else ""
        return super().replace(self._bucketed(df, num_buckets), label or last_label)
