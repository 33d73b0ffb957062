"""SparkSession creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Without this, Spark treats JSON with duplicate keys as malformed. There is no per-function option.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_DEFAULT_CONF = {
    **_REQUIRED_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch of the streaming proxy job generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # ICU case mappings take seconds to initialize per JVM, and hosts and headers do not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Spark limits NumPy to one thread per task on a cluster, but not in local mode.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    # Recording the Python call site of every column expression slows down planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for this package. The tuning does not affect results."""
    return (
        SparkSession.builder.appName("crawlframe")
        .config(map={**_DEFAULT_CONF, **(settings or {})})
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the configuration required for correct results. Called when an input table is read."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read many small files with fewer tasks."""
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    return configured(spark, settings)
