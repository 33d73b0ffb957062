"""Cluster hosts by how they respond to the crawler."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from crawlframe.functions.responses import has_response, is_blocked
from crawlframe.sources.scratch import materialize


def cluster_hosts(log: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster hosts with k-means on their cache hit, block, server error and no-response rates."""
    features = {
        "hit_share": col("cache_hit"),
        "block_share": is_blocked(),
        "error_share": col("status_code").between(500, 599),
        "silent_share": ~has_response(),
    }
    rates = [
        (count_if(cond) / count("*")).alias(name) for name, cond in features.items()
    ]
    attempts = log.select("rid", "host", "cache_hit", "status_code").distinct()
    hosts = attempts.groupBy("host").agg(count("*").alias("attempts"), *rates)
    hosts = materialize(hosts.sortWithinPartitions("host"))
    if hosts.isEmpty():
        return hosts.withColumn("cluster", lit(0))
    features_df = hosts.withColumn("features", array_to_vector(array(*features)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
