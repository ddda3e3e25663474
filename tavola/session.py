"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from runtime sizes and
splits skewed partitions (the hot dining table and menu item); the broadcast
threshold is the size check behind every non-hinted broadcast; the time zone is
UTC because dates are computed in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def builder(app: str = "tavola", shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings above; `shuffle_partitions` sizes shuffles
    (about two to three per executor core on a cluster)."""
    b = SparkSession.builder.appName(app)
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
