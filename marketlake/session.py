"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Times are compared and bucketed in UTC; adaptive
# execution re-plans joins from runtime sizes and splits skewed partitions. Stored
# tables are mostly ids and text, which zstd packs much closer than the default codec.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library depends on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must materialise intermediate results (lineage cuts, scratch
    tables, streaming checkpoints) put them below this folder so that every
    executor can read them and lost executors do not lose them.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        # The warehouse folder is the other location a cluster shares between
        # all executors; use a reserved folder below it.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; "
                "point spark.checkpoint.dir at a shared folder"
            )
        found = f"{warehouse.rstrip('/')}/_marketlake_checkpoints"
    return found.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/marketlake/{name}-{uuid.uuid4().hex[:12]}"
