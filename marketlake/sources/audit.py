"""Load audit and event log: append-only tables that record every extract run.

The audit is also the watermark store: the next incremental extract of a
table starts after the newest stamp its successful runs landed.
"""

from __future__ import annotations

from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUDIT_SCHEMA = StructType(
    [
        StructField("tablename", StringType(), True),
        StructField("load_type", StringType(), True),
        StructField("record_count", LongType(), True),
        StructField("load_timestamp", TimestampType(), True),
        StructField("status", StringType(), True),
        StructField("high_watermark", TimestampType(), True),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("timestamp", StringType(), True),
        StructField("event_type", StringType(), True),
        StructField("message", StringType(), True),
        StructField("table", StringType(), True),
    ]
)

SUCCESS = "success"
FAILED = "failed"

# Watermark of a table that has never been loaded successfully.
NEVER_LOADED = datetime(1900, 1, 1, tzinfo=timezone.utc)
# Event timestamps: ISO-8601 text in UTC with microseconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Tables load at the same time, but two appends to one folder must not overlap:
# the first to finish removes the temporary files of both.
_appending = Lock()


def latest_watermarks(tables: DataFrame, audit: DataFrame) -> DataFrame:
    """Per table name: last successful load time and newest landed stamp.

    ``tables`` has a ``tablename`` column (the manifest). Names match
    exactly; failed and repeated audit rows change nothing. Tables never
    loaded successfully get 1900-01-01 for both.
    """
    names = tables.where(F.col("tablename").isNotNull()).select("tablename").distinct()
    per_table = (
        audit.where(F.col("status") == F.lit(SUCCESS))
        .groupBy("tablename")
        .agg(
            F.max("load_timestamp").alias("load_watermark"),
            F.max("high_watermark").alias("high_watermark"),
        )
    )
    never = F.lit(NEVER_LOADED).cast(TimestampType())
    return names.join(per_table, "tablename", "left").select(
        "tablename",
        F.coalesce(F.col("load_watermark"), never).alias("load_watermark"),
        F.coalesce(F.col("high_watermark"), never).alias("high_watermark"),
    )


def batch_audit(landed: DataFrame, tablename: str, load_type: str, stamp_column: str = "landed_at") -> DataFrame:
    """One audit row per landed batch: rows written and newest ``updated_at``."""
    return landed.groupBy(F.col(stamp_column).alias("load_timestamp")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("record_count"),
        F.max("updated_at").alias("high_watermark"),
    ).select(
        F.lit(tablename).alias("tablename"),
        F.lit(load_type).alias("load_type"),
        "record_count",
        F.col("load_timestamp").cast(TimestampType()),
        F.lit(SUCCESS).alias("status"),
        "high_watermark",
    )


def append_audit(rows: DataFrame, path: str) -> None:
    """Append audit rows to the audit table."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields])
    with _appending:
        typed.write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise


def audit_events(audit: DataFrame) -> DataFrame:
    """Event log rows describing audit rows: one event per audit row."""
    return audit.select(
        F.date_format("load_timestamp", EVENT_TIME_FORMAT).alias("timestamp"),
        F.when(F.col("status") == F.lit(SUCCESS), F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("event_type"),
        F.when(F.col("record_count").isNull(), F.lit("load failed"))
        .otherwise(F.concat(F.lit("loaded "), F.col("record_count").cast(StringType())))
        .alias("message"),
        F.col("tablename").alias("table"),
    )


def append_events(events: DataFrame, path: str) -> bool:
    """Append a run's events to the event log; a run without events writes nothing.

    Returns whether anything was appended.
    """
    if events.isEmpty():
        return False
    typed = events.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])
    with _appending:
        typed.write.mode("append").parquet(path)
    return True


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)
