"""Monitoring streams over landed order rows: hourly update counts and late-delivery alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType

from marketlake.sources.tables import write_version


def hourly_updates(orders: DataFrame) -> DataFrame:
    """Order rows per one-hour tumbling window of ``updated_at`` and status.

    Rows without a stamp are ignored. No watermark is set, because no row may
    be dropped for lateness: the window state is bounded by the number of
    hours the stamps span, not by the number of rows.
    """
    stamped = orders.where(F.col("updated_at").isNotNull())
    counts = stamped.groupBy(F.window("updated_at", "1 hour"), F.col("order_status")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("update_count")
    )
    return counts.select(F.col("window.start").alias("window_start"), "order_status", "update_count")


def write_complete(aggregate: DataFrame, target_root: str, checkpoint: str) -> StreamingQuery:
    """Publish the whole aggregate after every micro-batch as a new table version.

    The aggregation state survives restarts in the checkpoint.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, target_root, tag=str(batch_id))

    return (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """An alert per delivered order row reporting delivery after the estimate."""
    late = orders.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    days = (
        F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_estimated_delivery_date")
    ).cast(DoubleType()) / F.lit(86_400_000_000.0)
    return late.select("order_id", "landed_at", days.alias("days_late"))


def write_append(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's rows to a Parquet table exactly once."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )
