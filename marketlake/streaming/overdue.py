"""Alerts for orders whose promised delivery date passes while nothing has been delivered.

Every extract run is a tick of the clock: after its batch is applied, each
stored order is looked at, whether it landed in that run or not.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.merge import apply_scd2
from marketlake.plans.silver import prepare_batches
from marketlake.plans.standing import merge_silver, read_silver, silver_root
from marketlake.sources.tables import append_version, has_commit, read_version
from marketlake.specs import ORDERS

ALERT_SCHEMA = "order_id string, alerted_at timestamp, order_status string, order_estimated_delivery_date timestamp"
OPEN = "order_id is not null and order_delivered_customer_date is null and coalesce(order_status not in ('delivered', 'canceled'), true)"
BEFORE_ALL = datetime(1900, 1, 1, tzinfo=timezone.utc)


def first_overdue(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Orders that are overdue after some of the landed runs: the first such run, and their state then.

    Only open stored orders take part: a row that brings a closed order back is
    a change, and one that repeats it is closed itself.
    """
    still = stored.where(OPEN).withColumns(
        {"start_date": F.lit(BEFORE_ALL).cast("timestamp"), "end_date": F.lit(None).cast("timestamp"), "is_active": F.lit(True)}
    )
    states = apply_scd2(still, prepare_batches(ORDERS, landed), ORDERS.keys, ORDERS.tracked).where(OPEN)
    # One entry per extract run of the micro-batch.
    runs = landed.agg(F.array_sort(F.collect_set("landed_at")).alias("runs"))
    passed = F.filter(
        "runs",
        lambda run: (run >= F.col("start_date")) & (run > F.col("order_estimated_delivery_date")) & F.coalesce(run < F.col("end_date"), F.lit(True)),
    )
    found = states.join(F.broadcast(runs)).withColumn("alerted_at", F.get(passed, F.lit(0))).where("alerted_at is not null")
    state = F.struct("alerted_at", "order_status", "order_estimated_delivery_date")
    return found.groupBy("order_id").agg(F.min(state).alias("first")).select("order_id", "first.*")


def read_alerts(spark: SparkSession, lake: str) -> DataFrame:
    found = read_version(spark, f"{lake}/tables/overdue_orders")
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found


def alert_overdue(stream: DataFrame, lake: str, checkpoint: str) -> StreamingQuery:
    """Keep silver orders and the table of alerts current from landed order batches, then stop.

    An order is alerted once, whatever happens to it later. Alerts are committed
    before the orders, so a micro-batch that was interrupted between the two is
    finished from the state it started with.
    """
    spark = stream.sparkSession
    alerts, orders = f"{lake}/tables/overdue_orders", silver_root(lake, ORDERS)

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint.rstrip('/')}#{batch_id}"
        if batch.isEmpty() or has_commit(spark, orders, tag):
            return
        if not has_commit(spark, alerts, tag):
            found = first_overdue(read_silver(spark, orders, ORDERS), batch)
            append_version(found.join(read_alerts(spark, lake), "order_id", "left_anti"), alerts, tag)
        merge_silver(spark, orders, ORDERS, batch, tag)

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
