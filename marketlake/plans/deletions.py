"""Orders that the source has deleted leave silver, with all that belongs to them.

Incremental extracts bring new and changed rows only, so rows deleted at the
source stay in silver until full key lists are compared.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans.standing import read_silver, remove_orders, silver_root
from marketlake.session import scratch_dir
from marketlake.sources.audit import EVENT_SCHEMA, append_events

log = logging.getLogger(__name__)
LOG_SCHEMA = "table_name string, order_id string, deleted_rows long, deleted_at timestamp"
# Orders go last: as long as they are there, an interrupted run finds the same deletions again.
ORDER_TABLES = (specs.ORDER_ITEMS, specs.PAYMENTS, specs.REVIEWS, specs.ORDERS)


def read_deletions(spark: SparkSession, lake: str) -> DataFrame:
    """The deletion log: rows removed per silver table and order, and the run that removed them."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{lake}/deletions")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _staged(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sync_deletions(spark: SparkSession, lake: str, source_ids: Callable[[], DataFrame], now: datetime) -> bool:
    """Remove the orders that the source no longer lists from four silver tables, and log them.

    ``source_ids()`` returns the source's full list of order ids (column
    ``order_id``). Rows without an order id, and rows whose order never was in
    silver, stay. If the list is empty or cannot be read, nothing is deleted:
    the run is reported as an error event, and False is returned. A repeated run
    finds nothing more to delete.
    """
    try:
        listed = _staged(source_ids().select("order_id").where("order_id is not null").distinct(), "listed-orders")
        problem = "the source lists no orders" if listed.isEmpty() else None
    except Exception as err:
        problem = f"the source's list of orders failed: {type(err).__name__}"
    if problem:
        log.error("nothing is deleted: %s", problem)
        event = (now.isoformat(), "ERROR", f"nothing is deleted: {problem}", specs.ORDERS.source)
        append_events(spark.createDataFrame([event], EVENT_SCHEMA), f"{lake}/events")
        return False

    stored = read_silver(spark, silver_root(lake, specs.ORDERS), specs.ORDERS)
    gone = stored.select("order_id").where("order_id is not null").distinct().join(listed, "order_id", "left_anti")
    gone = _staged(gone, "deleted-orders")
    changes = [(spec, remove_orders(spark, silver_root(lake, spec), spec, gone)) for spec in ORDER_TABLES]
    for spec, change in changes:
        if change is None:
            continue
        removed, pending = change
        rows = removed.groupBy("order_id").agg(F.count("*").alias("deleted_rows"))
        entries = rows.select(F.lit(spec.silver_name).alias("table_name"), "order_id", "deleted_rows", F.lit(now).cast("timestamp").alias("deleted_at"))
        # A run that was stopped after this entry and is repeated does not log it twice.
        known = read_deletions(spark, lake).where(F.col("deleted_at") == F.lit(now))
        _staged(entries.join(known, ["table_name", "order_id"], "left_anti"), "deletions").write.mode("append").parquet(f"{lake}/deletions")
        pending.commit(spark)
    return True
