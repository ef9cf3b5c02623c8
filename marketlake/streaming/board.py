"""A sales board kept current while extract runs land orders and order lines.

The stream follows the commit logs of two landing folders, so it reads what the
extract runs write: each committed extract once, in any grouping. Every
micro-batch merges the new rows into stored orders and lines, whose key buckets
are shared, and moves the board by the difference between what the touched
buckets amounted to before and after. An order that changes its status thereby
leaves its old group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import specs
from marketlake.plans.marts import TOTAL
from marketlake.plans.standing import silver_root, stage_merge
from marketlake.sources.buckets import BUCKETS, bucket_count, read_buckets, stored_folders, touched_buckets
from marketlake.sources.tables import has_commit, read_version, write_version
from marketlake.streaming.landing import read_extract, read_extract_stream

BOARD_SCHEMA = "day date, order_status string, order_count long, item_count long, total_sales decimal(38,9)"
TABLES = (specs.ORDERS, specs.ORDER_ITEMS)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, lines and sales per purchase day and status; lines without an order wait for it."""
    sums = (
        lines.where("order_id is not null")
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("sales"))
    )
    return (
        orders.where("order_id is not null")
        .join(sums, "order_id", "left")
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"), "order_status")
        .agg(
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("item_count"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast(TOTAL).alias("total_sales"),
        )
    )


def moved(board: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The board with one set of orders replaced by another; groups left without orders disappear."""
    amounts = ("order_count", "item_count", "total_sales")
    gone = before.select("day", "order_status", *[(-F.col(c)).alias(c) for c in amounts])
    sums = board.unionByName(gone).unionByName(after).groupBy("day", "order_status").agg(*[F.sum(c).alias(c) for c in amounts])
    return sums.where("order_count > 0").withColumn("total_sales", F.col("total_sales").cast(TOTAL))


def read_board(spark: SparkSession, lake: str) -> DataFrame:
    """The board after the last applied micro-batch."""
    found = read_version(spark, f"{lake}/tables/sales_board")
    return spark.createDataFrame([], BOARD_SCHEMA) if found is None else found


def apply_extracts(spark: SparkSession, lake: str, extracts: list, tag: str) -> None:
    """Merge newly landed extracts of orders and lines, and move the board.

    ``extracts`` are commit records of the landing folders with their ``source``.
    The board is committed before the tables it is derived from: an interrupted
    micro-batch is then finished from the state it started with, and what is
    already committed under its tag is skipped.
    """
    landed: dict[str, DataFrame] = {}
    for spec in TABLES:
        # An extract landed again under the same stamp replaces the first.
        newest = {e["tag"] or e["version"]: e for e in sorted(extracts, key=lambda e: e["version"]) if e["source"] == spec.source}
        if newest:
            landed[spec.name] = reduce(DataFrame.unionByName, [read_extract(spark, e, spec.schema) for e in newest.values()])
    roots = {spec.name: silver_root(lake, spec) for spec in TABLES}
    buckets = bucket_count(next(filter(None, (stored_folders(spark, r) for r in roots.values())), None), BUCKETS)
    touched = sorted({b for rows in landed.values() for b in touched_buckets(rows, "order_id", buckets)})

    def held(spec: specs.TableSpec) -> DataFrame:
        found = read_buckets(spark, roots[spec.name], spec.silver_schema(), touched)
        return spark.createDataFrame([], spec.silver_schema()) if found is None else found

    waiting = [spec for spec in TABLES if spec.name in landed and not has_commit(spark, roots[spec.name], tag)]
    changes = {s.name: stage_merge(spark, roots[s.name], s, landed[s.name], buckets, touched) for s in waiting}
    board = f"{lake}/tables/sales_board"
    if not has_commit(spark, board, tag):
        before = [held(spec) for spec in TABLES]
        after = [changes[spec.name].read(spark, spec.silver_schema()) if spec.name in changes else held(spec) for spec in TABLES]
        write_version(moved(read_board(spark, lake), order_totals(*before), order_totals(*after)), board, tag=tag)
    for change in changes.values():
        change.commit(spark, tag)


def keep_board(spark: SparkSession, lake: str, landings: dict[str, str], checkpoint: str, extracts_per_batch: int = 50) -> StreamingQuery:
    """Apply every extract landed since the last call, then stop; the board stays readable throughout.

    ``landings`` holds the landing folders of orders and order lines by source
    table. A key that repeats within one landed batch stops the stream.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # A few records of landed extracts, not their rows.
        extracts = [row.asDict() for row in batch.collect()]
        if extracts:
            apply_extracts(spark, lake, extracts, f"{checkpoint.rstrip('/')}#{batch_id}")

    return (
        read_extract_stream(spark, landings, extracts_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
