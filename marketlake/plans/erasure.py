"""Privacy clean-up: personal data of buyers who have long been inactive is blanked wherever it is stored.

The rows stay, so sales by state, order and product do not change. Silver,
landing and archive are all rewritten, because a replay of an untouched batch
would bring the data back, and superseded copies are deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import specs
from marketlake.plans.ingest import archive_path, landing_path
from marketlake.plans.standing import bucket_column, read_silver, silver_root
from marketlake.session import scratch_dir
from marketlake.sources.buckets import write_buckets
from marketlake.sources.landing import (
    JSON_OPTIONS,
    archive_batches,
    batch_stamp,
    drop_replaced_revisions,
    read_archive,
    read_bronze,
)
from marketlake.sources.tables import drop_own, drop_superseded, latest_commit, write_version

CUSTOMER_DATA = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
REVIEW_DATA = ("review_comment_title", "review_comment_message")


def inactive_persons(customers: DataFrame, orders: DataFrame, before: datetime) -> DataFrame:
    """Persons (``customer_unique_id``) whose latest purchase lies before a time, with each of their customer ids.

    A person owns every customer id that any version links to them. Persons
    without any purchase time are not listed.
    """
    links = customers.where("customer_unique_id is not null").select("customer_unique_id", "customer_id").distinct()
    bought = orders.where("customer_id is not null").groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last"))
    inactive = (
        links.join(bought, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("last").alias("last"))
        .where(F.col("last") < F.lit(before))
        .select("customer_unique_id")
    )
    return links.join(inactive, "customer_unique_id")


def _marked(rows: DataFrame, marks: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Rows with a flag per column whose value is among the marked ones, and whether any is."""
    for column, values in marks.items():
        rows = rows.join(values.select(column).where(F.col(column).isNotNull()).distinct().withColumn(f"_{column}", F.lit(True)), column, "left")
    return rows, F.coalesce(*[F.col(f"_{column}") for column in marks], F.lit(False))


def blank(rows: DataFrame, marks: dict[str, DataFrame], columns: tuple[str, ...]) -> DataFrame:
    """Set ``columns`` to null in every row that has a marked value in one of the columns of ``marks``."""
    marked, hit = _marked(rows, marks)
    return marked.select(*[F.when(~hit, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def _erase_landing(spark: SparkSession, landing: str, schema: StructType, marks: dict, columns: tuple[str, ...]) -> list[str]:
    found = latest_commit(spark, landing)
    if found is None:
        return []
    write_version(blank(read_bronze(spark, landing, schema), marks, columns), landing, tag=found["tag"], fmt="json", options=JSON_OPTIONS)
    return drop_superseded(spark, landing)


def _erase_archive(spark: SparkSession, archive: str, schema: StructType, marks: dict, columns: tuple[str, ...]) -> list[str]:
    """Archive the batches that hold marked rows again, without the data."""
    rows = read_archive(spark, archive, schema)
    marked, hit = _marked(rows, marks)
    # One row per batch of the run schedule.
    batches = [r["batch_id"] for r in marked.where(hit).select("batch_id").distinct().collect()]
    if batches:
        again = blank(rows.where(F.col("batch_id").isin(batches)), marks, columns)
        archive_batches(again.withColumn("landed_at", batch_stamp(F.col("batch_id"))).drop("archive_date", "batch_id"), archive)
    return drop_replaced_revisions(spark, archive)


def erase_inactive_customers(spark: SparkSession, lake: str, before: datetime) -> list[str]:
    """Blank the personal data of buyers whose latest purchase lies before a time.

    In silver, landing and archive, their customer rows lose person, zip prefix
    and city, and their reviews lose title and message. Every other value stays,
    validity and state included. Older copies are deleted if this process has
    written them; the folders of all others are returned and must be dropped by
    the storage's retention policy before the erasure is complete.
    """

    def silver(spec: specs.TableSpec) -> DataFrame:
        return read_silver(spark, silver_root(lake, spec), spec)

    # These lists hold personal data themselves and are deleted at the end.
    work = scratch_dir(spark, "erasure")
    lists = [write_version(inactive_persons(silver(specs.CUSTOMERS), silver(specs.ORDERS), before), f"{work}/persons")]
    persons = spark.read.parquet(lists[0])
    ids = persons.select("customer_id").where("customer_id is not null").distinct()
    lists.append(write_version(silver(specs.ORDERS).join(ids, "customer_id", "left_semi").select("order_id").distinct(), f"{work}/orders"))
    orders = spark.read.parquet(lists[1])

    left: list[str] = []
    # Reviews first: an interrupted run still finds the persons in the customer table.
    for spec, marks, columns in (
        (specs.REVIEWS, {"order_id": orders}, REVIEW_DATA),
        (specs.CUSTOMERS, {"customer_id": ids, "customer_unique_id": persons}, CUSTOMER_DATA),
    ):
        left += _erase_archive(spark, archive_path(lake, spec.source), spec.schema, marks, columns)
        left += _erase_landing(spark, landing_path(lake, spec.source), spec.schema, marks, columns)
        root = silver_root(lake, spec)
        write_buckets(blank(silver(spec), marks, columns), root, bucket_column(spec))
        left += drop_superseded(spark, root)
    drop_own(spark, lists)
    return left
