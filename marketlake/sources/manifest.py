"""The ingestion manifest: which source tables to load, and how.

Rows are checked up front, before any extract starts. A row is loaded when
``is_active`` is exactly the string ``1`` and its load type is known; an
incremental load also needs a watermark column. Anything else is reported
with a reason and skipped; an inactive row is never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MANIFEST_SCHEMA = StructType(
    [
        StructField(name, StringType(), True)
        for name in ("database", "datasource", "tablename", "loadtype", "watermark", "is_active", "targetpath")
    ]
)

INCREMENTAL = "incremental"
FULL = "full"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest CSV file with a header row, every field read as text."""
    return spark.read.schema(MANIFEST_SCHEMA).option("header", True).csv(path)


def _checked(manifest: DataFrame) -> DataFrame:
    """Manifest rows with their load kind and ``reason``, which is null for accepted rows."""
    kind_text = F.lower(F.col("loadtype"))
    load_kind = (
        F.when(kind_text == F.lit("incremental"), F.lit(INCREMENTAL))
        .when(kind_text == F.lit("full load"), F.lit(FULL))
        .otherwise(F.lit(None).cast(StringType()))
    )
    active = F.coalesce(F.col("is_active") == F.lit("1"), F.lit(False))
    checked = manifest.select(
        "tablename",
        active.alias("active"),
        load_kind.alias("load_kind"),
        F.col("loadtype"),
        F.col("watermark"),
    )
    reason = (
        F.when(~F.col("active"), F.lit("inactive"))
        .when(F.col("load_kind").isNull(), F.concat(F.lit("unknown load type: "), F.coalesce(F.col("loadtype"), F.lit("NULL"))))
        .when((F.col("load_kind") == F.lit(INCREMENTAL)) & F.col("watermark").isNull(), F.lit("incremental load without watermark column"))
        .otherwise(F.lit(None).cast(StringType()))
    )
    return checked.withColumn("reason", reason)


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Per manifest row: active flag, load kind, whether it is accepted, and why not.

    The load type is compared lower-cased but untrimmed, so ' Incremental ' is
    unknown.
    """
    accepted = F.col("reason").isNull().alias("accepted")
    return _checked(manifest).select("tablename", "active", "load_kind", accepted, "reason")


def accepted_loads(manifest: DataFrame) -> DataFrame:
    """One row per table to load: load kind, lower-cased load type and watermark column.

    A table that several accepted rows name is loaded once: in full if one of
    them says so, else by the first watermark column in alphabetical order.
    """
    load = F.struct("load_kind", F.lower("loadtype").alias("load_type"), "watermark")
    rows = _checked(manifest).where("reason is null and tablename is not null")
    return rows.groupBy("tablename").agg(F.min(load).alias("load")).select("tablename", "load.*")
