"""Reading the raw source tables as landed, from a folder of Parquet files.

A warehouse folder holds one Parquet dataset per table, named after it
(``src_orders.parquet``, ``load_audit.parquet``, ...). Incremental tables
carry ``landed_at``, the start of the extract run that landed each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.specs import TableSpec


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the warehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """A source table's landed rows (bronze columns plus ``landed_at``)."""
    return read_table(spark, root, f"src_{spec.name}")


def read_source(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """A source table as the operational database holds it (no batch stamp)."""
    return read_landed(spark, root, spec).select(*spec.columns)
