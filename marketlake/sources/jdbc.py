"""Extracting operational tables over JDBC, in parallel, with pushed filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def read_source(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    split: Mapping[str, object] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, every row and column.

    ``options`` carries the connection (url, user, password, driver). With
    ``split`` = {column, lower, upper, partitions} the read is divided into
    range partitions over a numeric or date column, one query per partition,
    instead of one single-threaded query.
    """
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table).option("fetchsize", fetchsize)
    if split:
        reader = (
            reader.option("partitionColumn", split["column"])
            .option("lowerBound", str(split["lower"]))
            .option("upperBound", str(split["upper"]))
            .option("numPartitions", str(split["partitions"]))
        )
    return reader.load()


def newer_than(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows whose watermark column is strictly greater than ``watermark``.

    Rows with a NULL stamp never qualify. Over a JDBC source the comparison is
    pushed into the database query.
    """
    return df.where(F.col(column) > F.lit(watermark).cast(TimestampType()))
