"""History tables that keep loading while the source gains, loses and retypes columns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from marketlake import specs
from marketlake.plans.standing import merge_silver, read_silver
from marketlake.sources.audit import EVENT_SCHEMA, EVENT_TIME_FORMAT, append_events, read_events
from marketlake.sources.buckets import stored_folders

SILVER_COLUMNS = {"is_valid", "start_date", "end_date", "is_active"}


def stored_columns(spark: SparkSession, root: str) -> dict[str, DataType]:
    """Source columns that any bucket of a stored table has, with their types."""
    folders = stored_folders(spark, root)
    if not folders:
        return {}
    merged = spark.read.option("mergeSchema", True).parquet(*folders.values())
    return {f.name: f.dataType for f in merged.schema if f.name not in SILVER_COLUMNS}


def converted(column: str, kind: DataType) -> Column:
    """A retyped column in its old type; a value that cannot be converted fails the merge."""
    value = F.col(column).try_cast(kind)
    bad = F.concat(F.lit(f"{column} cannot be read as {kind.simpleString()}: "), F.col(column).cast("string"))
    return F.when(value.isNull() & F.col(column).isNotNull(), F.raise_error(bad).cast(kind)).otherwise(value)


def merge_own_columns(spark: SparkSession, root: str, spec: specs.TableSpec, landed: DataFrame, events: str) -> None:
    """Merge batches into a history table with whatever columns they have.

    ``landed`` holds one or more batches of the same columns. A column that the
    table lacks is added, null in all versions so far. One that the batches lack
    keeps, for each key, the value of its active version, so it neither opens a
    version nor is lost. One that changed its type is stored in the old type.
    Each of these is logged as an event once. If a value cannot be converted, or
    a key repeats within a batch, the merge fails and the table stays as it was.
    """
    stored = stored_columns(spark, root)
    kinds = {f.name: f.dataType for f in landed.schema if f.name != "landed_at"}
    names = [c for c in spec.columns if c in stored or c in kinds]
    whole = replace(spec, schema=StructType([f for f in spec.schema if f.name in names]), tracked=tuple(c for c in spec.tracked if c in names))
    lost = [c for c in names if c not in kinds]
    batches = landed.withColumns({c: converted(c, stored[c]) for c in kinds if c in stored and kinds[c] != stored[c]})
    if lost:
        (key,) = spec.keys
        active = read_silver(spark, root, whole).where(F.col("is_active") & F.col(key).isNotNull())
        batches = batches.join(active.select(key, *lost), key, "left")
    merge_silver(spark, root, whole, batches.select(*names, "landed_at"))

    changes = [(f"gained column {c}", stored and c not in stored) for c in kinds]
    changes += [(f"lost column {c}", True) for c in lost]
    changes += [(f"column {c} changed from {stored[c].simpleString()} to {kinds[c].simpleString()}", True) for c in kinds if c in stored and kinds[c] != stored[c]]
    messages = [text for text, happened in changes if happened]
    if messages:
        at = landed.agg(F.date_format(F.min("landed_at"), EVENT_TIME_FORMAT)).first()[0]
        rows = spark.createDataFrame([(at, "SCHEMA", text, spec.source) for text in messages], EVENT_SCHEMA)
        try:
            rows = rows.join(read_events(spark, events).select("message", "table"), ["message", "table"], "left_anti")
            rows = spark.createDataFrame(rows.select(*EVENT_SCHEMA.fieldNames()).collect(), EVENT_SCHEMA)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        append_events(rows, events)
