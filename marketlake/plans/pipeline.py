"""Whole runs: the silver stage, the gold stage, and the daily refresh end to end.

The daily refresh takes landed batches through landing, bronze, silver and
gold in data order. A table's batches are recorded in the load audit only
after its silver table has been written, and batches already recorded are
skipped, so rerunning a refresh over the same input leaves every table as it
was, and a refresh that failed half-way is completed by the next one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from marketlake import specs
from marketlake.plans import standing
from marketlake.plans.catalog import MART_NAMES, Warehouse
from marketlake.plans.ingest import ingest, landing_path
from marketlake.plans.silver import refresh_silver
from marketlake.sources import audit as audit_io
from marketlake.sources.landing import land, read_bronze
from marketlake.sources.manifest import accepted_loads
from marketlake.sources.tables import read_version, write_version

log = logging.getLogger(__name__)
# Tables of one stage do not depend on each other; so many are built at the same time.
PARALLEL_TABLES = 4


def _partitioning(spec: specs.TableSpec) -> tuple[str, ...]:
    return ("is_active",) if spec.strategy == specs.SCD2 else ()


def write_silver(wh: Warehouse, spec: specs.TableSpec, df: DataFrame) -> DataFrame:
    """Commit a new version of a silver table and make later stages read it."""
    written = wh.materialize(spec.silver_name, df, _partitioning(spec)).select(*df.columns)
    wh.use_silver(spec.name, written)
    return written


def keep_silver(wh: Warehouse, spec: specs.TableSpec) -> DataFrame:
    """Make later stages read a silver table's last committed version (an empty table if there is none)."""
    current = wh.read(spec.silver_name, spec.silver_schema())
    if current is None:
        current = wh.spark.createDataFrame([], spec.silver_schema())
    wh.use_silver(spec.name, current)
    return current


def silver_stage(wh: Warehouse) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Rebuild all nine silver tables from every landed batch and write them.

    Returns the nine tables as they are afterwards, and the errors by table
    name: a table whose build fails keeps its previous committed version.
    """
    errors: dict[str, str] = {}

    def build(spec: specs.TableSpec) -> DataFrame:
        try:
            return write_silver(wh, spec, wh.silver(spec.name))
        except Exception as err:
            log.error("%s keeps its previous content: %s", spec.silver_name, err)
            errors[spec.silver_name] = f"{type(err).__name__}: {err}"
            return keep_silver(wh, spec)

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        tables = dict(zip((s.silver_name for s in specs.ALL_SPECS), pool.map(build, specs.ALL_SPECS)))
    return tables, errors


def silver_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, valid rows and active rows (history tables only) per silver table."""
    frames = []
    for name, df in tables.items():
        active = (
            F.count_if(F.col("is_active")).cast(LongType())
            if "is_active" in df.columns
            else F.lit(None).cast(LongType())
        )
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast(LongType()).alias("row_count"),
                F.count_if(F.col("is_valid")).cast(LongType()).alias("valid_count"),
                active.alias("active_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gold_stage(wh: Warehouse) -> dict[str, DataFrame]:
    """Rebuild and publish the seven marts; order revenue is published before the
    delivery summary that reads it."""
    revenue = wh.materialize("order_revenue", wh.mart("order_revenue"))

    def build(name: str) -> DataFrame:
        if name == "order_revenue":
            return revenue
        return wh.materialize(name, wh.mart(name, **({"revenue": revenue} if name == "delivery_by_state" else {})))

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        return dict(zip(MART_NAMES, pool.map(build, MART_NAMES)))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, computed in one job."""
    frames = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast(LongType()).alias("row_count"))
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# The daily refresh ----------------------------------------------------------------


def _applied_batches(spark: SparkSession, lake: str, source: str) -> DataFrame:
    audit = audit_io.read_audit(spark, f"{lake}/audit")
    return (
        audit.where((F.col("tablename") == F.lit(source)) & (F.col("status") == F.lit(audit_io.SUCCESS)))
        .select(F.col("load_timestamp").alias("landed_at"))
        .distinct()
    )


def _refresh_incremental(wh: Warehouse, lake: str, spec: specs.TableSpec) -> DataFrame:
    spark = wh.spark
    applied = _applied_batches(spark, lake, spec.source)
    # Batch stamps are one per extract run, so the applied list stays small
    # (bounded by the run schedule, not by the data) and is broadcast.
    new = wh.landed(spec.name).join(F.broadcast(applied), "landed_at", "left_anti")
    landing = f"{lake}/landing/{spec.source}"
    land(new, landing, None)
    bronze_schema = StructType(list(spec.schema.fields) + [StructField("landed_at", TimestampType(), True)])
    bronze = read_bronze(spark, landing, bronze_schema)
    current = wh.read(spec.silver_name, spec.silver_schema())
    merged = refresh_silver(spec, current, bronze)
    written = write_silver(wh, spec, merged)
    audit_io.append_audit(audit_io.batch_audit(bronze, spec.source, "incremental"), f"{lake}/audit")
    return written


def _refresh_snapshot(wh: Warehouse, lake: str, spec: specs.TableSpec, now: datetime) -> DataFrame:
    spark = wh.spark
    landing = f"{lake}/landing/{spec.source}"
    extract = wh.table(f"src_{spec.name}").select(*spec.columns)
    landed = land(extract, landing, None)
    bronze = read_bronze(spark, landing, spec.schema)
    written = write_silver(wh, spec, refresh_silver(spec, None, bronze))
    row = spark.createDataFrame(
        [(spec.source, "full load", landed["record_count"], now, audit_io.SUCCESS, None)],
        audit_io.AUDIT_SCHEMA,
    )
    audit_io.append_audit(row, f"{lake}/audit")
    return written


def medallion_refresh(spark: SparkSession, root: str, lake: str, now: datetime) -> dict[str, DataFrame]:
    """One refresh from landed data to published marts, in data order.

    Every not yet applied batch of the seven incremental tables is landed
    (JSON lines carrying the batch stamp), read back as typed bronze, merged
    into its silver table in batch order and then recorded in the audit; the
    two snapshot tables are reloaded from their latest extract; finally all
    marts are rebuilt and published. Only tables that the manifest accepts are
    refreshed. A table that fails is audited as failed and, like one that is
    not accepted, keeps its previous version. Returns all tables by name.
    """
    wh = Warehouse(spark, root, out=f"{lake}/tables")
    accepted = {r.tablename for r in accepted_loads(wh.table("load_manifest")).collect()}

    def refresh(spec: specs.TableSpec) -> DataFrame:
        if spec.source not in accepted:
            return keep_silver(wh, spec)
        try:
            return _refresh_incremental(wh, lake, spec) if spec.incremental else _refresh_snapshot(wh, lake, spec, now)
        except Exception as err:
            log.error("%s keeps its previous content: %s", spec.silver_name, err)
            load_type = "incremental" if spec.incremental else "full load"
            failed = spark.createDataFrame([(spec.source, load_type, None, now, audit_io.FAILED, None)], audit_io.AUDIT_SCHEMA)
            audit_io.append_audit(failed, f"{lake}/audit")
            return keep_silver(wh, spec)

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        tables = dict(zip((s.silver_name for s in specs.ALL_SPECS), pool.map(refresh, specs.ALL_SPECS)))
    return tables | gold_stage(wh)


def replay_history(spark: SparkSession, spec: specs.TableSpec, landed: DataFrame, times: int = 2) -> DataFrame:
    """Apply every batch of a history table ``times`` times over, from empty.

    Already applied batches change nothing on a replay (a NULL key opens a
    version again, since it never matches). Between passes the history is
    written to the shared checkpoint folder, which cuts the plan's lineage.
    """
    from marketlake.session import scratch_dir

    work = scratch_dir(spark, f"replay-{spec.name}")
    history = None
    for _ in range(times):
        merged = refresh_silver(spec, history, landed)
        write_version(merged, work, _partitioning(spec))
        history = read_version(spark, work, spec.silver_schema())
    return history


def daily_refresh(
    spark: SparkSession,
    manifest: DataFrame,
    source,
    lake: str,
    now: datetime,
    prior_audit: DataFrame | None = None,
) -> dict:
    """The scheduled daily run on a standing warehouse: extract, land, merge, audit, publish.

    ``source(tablename)`` returns a source table (a JDBC read in production).
    The extract run lands each accepted table without auditing it; each
    table that loaded is then read back as typed bronze and merged, as one batch
    at the run time, into the key buckets that it touches. Its audit row follows
    as soon as that write ends. A table whose extract or merge failed is audited
    as failed and keeps its silver content, and the marts are rebuilt from
    whatever silver holds. A run repeated at the same time skips tables that it
    has loaded; if none is left, the marts stay as they are. Returns all tables
    by name plus ``failed`` (source table names) and ``errors``.
    """
    result = ingest(spark, manifest, source, lake, now, prior_audit=prior_audit, write_audit=False)
    landed = result.audit.collect()
    errors = dict(result.errors)

    def merge(row) -> None:
        name = row["tablename"]
        if row["status"] == audit_io.SUCCESS:
            try:
                spec = specs.BY_SOURCE[name]
                bronze = read_bronze(spark, landing_path(lake, name), spec.schema)
                if spec.strategy == specs.SNAPSHOT:
                    write_version(refresh_silver(spec, None, bronze), standing.silver_root(lake, spec))
                else:
                    stamped = bronze.withColumn("landed_at", F.lit(now).cast(TimestampType()))
                    standing.merge_silver(spark, standing.silver_root(lake, spec), spec, stamped)
            except Exception as err:
                log.error("%s keeps its silver content: %s", name, err)
                errors[name] = f"{type(err).__name__}: {err}"
                row = (name, row["load_type"], None, now, audit_io.FAILED, None)
                audit_io.append_events(audit_io.audit_events(spark.createDataFrame([row], audit_io.AUDIT_SCHEMA)), f"{lake}/events")
        audit_io.append_audit(spark.createDataFrame([tuple(row)], audit_io.AUDIT_SCHEMA), f"{lake}/audit")

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        list(pool.map(merge, landed))
    wh = standing_warehouse(spark, lake)
    marts = {name: wh.read(name) for name in MART_NAMES}
    if landed or None in marts.values():
        marts = gold_stage(wh)
    tables = {spec.silver_name: wh.silver(spec.name) for spec in specs.ALL_SPECS}
    return {"tables": tables | marts, "failed": sorted(errors), "errors": errors}


def standing_warehouse(spark: SparkSession, lake: str) -> Warehouse:
    """The warehouse whose silver tables are those stored below ``lake``."""
    wh = Warehouse(spark, lake, out=f"{lake}/tables")
    for spec in specs.ALL_SPECS:
        wh.use_silver(spec.name, standing.read_silver(spark, standing.silver_root(lake, spec), spec))
    return wh


def run_report(spark: SparkSession, lake: str, now: datetime) -> DataFrame:
    """What the daily run at ``now`` loaded, and what silver tables and marts hold since.

    One row per source table that the run tried to load and per mart:
    ``landed_rows`` (null for marts and failed tables), ``row_count`` (null if
    there is no such silver table) and ``status``.
    """
    wh = standing_warehouse(spark, lake)
    tables = {spec.source: wh.silver(spec.name) for spec in specs.ALL_SPECS} | {name: wh.read(name) for name in MART_NAMES}
    counts = row_counts({name: df for name, df in tables.items() if df is not None})
    loaded = F.max(F.when(F.col("status") == audit_io.SUCCESS, F.struct(F.coalesce("record_count", F.lit(0)).alias("n"))))
    audit = audit_io.read_audit(spark, f"{lake}/audit").where(F.col("load_timestamp") == F.lit(now).cast(TimestampType()))
    tried = audit.groupBy("tablename").agg(loaded.alias("loaded")).select(
        F.col("tablename").alias("table_name"),
        F.col("loaded.n").alias("landed_rows"),
        F.when(F.col("loaded").isNotNull(), audit_io.SUCCESS).otherwise(audit_io.FAILED).alias("status"),
    )
    marts = spark.createDataFrame([(name, None, audit_io.SUCCESS) for name in MART_NAMES], "table_name string, landed_rows long, status string")
    return tried.unionByName(marts).join(counts, "table_name", "left").select("table_name", "landed_rows", "row_count", "status")
