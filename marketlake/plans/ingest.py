"""The extract run: manifest -> watermarks -> per table archive, extract, land, audit.

Layout below the lake folder ``lake``:

    landing/<table>/    the latest extract of each table, JSON lines
    archive/<table>/    every earlier extract, by archive_date and batch_id
    audit/              append-only load audit (also the watermark store)
    events/             append-only run events

The manifest is validated before anything is extracted. Tables are extracted
concurrently (each one its own set of Spark jobs); a table whose extract
fails is audited as failed and reported, and the others still load. A rerun
at the same run time skips tables that already have a successful audit row
for it, so a run that stopped part-way can be restarted without landing any
table twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from marketlake.sources import audit as audit_io
from marketlake.sources.jdbc import newer_than
from marketlake.sources.landing import archive_landing, land
from marketlake.sources.manifest import FULL, INCREMENTAL, accepted_loads

Source = Callable[[str], DataFrame]


@dataclass
class IngestResult:
    audit: DataFrame  # one row per attempted table
    failed: list[str] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)


def landing_path(lake: str, tablename: str) -> str:
    return f"{lake.rstrip('/')}/landing/{tablename}"


def archive_path(lake: str, tablename: str) -> str:
    return f"{lake.rstrip('/')}/archive/{tablename}"


def audit_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/audit"


def events_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/events"


def _plan(manifest: DataFrame, audit: DataFrame) -> list[dict]:
    """Tables to load with their watermarks (a short control list)."""
    loads = accepted_loads(manifest)
    rows = loads.join(audit_io.latest_watermarks(loads, audit), "tablename").orderBy("tablename")
    return [r.asDict() for r in rows.collect()]


def _done_at(audit: DataFrame, now) -> set[str]:
    done = audit.where(
        (F.col("status") == F.lit(audit_io.SUCCESS))
        & (F.col("load_timestamp") == F.lit(now).cast(TimestampType()))
    ).select("tablename").distinct()
    return {r["tablename"] for r in done.collect()}


def _load_one(spark: SparkSession, item: dict, source: Source, lake: str, now, schemas: dict) -> tuple:
    name = item["tablename"]
    load_type = item["load_type"]
    try:
        df = source(name)
        previous = item["high_watermark"]
        if item["load_kind"] == INCREMENTAL:
            df = newer_than(df, item["watermark"], previous)
        schema = schemas.get(name, df.schema)
        archive_landing(spark, landing_path(lake, name), archive_path(lake, name), schema)
        stamp = item["watermark"] if item["load_kind"] == INCREMENTAL else None
        written = land(df, landing_path(lake, name), stamp, now)
        if item["load_kind"] == FULL:
            high = None
        else:
            high = written.get("high_watermark") or previous
        return (name, load_type, written["record_count"], now, audit_io.SUCCESS, high), None
    except Exception as err:
        return (name, load_type, None, now, audit_io.FAILED, None), f"{type(err).__name__}: {err}"


def ingest(
    spark: SparkSession,
    manifest: DataFrame,
    source: Source,
    lake: str,
    now,
    prior_audit: DataFrame | None = None,
    write_audit: bool = True,
    tables: set[str] | None = None,
    schemas: dict | None = None,
    parallelism: int = 4,
) -> IngestResult:
    """Run one extract at run time ``now`` for the accepted manifest tables.

    ``source(tablename)`` returns the source table as a DataFrame (a JDBC read
    in production). Watermarks come from the audit (the lake's own audit plus
    ``prior_audit``). With ``write_audit`` each table is audited as soon as it
    has landed, so a run that is stopped does not load it again; the caller can
    instead append the audit rows itself after a later stage succeeded. ``tables`` restricts the run to some tables.
    """
    known = audit_io.read_audit(spark, audit_path(lake))
    if prior_audit is not None:
        known = known.unionByName(prior_audit.select(*audit_io.AUDIT_SCHEMA.fieldNames()))
    plan = _plan(manifest, known)
    done = _done_at(known, now)
    todo = [p for p in plan if p["tablename"] not in done and (tables is None or p["tablename"] in tables)]

    def load(item: dict) -> tuple:
        row, error = _load_one(spark, item, source, lake, now, schemas or {})
        audited = spark.createDataFrame([row], audit_io.AUDIT_SCHEMA)
        if write_audit:
            audit_io.append_audit(audited, audit_path(lake))
        audit_io.append_events(audit_io.audit_events(audited), events_path(lake))
        return row, error

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(load, todo))
    rows = [row for row, _ in outcomes]
    errors = {row[0]: err for row, err in outcomes if err}
    return IngestResult(spark.createDataFrame(rows, audit_io.AUDIT_SCHEMA), sorted(errors), errors)
