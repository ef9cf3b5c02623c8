"""The daily run end to end over a source derived from the landed tables."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans.pipeline import daily_refresh, run_report
from marketlake.plans.silver import build_silver
from marketlake.sources.audit import read_audit
from marketlake.sources.manifest import MANIFEST_SCHEMA
from marketlake.sources.tables import latest_commit
from marketlake.sources.warehouse import read_table
from tests.test_merge import rows

T1 = datetime(2025, 1, 2, 5, 0, tzinfo=timezone.utc)
T2 = datetime(2025, 1, 3, 5, 0, tzinfo=timezone.utc)


def latest_rows(spark, root, spec):
    """The operational table as of the last batch: the newest landed row per key."""
    landed = read_table(spark, root, f"src_{spec.name}")
    if not spec.keys:
        return landed.select(*spec.columns)
    keyed = landed.where(F.col(spec.keys[0]).isNotNull())
    w = Window.partitionBy(*spec.keys).orderBy(F.col("landed_at").desc())
    return keyed.withColumn("r", F.row_number().over(w)).where("r = 1").select(*spec.columns)


def test_daily_refresh_twice(spark, tiny_dir):
    tables = {s.source: latest_rows(spark, tiny_dir, s) for s in specs.ALL_SPECS}

    def source(name):
        if name not in tables:
            raise KeyError(name)
        return tables[name]

    manifest = read_table(spark, tiny_dir, "load_manifest")
    lake = tempfile.mkdtemp(prefix="marketlake-daily-")
    first = daily_refresh(spark, manifest, source, lake, T1)
    assert first["failed"] == []
    orders = first["tables"]["silver_orders"]
    # An incremental extract never lands rows without a stamp.
    landed = tables["sales.purchase_order"].where(F.col("updated_at").isNotNull())
    want = build_silver(specs.ORDERS, landed.withColumn("landed_at", F.lit(T1).cast("timestamp")))
    assert rows(orders, orders.columns) == rows(want, orders.columns)
    assert first["tables"]["category_ranking"].count() > 0

    second = daily_refresh(spark, manifest, source, lake, T2)
    assert second["failed"] == []
    again = second["tables"]["silver_orders"]
    assert rows(again, again.columns) == rows(orders, orders.columns)
    audit = read_audit(spark, f"{lake}/audit")
    incremental = audit.where((F.col("load_timestamp") == F.lit(T2).cast("timestamp")) & (F.col("load_type") == "incremental"))
    assert {r.record_count for r in incremental.collect()} == {0}
    assert audit.where(F.col("status") == "failed").count() == 0

    # The same run again finds everything loaded and leaves all tables as they are.
    roots = [f"{lake}/tables/{name}" for name in ("silver_orders", "silver_geolocation", "category_ranking")]
    before = [latest_commit(spark, root) for root in roots]
    assert daily_refresh(spark, manifest, source, lake, T2)["failed"] == []
    assert [latest_commit(spark, root) for root in roots] == before
    report = {r.table_name: r for r in run_report(spark, lake, T2).collect()}
    assert len(report) == 16 and {r.status for r in report.values()} == {"success"}
    assert report["sales.purchase_order"].row_count == orders.count() and report["category_ranking"].landed_rows is None


def test_a_table_that_fails_keeps_its_content_and_the_others_load(spark):
    # Made-up sellers and orders; the orders repeat a key.
    seller = spark.createDataFrame([("s1", 1, "a", "AA", T1)], specs.SELLERS.schema)
    order = spark.createDataFrame([("o1", *[None] * 7, T1)] * 2, specs.ORDERS.schema)
    tables = {specs.SELLERS.source: seller, specs.ORDERS.source: order}
    loads = [("shop", "db", name, "incremental", "updated_at", "1", "x") for name in (*tables, "no.such_table")]
    manifest = spark.createDataFrame(loads, MANIFEST_SCHEMA)
    lake = tempfile.mkdtemp(prefix="marketlake-daily-")
    assert daily_refresh(spark, manifest, tables.__getitem__, lake, T2)["failed"] == ["no.such_table", "sales.purchase_order"]
    report = {r.table_name: (r.landed_rows, r.row_count, r.status) for r in run_report(spark, lake, T2).collect()}
    assert report["crm.seller"] == (1, 1, "success")
    assert report["sales.purchase_order"] == (None, 0, "failed")
    assert report["no.such_table"] == (None, None, "failed")
