"""Whole runs: the daily refresh is idempotent and the silver stage keeps a failed table."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans import pipeline
from marketlake.plans.catalog import Warehouse
from tests.test_merge import rows

RUN_AT = datetime(2025, 1, 2, 5, 0, tzinfo=timezone.utc)


def test_refresh_rerun_changes_nothing(spark, tiny_dir):
    lake = tempfile.mkdtemp(prefix="marketlake-lake-")
    first = pipeline.medallion_refresh(spark, tiny_dir, lake, RUN_AT)
    snapshot = {name: rows(df, df.columns) for name, df in first.items()}
    second = pipeline.medallion_refresh(spark, tiny_dir, lake, RUN_AT)
    assert set(second) == set(first)
    for name, df in second.items():
        assert rows(df, df.columns) == snapshot[name], name
    audit = spark.read.parquet(f"{lake}/audit")
    per_batch = audit.where(F.col("load_type") == "incremental").groupBy("tablename", "load_timestamp").count()
    assert per_batch.where(F.col("count") > 1).count() == 0


def test_failed_silver_table_keeps_previous_version(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="marketlake-out-")
    wh = Warehouse(spark, tiny_dir, out=out)
    written, errors = pipeline.silver_stage(wh)
    assert errors == {}
    before = rows(written["silver_orders"], written["silver_orders"].columns)

    class Broken(Warehouse):
        def landed(self, name):
            df = super().landed(name)
            if name == "orders":
                # Made-up failure for the test: a batch with a repeated key.
                return df.unionByName(df.where(F.col("order_id").isNotNull()).limit(1))
            return df

    again = Broken(spark, tiny_dir, out=out)
    written2, errors2 = pipeline.silver_stage(again)
    assert set(errors2) == {"silver_orders"} and len(written2) == 9
    kept = again.read("silver_orders", specs.ORDERS.silver_schema())
    assert rows(kept, kept.columns) == before
