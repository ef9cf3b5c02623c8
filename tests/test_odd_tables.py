"""The small copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from marketlake import jobs
from marketlake.plans import reference_sql
from tests.helpers import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    "name",
    [
        "validity_flag",
        "distinct_batch",
        "money_cast",
        "extract_full",
        "extract_incremental",
        "latest_watermark",
        "duplicate_key_check",
        "watermark_gap_report",
        "audit_reconciliation",
        "silver_geolocation",
        "silver_categories",
        "landing_write",
        "load_audit",
        "event_log_append",
    ],
)
def test_row_level_jobs_on_odd_tables(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(got, duckdb_frame(reference_sql(name), odd_dir))


def test_duplicate_keys_are_found_in_every_incremental_table(spark, odd_dir):
    tables = {r.table_name for r in jobs.duplicate_key_check(spark, odd_dir).collect()}
    assert tables == {
        "src_customers", "src_sellers", "src_orders", "src_payments",
        "src_reviews", "src_products", "src_order_items",
    }


@pytest.mark.parametrize("name", ["silver_orders", "silver_customers", "silver_order_items"])
def test_merging_a_batch_with_repeated_keys_raises(spark, odd_dir, name):
    with pytest.raises(Exception, match="merge key repeats"):
        getattr(jobs, name)(spark, odd_dir).collect()


def test_manifest_validation_on_odd_manifest(spark, odd_dir):
    rows = jobs.manifest_validation(spark, odd_dir).collect()
    assert len(rows) == duckdb_frame("SELECT * FROM load_manifest", odd_dir).shape[0]
    for r in rows:
        assert (r.reason is None) == bool(r.accepted)
        if r.accepted:
            assert r.active and r.load_kind in ("incremental", "full")


def test_odd_tables_build_when_repeats_keep_the_newest_row(spark, odd_dir):
    from marketlake import specs
    from marketlake.operators.history import history_violations
    from marketlake.plans.catalog import Warehouse
    from marketlake.plans.silver import build_silver

    wh = Warehouse(spark, odd_dir)
    for spec in (specs.ORDERS, specs.CUSTOMERS, specs.PRODUCTS):
        df = build_silver(spec, wh.landed(spec.name), on_duplicate="latest")
        keyed = df.where(df[spec.keys[0]].isNotNull())
        if spec.strategy == specs.SCD1:
            assert keyed.count() == keyed.select(*spec.keys).distinct().count()
        else:
            assert history_violations(df, spec.keys).count() == 0
