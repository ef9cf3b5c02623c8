"""Plan checks: filters reach the Parquet scan, scans read only needed columns,
and no job runs Python per row or pairs every row with every other."""

import pytest

from marketlake import jobs
from marketlake.plans import analytics, marts
from marketlake.plans.catalog import MART_NAMES, Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MART_NAMES)
def test_marts_stay_in_the_jvm_without_cartesian_products(spark, tiny_dir, name):
    text = plan_text(Warehouse(spark, tiny_dir).mart(name))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize(
    "build",
    [
        analytics.order_delivery_distance,
        analytics.state_to_state_flows,
        analytics.cohort_retention,
        analytics.daily_sales_trend,
        analytics.seller_concentration,
    ],
)
def test_analyses_have_no_python_or_cartesian_steps(spark, tiny_dir, build):
    text = plan_text(build(Warehouse(spark, tiny_dir)))
    assert not [f for f in FORBIDDEN if f in text]


def test_incremental_extract_filter_is_pushed_to_the_scan(spark, tiny_dir):
    text = plan_text(jobs.extract_incremental(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in text


def test_watermark_scan_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(jobs.latest_watermark(spark, tiny_dir))
    assert "record_count" not in text
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,success)" in text


def test_hot_seller_is_aggregated_before_joins(spark, tiny_dir):
    wh = Warehouse(spark, tiny_dir)
    df = marts.seller_sales(wh.silver("order_items"), wh.silver("products"), wh.silver("orders"), wh.silver("sellers"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # Lines are summed per (product, seller) below the join with product versions.
    join_at = text.index("Join Inner, (product_id")
    assert text.index("Aggregate [product_id", join_at) > join_at


@pytest.mark.parametrize("name,key", [("orders", "order_id"), ("sellers", "seller_id"), ("products", "product_id")])
def test_silver_build_shuffles_keyed_rows_once(spark, tiny_dir, name, key):
    text = plan_text(Warehouse(spark, tiny_dir).silver(name))
    keyed = [line for line in text.splitlines() if "Exchange hashpartitioning(" + key in line]
    # One exchange by the merge key serves repeat removal, the change window and the version window.
    assert len(keyed) == 1, keyed
