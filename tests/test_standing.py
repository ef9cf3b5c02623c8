"""Jobs that change a standing warehouse: bucketed merges, the sales board, deletions, erasure and rollback."""

import glob
import gzip
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions.quality import to_money
from marketlake.plans.ingest import landing_path
from marketlake.plans.repair import compare, unmatched
from marketlake.plans.silver import build_silver
from marketlake.sources.landing import land
from marketlake.sources.warehouse import read_landed
from marketlake.streaming import board
from tests.test_merge import rows

UTC = timezone.utc
NOW = datetime(2025, 1, 2, 5, tzinfo=UTC)


@pytest.fixture
def lake():
    return tempfile.mkdtemp(prefix="marketlake-standing-")


def board_rows(spark, lake):
    return {(r.day, r.order_status): (r.order_count, r.item_count, r.total_sales) for r in board.read_board(spark, lake).collect()}


def landed_shop(spark, root):
    return {s.source: read_landed(spark, root, s) for s in board.TABLES}


@pytest.mark.parametrize("lines_first", [True, False])
def test_the_board_does_not_depend_on_what_lands_first(spark, tiny_dir, lake, lines_first):
    landed = landed_shop(spark, tiny_dir)
    landings = {source: landing_path(lake, source) for source in landed}
    middle = datetime(2024, 1, 1, tzinfo=UTC)
    for part in (F.col("landed_at") < F.lit(middle), F.col("landed_at") >= F.lit(middle)):
        for source in sorted(landed, reverse=lines_first):
            land(landed[source].where(part), landings[source])
            if lines_first:
                board.keep_board(spark, lake, landings, f"{lake}/progress").awaitTermination()
        board.keep_board(spark, lake, landings, f"{lake}/progress").awaitTermination()
    whole = board.order_totals(*[build_silver(s, landed[s.source]) for s in board.TABLES])
    assert board_rows(spark, lake) == {(r.day, r.order_status): (r.order_count, r.item_count, r.total_sales) for r in whole.collect()}


def test_a_key_repeated_in_a_landed_batch_stops_the_board(spark, lake):
    order = ("o1", "c1", "approved", NOW, None, None, None, None, NOW)
    land(spark.createDataFrame([order, order], specs.ORDERS.schema), landing_path(lake, "orders"), landed_at=NOW)
    land(spark.createDataFrame([], specs.ORDER_ITEMS.schema), landing_path(lake, "lines"), landed_at=NOW)
    landings = {specs.ORDERS.source: landing_path(lake, "orders"), specs.ORDER_ITEMS.source: landing_path(lake, "lines")}
    with pytest.raises(Exception, match="merge key repeats"):
        board.keep_board(spark, lake, landings, f"{lake}/progress").awaitTermination()


def test_source_and_silver_are_compared_by_digests_before_whole_rows(spark):
    spec = specs.PAYMENTS
    given = [("a", 1, "card", None, 2.5, None), ("b", 1, None, 3, float("nan"), None), ("c", 1, "card", 1, 1.0, None), (None, 1, "card", 1, 1.0, None)]
    source = spark.createDataFrame(given, spec.schema)
    stored = to_money(source, spec.money)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        same = unmatched(spec, stored, source)
        assert same.isEmpty()
        plan = same._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(digest_1" in plan and "hashpartitioning(order_id" not in plan
    # A NULL that changes places with a value is a difference too.
    swapped = F.when(F.col("order_id") == "a", 1).otherwise(F.col("payment_installments")).cast("long")
    changed = stored.where("order_id != 'c'").withColumns({"payment_installments": swapped, "payment_type": F.when(F.col("order_id") != "a", F.col("payment_type"))})
    found = {r["order_id"]: (r["difference"], r["changed_columns"]) for r in compare(spec, changed, source).collect()}
    assert found == {"a": ("changed", "payment_type,payment_installments"), "c": ("missing", None)}
