"""Sales reports whose rules need more than their reference SQL: laws, month closings and single values."""

from datetime import datetime, timezone
from math import asin, cos, radians, sin, sqrt

import pytest
from marketlake.operators.history import as_known
from marketlake.plans.catalog import Warehouse

UTC = timezone.utc


@pytest.fixture(scope="module")
def wh(spark, tiny_dir):
    return Warehouse(spark, tiny_dir)


def test_the_version_known_at_a_time_is_the_latest_or_the_first(spark):
    day = {d: datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 21)}.get
    history = spark.createDataFrame([("a", day(5), "one"), ("a", day(9), "two"), (None, day(1), "none")], "k string, start_date timestamp, v string")
    facts = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(8)), ("a", day(20)), ("b", day(5)), (None, day(5))], "k string, at timestamp")
    found = as_known(facts, history, "k", "at", ["v"]).collect()
    assert sorted((r.k or "", r.at.day, r.v or "") for r in found) == [
        ("", 5, ""), ("a", 1, "one"), ("a", 5, "one"), ("a", 8, "one"), ("a", 20, "two"), ("b", 5, ""),
    ]


def test_versions_are_looked_up_in_one_join(spark):
    history = spark.createDataFrame([("a", datetime(2024, 1, 5, tzinfo=UTC), "one")], "k string, start_date timestamp, v string")
    facts = spark.createDataFrame([(7, "a", datetime(2024, 1, 8, tzinfo=UTC))] * 2, "n long, k string, at timestamp")
    found = as_known(facts, history, "k", "at", ["v"])
    assert found.columns == ["k", "at", "n", "v"] and [r.v for r in found.collect()] == ["one", "one"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def largest_row_count(plan):
    """The most rows that any step of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
    found = plan.metrics().get("numOutputRows")
    children = [getattr(plan, inner)()] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    return max([found.get().value() if found.isDefined() else 0, *map(largest_row_count, children)])
