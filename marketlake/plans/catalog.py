"""Naming and building the warehouse's tables from one folder of landed data.

``Warehouse`` gives every job the same view of a run: the landed source
tables of a folder, the silver tables rebuilt from all their batches, and the
marts built on those. Everything it returns is a lazy DataFrame, so a mart's
plan reaches down to the Parquet scans and Catalyst prunes columns and pushes
filters through the silver logic. ``materialize`` writes a table as a new
committed version below an output folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import specs
from marketlake.plans import marts
from marketlake.plans.silver import build_silver
from marketlake.session import configure, scratch_dir
from marketlake.sources.tables import publish, read_version
from marketlake.sources.warehouse import read_table

SILVER_NAMES = tuple(s.silver_name for s in specs.ALL_SPECS)
MART_NAMES = (
    "category_ranking",
    "seller_ranking",
    "order_revenue",
    "review_satisfaction",
    "delivery_by_state",
    "payment_cancellation",
    "monthly_performance",
)


class Warehouse:
    """Landed, silver and gold tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, out: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self._out = out
        self._silver: dict[str, DataFrame] = {}

    @property
    def out(self) -> str:
        """Folder receiving written tables (a fresh shared scratch folder by default)."""
        if self._out is None:
            self._out = scratch_dir(self.spark, "warehouse")
        return self._out

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def landed(self, name: str) -> DataFrame:
        """Landed rows of a source table by silver name (``orders`` -> ``src_orders``)."""
        return self.table(f"src_{name}")

    def silver(self, name: str) -> DataFrame:
        """A silver table, rebuilt from every landed batch of its source."""
        name = name.removeprefix("silver_")
        if name not in self._silver:
            spec = specs.BY_NAME[name]
            self._silver[name] = build_silver(spec, self.landed(name))
        return self._silver[name]

    def use_silver(self, name: str, df: DataFrame) -> None:
        """Let later marts read ``df`` (for example a written table) as this silver table."""
        self._silver[name.removeprefix("silver_")] = df

    def materialize(self, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and read it back."""
        return publish(df, f"{self.out}/{name}", partition_by)

    def read(self, name: str, schema=None) -> DataFrame | None:
        return read_version(self.spark, f"{self.out}/{name}", schema)

    # Marts over the silver tables -------------------------------------------------

    def mart(self, name: str, **options) -> DataFrame:
        s = self.silver
        if name == "category_ranking":
            return marts.category_ranking(s("order_items"), s("products"), s("orders"))
        if name == "seller_ranking":
            return marts.seller_ranking(
                s("order_items"), s("products"), s("orders"), s("sellers"), **options
            )
        if name == "order_revenue":
            return marts.order_revenue(s("order_items"), s("orders"))
        if name == "review_satisfaction":
            return marts.review_satisfaction(s("reviews"), s("orders"))
        if name == "delivery_by_state":
            revenue = options.pop("revenue", None)
            if revenue is None:
                revenue = self.mart("order_revenue")
            return marts.delivery_by_state(s("orders"), s("customers"), revenue, **options)
        if name == "payment_cancellation":
            return marts.payment_cancellation(s("payments"), s("orders"))
        if name == "monthly_performance":
            return marts.monthly_performance(s("order_items"), s("orders"), **options)
        raise KeyError(name)
