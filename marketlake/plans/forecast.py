"""Monthly sales forecast: linear trend times a seasonal index per calendar month.

The monthly history is the calendar version of the monthly performance mart
(one row per month present). The trend is an ordinary least-squares line
over the month index (``regr_slope`` / ``regr_intercept``); the seasonal index
of a calendar month is the mean ratio of actual to trend in that month, used
once the history covers at least one full year (1.0 otherwise). All of it
runs over one row per month, so its size is the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from marketlake.plans import marts
from marketlake.plans.catalog import Warehouse

HORIZON_MONTHS = 6


def forecast_monthly(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Fitted values for the history and forecasts for ``horizon`` months after it.

    ``monthly`` has ``sales_year``, ``sales_month`` and ``total_sales``.
    """
    everything = Window.partitionBy()
    m = monthly.where(F.col("sales_year").isNotNull()).select(
        (F.col("sales_year") * 12 + F.col("sales_month") - 1).cast("long").alias("idx"),
        F.col("total_sales").cast(DoubleType()).alias("actual"),
    )
    fitted = m.select(
        "idx",
        "actual",
        F.regr_slope("actual", "idx").over(everything).alias("slope"),
        F.regr_intercept("actual", "idx").over(everything).alias("intercept"),
        F.max("idx").over(everything).alias("last_idx"),
        F.min("idx").over(everything).alias("first_idx"),
    ).withColumn("trend", F.col("intercept") + F.col("slope") * F.col("idx"))
    full_year = (F.col("last_idx") - F.col("first_idx")) >= 11
    seasons = (
        fitted.where(full_year & (F.col("trend") != 0))
        .groupBy((F.col("idx") % 12).alias("moy"))
        .agg(F.avg(F.col("actual") / F.col("trend")).alias("season"))
    )
    future = fitted.where(F.col("idx") == F.col("last_idx")).select(
        F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + horizon)).alias("idx"),
        "slope",
        "intercept",
    ).withColumn("trend", F.col("intercept") + F.col("slope") * F.col("idx"))
    rows = fitted.select("idx", "actual", "trend").unionByName(
        future.select("idx", F.lit(None).cast(DoubleType()).alias("actual"), "trend")
    )
    with_season = rows.join(seasons, rows["idx"] % 12 == seasons["moy"], "left")
    month = F.make_date((F.col("idx") / 12).cast("int"), (F.col("idx") % 12 + 1).cast("int"), F.lit(1))
    return with_season.select(
        month.cast(DateType()).alias("month"),
        F.col("actual").alias("actual_sales"),
        (F.col("trend") * F.coalesce(F.col("season"), F.lit(1.0))).alias("forecast_sales"),
        F.col("actual").isNull().alias("is_forecast"),
    )


def monthly_sales_forecast(wh: Warehouse, horizon: int = HORIZON_MONTHS) -> DataFrame:
    monthly = marts.monthly_performance(wh.silver("order_items"), wh.silver("orders"), calendar=True)
    return forecast_monthly(monthly, horizon)
