"""Gold marts: business summaries rebuilt from the silver tables on every run.

Each mart is a pure function of silver DataFrames. The filters differ from
mart to mart on purpose and are exactly the ones documented per function.
"Sales" is always ``sum(price) + sum(freight_value)`` in exact decimals, so an
order whose freights are all NULL has NULL sales.

Plans aggregate before they join wherever the sums allow it: order lines are
first summed per product (or per product and seller), so that a hot product
or seller never reaches a join as millions of rows, only as one partial sum.
Rankings run over one row per category or month in one ordered pass; the
seller ranking, whose size grows with the business, is ranked in parallel
buckets (``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from marketlake.operators.ranking import ordered_positions
from marketlake.specs import MONEY

TOTAL = DecimalType(38, 9)

# Satisfaction labels per review score; any other score gets OTHER_LABEL.
REVIEW_LABELS = {1: "horrivel", 2: "ruim", 3: "moderado", 4: "bom"}
OTHER_LABEL = "otimo"


def _not_canceled(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly 'canceled' (a NULL status is dropped too)."""
    return orders.where(F.col("order_status") != F.lit("canceled"))


def _rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """``rank`` by ``value`` descending: 1 + number of rows strictly larger."""
    w = Window.orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w).cast(LongType()))


def _sales(price: str = "price_sum", freight: str = "freight_sum") -> Column:
    return (F.col(price) + F.col(freight)).cast(TOTAL)


def sold_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid order lines of orders that are not canceled (validity of the order unchecked)."""
    kept = _not_canceled(orders).select("order_id")
    return items.where(F.col("is_valid")).join(kept, "order_id")


def category_ranking(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales per product category of the valid, active product version, ranked.

    Items must be valid; orders must not be canceled (order validity is not
    checked); ``sales_rank`` leaves gaps after ties.
    """
    per_product = (
        sold_lines(items, orders)
        .groupBy("product_id")
        .agg(F.sum("price").cast(MONEY).alias("p"), F.sum("freight_value").cast(MONEY).alias("f"))
    )
    current = products.where(F.col("is_valid") & F.col("is_active")).select(
        "product_id", F.col("product_category_name").alias("category")
    )
    per_category = (
        per_product.join(current, "product_id")
        .groupBy("category")
        .agg(_sales_of_sums("p", "f").alias("total_sales"))
    )
    return _rank_desc(per_category, "total_sales", "sales_rank").orderBy(
        F.col("total_sales").desc()
    )


def _sales_of_sums(p: str, f: str) -> Column:
    return (F.sum(p).cast(MONEY) + F.sum(f).cast(MONEY)).cast(TOTAL)


def seller_sales(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Sales per active seller, before ranking (see ``seller_ranking``).

    Lines are first summed per (product, seller); each sum is multiplied by
    the number of matching product versions, then summed per seller, so the
    hot seller meets the product versions and the seller table as a handful
    of partial sums.
    """
    per_pair = (
        sold_lines(items, orders)
        .groupBy("product_id", "seller_id")
        .agg(F.sum("price").cast(MONEY).alias("p"), F.sum("freight_value").cast(MONEY).alias("f"))
    )
    versions = products.where(F.col("is_valid"))
    if current_only:
        versions = versions.where(F.col("is_active"))
    multiplicity = versions.groupBy("product_id").agg(F.count(F.lit(1)).cast(DecimalType(10, 0)).alias("n"))
    per_seller = (
        per_pair.join(multiplicity, "product_id")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("p") * F.col("n")).cast(MONEY).alias("p"),
            F.sum(F.col("f") * F.col("n")).cast(MONEY).alias("f"),
        )
        .select("seller_id", _sales("p", "f").alias("total_sales"))
    )
    active = sellers.where(F.col("is_active")).select("seller_id")
    return per_seller.join(active, "seller_id")


def seller_ranking(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Sales per active seller, ranked highest first with gaps after ties.

    By default an item joins every valid version of its product, active or
    closed, so a sale counts once per valid product version; with
    ``current_only`` it joins only the valid active version and counts once.
    Items must be valid, orders not canceled, and the seller version active
    (seller validity is not checked). Sellers grow with the business, so the
    ranking is computed per bucket of sales in parallel rather than in one
    ordered task.
    """
    per_seller = seller_sales(items, products, orders, sellers, current_only)
    ranked = ordered_positions(per_seller, "total_sales")
    return ranked.select("seller_id", "total_sales", F.col("rank").alias("sales_rank"))


def order_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per valid, non-canceled order: item count, price, freight and order totals.

    Items count whether valid or not; orders without items are absent. Totals
    are sums of the non-NULL values (NULL when all are NULL); ``order_total``
    is NULL when either part is NULL.
    """
    kept = _not_canceled(orders.where(F.col("is_valid"))).select("order_id")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(TOTAL).alias("price_total"),
        F.sum("freight_value").cast(TOTAL).alias("freight_total"),
    )
    # Spark drops decimal places from sums of widest decimals, so each part is narrowed before it is added.
    return per_order.join(kept, "order_id").select(
        "order_id",
        "item_count",
        "price_total",
        "freight_total",
        (F.col("price_total").cast(MONEY) + F.col("freight_total").cast(MONEY)).cast(TOTAL).alias("order_total"),
    )


def review_label(score: Column, labels: dict[int, str] = REVIEW_LABELS, other: str = OTHER_LABEL) -> Column:
    """Satisfaction label of a review score; scores without a label get ``other``."""
    expr = None
    for value, label in labels.items():
        expr = (F.when if expr is None else expr.when)(score == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)


def review_satisfaction(
    reviews: DataFrame,
    orders: DataFrame,
    labels: dict[int, str] = REVIEW_LABELS,
    other: str = OTHER_LABEL,
) -> DataFrame:
    """One row per valid review of a valid order, with its buyer and a label.

    Canceled orders count; a review covering two orders gives two rows; any
    score outside the labelled ones (0, 5, 9, ...) gets the best label.
    """
    valid_orders = orders.where(F.col("is_valid")).select("order_id", "customer_id")
    return (
        reviews.where(F.col("is_valid"))
        .select("order_id", "review_score")
        .join(valid_orders, "order_id")
        .select(
            "order_id",
            "customer_id",
            "review_score",
            review_label(F.col("review_score"), labels, other).alias("review_label"),
        )
    )


def is_late(delivered: str = "order_delivered_customer_date", estimated: str = "order_estimated_delivery_date") -> Column:
    """Delivered after the estimate; a NULL on either side counts as on time."""
    return F.coalesce(F.col(delivered) > F.col(estimated), F.lit(False))


def pct(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)`` in floating point, half away from zero."""
    return F.round(part.cast("double") / whole.cast("double") * F.lit(100.0), 2)


def delivery_by_state(
    orders: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Per customer state: delivered orders, late ones, late share and sales.

    Orders must be valid and exactly 'delivered' and have an ``order_revenue``
    row. By default an order counts under every valid customer version (so a
    customer who moved counts in both states); ``current_only`` keeps only
    the valid active version, so each order counts at most once.
    """
    delivered = (
        orders.where(F.col("is_valid") & (F.col("order_status") == F.lit("delivered")))
        .select("order_id", "customer_id", is_late().alias("late"))
        .join(revenue.select("order_id", "order_total"), "order_id")
    )
    versions = customers.where(F.col("is_valid"))
    if current_only:
        versions = versions.where(F.col("is_active"))
    versions = versions.select("customer_id", "customer_state")
    per_state = (
        delivered.join(versions, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("late")).alias("late_count"),
            F.sum("order_total").cast(TOTAL).alias("total_sales"),
        )
    )
    return per_state.select(
        "customer_state",
        "order_count",
        F.col("late_count").cast(LongType()).alias("late_count"),
        pct(F.col("late_count"), F.col("order_count")).alias("late_pct"),
        "total_sales",
    )


def payment_cancellation(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type: distinct orders paid, distinct canceled orders, rate.

    Only valid payments count, orphans included; an order is canceled when it
    is valid with status exactly 'canceled'. An order paid by two types counts
    under each. Distinct orders are first reduced per (type, order), so no
    payment type is ever gathered into one task.
    """
    canceled = (
        orders.where(F.col("is_valid") & (F.col("order_status") == F.lit("canceled")))
        .select("order_id")
        .distinct()
        .withColumn("canceled", F.lit(True))
    )
    per_order = (
        payments.where(F.col("is_valid"))
        .select("payment_type", "order_id")
        .distinct()
        .join(canceled, "order_id", "left")
    )
    per_type = per_order.groupBy("payment_type").agg(
        F.count("order_id").alias("order_count"),
        F.count_if(F.coalesce(F.col("canceled"), F.lit(False))).cast(LongType()).alias("canceled_count"),
    )
    return per_type.select(
        "payment_type",
        "order_count",
        "canceled_count",
        pct(F.col("canceled_count"), F.col("order_count")).alias("cancel_pct"),
    ).orderBy(F.col("cancel_pct").desc())


def order_sales(items: DataFrame) -> DataFrame:
    """Per order id of the lines: sum(price) + sum(freight_value), NULL if either is NULL."""
    return items.groupBy("order_id").agg(_sales_of_sums("price", "freight_value").alias("sales"))


def monthly_performance(items: DataFrame, orders: DataFrame, calendar: bool = False) -> DataFrame:
    """Sales per purchase year and month beside earlier totals; no filters at all.

    By default ``prev_month_sales`` is the previous *row* in (year, month)
    order and ``prev_year_sales`` the same month in the next smaller year
    present; orders with no purchase time form one group with NULL year and
    month, which sorts first. With ``calendar`` that group is dropped and the
    two columns are the totals of exactly the preceding calendar month and of
    the same month one year earlier, NULL where that month has no sales.
    """
    per_order = order_sales(items).join(
        orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    ts = F.col("order_purchase_timestamp")
    monthly = per_order.groupBy(
        F.year(ts).cast(IntegerType()).alias("sales_year"),
        F.month(ts).cast(IntegerType()).alias("sales_month"),
    ).agg(F.sum("sales").cast(TOTAL).alias("total_sales"))
    if calendar:
        idx = F.col("sales_year") * 12 + F.col("sales_month") - 1
        monthly = monthly.where(F.col("sales_year").isNotNull()).withColumn("__idx", idx.cast(LongType()))
        by_idx = Window.orderBy("__idx")
        prev_month = F.first("total_sales").over(by_idx.rangeBetween(-1, -1))
        prev_year = F.first("total_sales").over(by_idx.rangeBetween(-12, -12))
    else:
        order = Window.orderBy(F.col("sales_year").asc_nulls_first(), F.col("sales_month").asc_nulls_first())
        by_year = Window.partitionBy("sales_month").orderBy(F.col("sales_year").asc_nulls_first())
        prev_month = F.lag("total_sales").over(order)
        prev_year = F.lag("total_sales").over(by_year)
    return monthly.select(
        "total_sales",
        "sales_year",
        "sales_month",
        prev_month.cast(TOTAL).alias("prev_month_sales"),
        prev_year.cast(TOTAL).alias("prev_year_sales"),
    ).orderBy(F.col("sales_year").asc_nulls_first(), F.col("sales_month").asc_nulls_first())
