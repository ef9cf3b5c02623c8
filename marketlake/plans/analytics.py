"""Business analyses on the silver tables and marts.

Each function takes a ``Warehouse`` and returns a lazy DataFrame. Joins that
meet a skewed key (a hot seller or product) are preceded by an aggregation
to that key, so the skewed side reaches the join as one row per key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from marketlake.functions.geo import haversine_km, usable_point
from marketlake.operators.ranking import ordered_positions
from marketlake.plans.catalog import Warehouse
from marketlake.plans.marts import TOTAL, is_late, pct
from marketlake.specs import MONEY

REFERENCE_INSTANT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def month_of(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(ts.cast(DateType()), "month")


def _days_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast(DoubleType()) / F.lit(86_400_000_000.0)


def order_status_funnel(wh: Warehouse) -> DataFrame:
    """Orders per purchase month and status (NULL month and status are groups)."""
    orders = wh.silver("orders").where(F.col("order_id").isNotNull())
    return orders.groupBy(
        month_of(F.col("order_purchase_timestamp")).alias("month"), "order_status"
    ).agg(F.count(F.lit(1)).cast(LongType()).alias("order_count"))


def payment_installment_profile(wh: Warehouse) -> DataFrame:
    """Valid payments per type and installments: count, exact total, mean value."""
    pays = wh.silver("payments").where(F.col("is_valid"))
    per = pays.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).cast(LongType()).alias("payment_count"),
        F.sum("payment_value").cast(TOTAL).alias("total_value"),
    )
    return per.withColumn(
        "avg_value", F.col("total_value").cast(DoubleType()) / F.col("payment_count").cast(DoubleType())
    )


def zip_centroids(wh: Warehouse) -> DataFrame:
    """Mean coordinate per zip prefix over its usable, distinct, valid points."""
    geo = wh.silver("geolocation").where(F.col("is_valid")).distinct()
    usable = geo.where(usable_point(F.col("geolocation_lat"), F.col("geolocation_lng")))
    return usable.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def _located(df: DataFrame, id_col: str, zip_col: str, centroids: DataFrame, prefix: str) -> DataFrame:
    """Active versions of a party with their zip centroid (NULL when unknown).

    Centroids are one row per zip prefix, and the set of prefixes is fixed by
    the postal system, not by the business volume, so they are broadcast; the
    skew of parties over prefixes then never reaches a shuffle.
    """
    active = df.where(F.col("is_active")).select(id_col, zip_col)
    return active.join(
        F.broadcast(centroids).select(
            F.col("zip_code_prefix").alias(zip_col),
            F.col("lat").alias(f"{prefix}_lat"),
            F.col("lng").alias(f"{prefix}_lng"),
        ),
        zip_col,
        "left",
    ).select(id_col, f"{prefix}_lat", f"{prefix}_lng")


def order_delivery_distance(wh: Warehouse) -> DataFrame:
    """Seller-to-customer great-circle distance of every valid order line."""
    centroids = zip_centroids(wh)
    customers = _located(wh.silver("customers"), "customer_id", "customer_zip_code_prefix", centroids, "c")
    sellers = _located(wh.silver("sellers"), "seller_id", "seller_zip_code_prefix", centroids, "s")
    orders = wh.silver("orders").select("order_id", "customer_id").join(customers, "customer_id", "left")
    items = (
        wh.silver("order_items")
        .where(F.col("is_valid"))
        .select("order_id", "order_item_id", "seller_id", "freight_value")
        .join(orders.select("order_id", "c_lat", "c_lng"), "order_id")
        .join(sellers, "seller_id", "left")
    )
    return items.select(
        "order_id",
        "order_item_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
        "freight_value",
    )


def category_translation(wh: Warehouse) -> DataFrame:
    """Active products with the English name of their category (smallest if several)."""
    names = (
        wh.silver("categories")
        .where(F.col("is_valid"))
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("category_english"))
    )
    products = wh.silver("products").where(F.col("is_active") & F.col("product_id").isNotNull())
    return products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select("product_id", F.col("product_category_name").alias("category"), "category_english")


def _revenue_with_orders(wh: Warehouse) -> DataFrame:
    revenue = wh.mart("order_revenue")
    orders = wh.silver("orders").select("order_id", "customer_id", "order_purchase_timestamp")
    return revenue.join(orders, "order_id")


def daily_sales_trend(wh: Warehouse) -> DataFrame:
    """Revenue per calendar day over the whole sales span, with a trailing 7-day mean.

    Days come from a generated calendar between the first and last sales day
    (its length is the time span, not the data size), so days without orders
    appear with 0.
    """
    sales = _revenue_with_orders(wh).where(F.col("order_purchase_timestamp").isNotNull())
    per_day = sales.groupBy(F.col("order_purchase_timestamp").cast(DateType()).alias("day")).agg(
        F.sum("order_total").alias("total_sales")
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("total_sales"), F.lit(0)).cast(TOTAL).alias("total_sales")
    )
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg(F.col("total_sales").cast(DoubleType())).over(w))


def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Orders and revenue per number of order lines."""
    return wh.mart("order_revenue").groupBy("item_count").agg(
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        F.sum("order_total").cast(TOTAL).alias("total_sales"),
    )


def review_response_time(wh: Warehouse) -> DataFrame:
    """Per review score: valid reviews, answered ones and mean hours to answer."""
    reviews = wh.silver("reviews").where(F.col("is_valid"))
    answered = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    hours = (
        F.unix_micros("review_answer_timestamp") - F.unix_micros("review_creation_date")
    ).cast(DoubleType()) / F.lit(3_600_000_000.0)
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).cast(LongType()).alias("review_count"),
        F.count_if(answered).cast(LongType()).alias("answered"),
        F.avg(F.when(answered, hours)).alias("avg_hours"),
    )


def _sold(wh: Warehouse) -> DataFrame:
    """Valid lines of orders that are not canceled, with the order's customer."""
    orders = (
        wh.silver("orders")
        .where(F.col("order_status") != F.lit("canceled"))
        .select("order_id", "customer_id")
    )
    return wh.silver("order_items").where(F.col("is_valid")).join(orders, "order_id")


def state_to_state_flows(wh: Warehouse) -> DataFrame:
    """Lines and sales per (seller state, customer state) of active versions.

    Lines are summed per (seller, customer) and then per (seller, customer
    state) before the seller join, so a hot seller meets its state as a few
    rows.
    """
    per_pair = _sold(wh).groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    customers = wh.silver("customers").where(F.col("is_active")).select("customer_id", "customer_state")
    per_state = per_pair.join(customers, "customer_id").groupBy("seller_id", "customer_state").agg(
        F.sum("n").alias("n"), F.sum("p").alias("p"), F.sum("f").alias("f")
    )
    sellers = wh.silver("sellers").where(F.col("is_active")).select("seller_id", "seller_state")
    return per_state.join(sellers, "seller_id").groupBy("seller_state", "customer_state").agg(
        F.sum("n").cast(LongType()).alias("item_count"),
        (F.sum("p").cast(MONEY) + F.sum("f").cast(MONEY)).cast(TOTAL).alias("total_sales"),
    )


def current_categories(wh: Warehouse) -> DataFrame:
    return (
        wh.silver("products")
        .where(F.col("is_valid") & F.col("is_active"))
        .select("product_id", F.col("product_category_name").alias("category"))
    )


def _delivered(wh: Warehouse) -> DataFrame:
    return wh.silver("orders").where(
        F.col("is_valid") & (F.col("order_status") == F.lit("delivered"))
    )


def late_rate_by_category(wh: Warehouse) -> DataFrame:
    """Delivered orders, late ones and late share per product category."""
    pairs = (
        wh.silver("order_items")
        .where(F.col("is_valid"))
        .select("order_id", "product_id")
        .distinct()
        .join(current_categories(wh), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    orders = _delivered(wh).select("order_id", is_late().alias("late"))
    per = pairs.join(orders, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        F.count_if("late").cast(LongType()).alias("late_count"),
    )
    return per.withColumn("late_pct", pct(F.col("late_count"), F.col("order_count")))


def canceled_revenue_by_month(wh: Warehouse) -> DataFrame:
    """Canceled valid orders and their lost sales per purchase month."""
    per_order = wh.silver("order_items").groupBy("order_id").agg(
        (F.sum("price") + F.sum("freight_value")).alias("value")
    )
    canceled = wh.silver("orders").where(
        F.col("is_valid") & (F.col("order_status") == F.lit("canceled"))
    ).select("order_id", "order_purchase_timestamp")
    return canceled.join(per_order, "order_id", "left").groupBy(
        month_of(F.col("order_purchase_timestamp")).alias("month")
    ).agg(
        F.count(F.lit(1)).cast(LongType()).alias("canceled_orders"),
        F.sum("value").cast(TOTAL).alias("lost_sales"),
    )


def customer_state_at_purchase(wh: Warehouse) -> DataFrame:
    """Each valid order with its customer's state as recorded when the order first landed.

    A point-in-time join: the order's first landing stamp is matched to the
    customer version covering it (equi-join on the customer, then the
    version range), so later moves do not rewrite history.
    """
    first = wh.landed("orders").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    orders = wh.silver("orders").where(F.col("is_valid")).select("order_id", "customer_id").join(
        first, "order_id", "left"
    )
    versions = wh.silver("customers").select(
        F.col("customer_id").alias("v_customer_id"), "customer_state", "start_date", "end_date"
    )
    cond = (
        (F.col("customer_id") == F.col("v_customer_id"))
        & (F.col("start_date") <= F.col("first_landed_at"))
        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("first_landed_at")))
    )
    return orders.join(versions, cond, "left").select(
        "order_id", "customer_id", "first_landed_at", "customer_state"
    )


def freight_share_by_category(wh: Warehouse) -> DataFrame:
    """Per category of the current valid product: lines, price, freight, freight share."""
    per_product = wh.silver("order_items").where(F.col("is_valid")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    per = per_product.join(current_categories(wh), "product_id").groupBy("category").agg(
        F.sum("n").cast(LongType()).alias("item_count"),
        F.sum("p").cast(TOTAL).alias("price_total"),
        F.sum("f").cast(TOTAL).alias("freight_total"),
    )
    whole = F.col("price_total") + F.col("freight_total")
    return per.withColumn(
        "freight_share",
        F.when(whole == 0, F.lit(None).cast(DoubleType())).otherwise(
            F.col("freight_total").cast(DoubleType()) / whole.cast(DoubleType())
        ),
    )


def seller_delivery_performance(wh: Warehouse) -> DataFrame:
    """Per seller: delivered orders, late ones, late share, mean days to deliver."""
    links = (
        wh.silver("order_items")
        .where(F.col("is_valid") & F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
    )
    orders = _delivered(wh).select(
        "order_id",
        is_late().alias("late"),
        _days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("days"),
    )
    per = links.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        F.count_if("late").cast(LongType()).alias("late_count"),
        F.avg("days").alias("avg_delivery_days"),
    )
    return per.select(
        "seller_id",
        "order_count",
        "late_count",
        pct(F.col("late_count"), F.col("order_count")).alias("late_pct"),
        "avg_delivery_days",
    )


def seller_concentration(wh: Warehouse) -> DataFrame:
    """Sellers by sales with position and cumulative share of all sales (Pareto curve).

    Positions and running sums are computed per bucket of sales in parallel
    (``operators.ranking``), never in one ordered task.
    """
    per = (
        _sold(wh)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg((F.sum("price") + F.sum("freight_value")).cast(TOTAL).alias("total_sales"))
        .withColumn("__sales", F.col("total_sales").cast(DoubleType()))
    )
    ranked = ordered_positions(per, "total_sales", [F.col("seller_id").asc()], running="__sales")
    return ranked.select(
        "seller_id",
        "total_sales",
        "position",
        (F.col("running_total") / F.col("running_grand_total")).alias("cumulative_share"),
    )


def reviews_with_categories(wh: Warehouse) -> DataFrame:
    """Valid reviews scored 1 to 5, once for each category among the products of their order's valid lines."""
    order_categories = (
        wh.silver("order_items")
        .where(F.col("is_valid"))
        .select("order_id", "product_id")
        .distinct()
        .join(current_categories(wh), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    reviews = (
        wh.silver("reviews")
        .where(F.col("is_valid") & F.col("review_score").between(1, 5))
        .select("review_id", "order_id", "review_score")
    )
    return reviews.join(order_categories, "order_id").dropDuplicates(["review_id", "order_id", "category"])


def category_review_scores(wh: Warehouse) -> DataFrame:
    """Per category: reviews (scores 1 to 5), mean score and share of scores <= 2."""
    return reviews_with_categories(wh).groupBy("category").agg(
        F.count(F.lit(1)).cast(LongType()).alias("review_count"),
        F.avg(F.col("review_score").cast(DoubleType())).alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).cast(DoubleType()).alias("low_share"),
    )


def state_month_sales(wh: Warehouse) -> DataFrame:
    """Orders and sales per current customer state and purchase month."""
    customers = wh.silver("customers").where(F.col("is_active")).select("customer_id", "customer_state")
    rows = _revenue_with_orders(wh).where(F.col("order_purchase_timestamp").isNotNull()).join(
        customers, "customer_id"
    )
    return rows.groupBy("customer_state", month_of(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        F.sum("order_total").cast(TOTAL).alias("total_sales"),
    )


def buyer_orders(wh: Warehouse) -> DataFrame:
    """(person, order, purchase time) of valid, non-canceled orders.

    A person is the non-NULL ``customer_unique_id`` of the active version of
    the order's customer.
    """
    people = (
        wh.silver("customers")
        .where(F.col("is_active") & F.col("customer_unique_id").isNotNull())
        .select("customer_id", "customer_unique_id")
    )
    orders = wh.silver("orders").where(
        F.col("is_valid") & (F.col("order_status") != F.lit("canceled"))
    )
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id")


def customer_repeat_purchase(wh: Warehouse) -> DataFrame:
    """How many persons placed exactly n orders, for each n."""
    per_person = buyer_orders(wh).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").cast(LongType()).alias("orders")
    )
    return per_person.groupBy("orders").agg(F.count(F.lit(1)).cast(LongType()).alias("persons"))


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Of the persons first buying in a month, how many buy again k months later."""
    months = (
        buyer_orders(wh)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", month_of(F.col("order_purchase_timestamp")).alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    offsets = months.join(cohorts, "customer_unique_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast(IntegerType()).alias("month_offset"),
    )
    per = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).cast(LongType()).alias("persons")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("retention", F.col("persons").cast(DoubleType()) / size.cast(DoubleType()))


def rfm_scores(wh: Warehouse, reference=REFERENCE_INSTANT) -> DataFrame:
    """Recency (days before ``reference``), frequency and monetary value per person."""
    orders = buyer_orders(wh).where(F.col("order_purchase_timestamp").isNotNull())
    revenue = wh.mart("order_revenue").select("order_id", "order_total")
    ref = F.lit(reference).cast("timestamp")
    per = orders.join(revenue, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("order_id").cast(LongType()).alias("frequency"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(TOTAL).alias("monetary"),
    )
    return per.select(
        "customer_unique_id",
        F.floor(_days_between(ref, F.col("last_purchase"))).cast(LongType()).alias("recency_days"),
        "frequency",
        "monetary",
    )


# Radius within which two zip centroids are linked into one delivery region.
REGION_LINK_KM = 25.0


def zip_region_components(wh: Warehouse, radius_km: float = REGION_LINK_KM) -> DataFrame:
    """Delivery regions: connected chains of zip centroids closer than ``radius_km``.

    Close pairs come from a grid-cell distance join (never all pairs); regions
    are the connected components, labelled by their smallest zip prefix.
    """
    from marketlake.operators.components import connected_components
    from marketlake.operators.spatial import near_pairs

    centroids = zip_centroids(wh)
    pairs = near_pairs(centroids, "zip_code_prefix", "lat", "lng", radius_km)
    nodes = centroids.select(F.col("zip_code_prefix").alias("id"))
    comps = connected_components(nodes, pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast(LongType()).alias("region_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("zip_code_prefix"), F.col("component").alias("region"), "region_size"
    )


def seller_scorecard(wh: Warehouse) -> DataFrame:
    """One row per active seller: sales, orders, cancellations, lateness, review score.

    A seller is linked to the valid orders of its valid lines. Sales count
    lines of orders not canceled; the canceled share is over linked orders;
    the late share is over linked delivered orders (NULL when none); the mean
    review score is over valid reviews scored 1 to 5 of linked orders. Lines
    are reduced to one row per (seller, order) first, so a hot seller's lines
    are summed before any join.
    """
    per_link = (
        wh.silver("order_items")
        .where(F.col("is_valid") & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    )
    orders = wh.silver("orders").where(F.col("is_valid")).select(
        "order_id",
        F.coalesce(F.col("order_status") != F.lit("canceled"), F.lit(False)).alias("sold"),
        (F.col("order_status") == F.lit("canceled")).alias("canceled"),
        (F.col("order_status") == F.lit("delivered")).alias("delivered"),
        is_late().alias("late"),
    )
    reviews = (
        wh.silver("reviews")
        .where(F.col("is_valid") & F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n"))
    )
    linked = per_link.join(orders, "order_id").join(reviews, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    per_seller = linked.groupBy("seller_id").agg(
        (F.sum(F.when(F.col("sold"), F.col("p"))).cast(MONEY) + F.sum(F.when(F.col("sold"), F.col("f"))).cast(MONEY))
        .cast(TOTAL)
        .alias("total_sales"),
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        F.count_if(F.coalesce(F.col("canceled"), F.lit(False))).cast(LongType()).alias("canceled_count"),
        F.count_if(delivered).cast(LongType()).alias("delivered_count"),
        F.count_if(delivered & F.col("late")).cast(LongType()).alias("late_count"),
        (F.sum("score_sum") / F.sum("score_n")).cast(DoubleType()).alias("avg_review_score"),
    )
    active = wh.silver("sellers").where(F.col("is_active") & F.col("seller_id").isNotNull()).select(
        "seller_id", "seller_state"
    )
    counts = ["order_count", "canceled_count", "delivered_count", "late_count"]
    return active.join(per_seller, "seller_id", "left").fillna(0, counts).select(
        "seller_id",
        "seller_state",
        "total_sales",
        "order_count",
        F.when(F.col("order_count") > 0, pct(F.col("canceled_count"), F.col("order_count"))).alias("canceled_pct"),
        "delivered_count",
        F.when(F.col("delivered_count") > 0, pct(F.col("late_count"), F.col("delivered_count"))).alias("late_pct"),
        "avg_review_score",
    )


# A review message longer than this many characters counts as long.
LONG_MESSAGE_CHARS = 1000


def review_text_profile(wh: Warehouse, long_chars: int = LONG_MESSAGE_CHARS) -> DataFrame:
    """Per review score: how many valid reviews carry a title or a message, how many
    messages are blank (only whitespace) or long, and the mean message length."""
    reviews = wh.silver("reviews").where(F.col("is_valid"))
    msg = F.col("review_comment_message")
    title = F.col("review_comment_title")
    blank_msg = F.regexp_replace(msg, r"\s", "") == F.lit("")
    has_msg = msg.isNotNull() & ~blank_msg
    has_title = title.isNotNull() & ~(F.regexp_replace(title, r"\s", "") == F.lit(""))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).cast(LongType()).alias("review_count"),
        F.count_if(has_title).cast(LongType()).alias("with_title"),
        F.count_if(has_msg).cast(LongType()).alias("with_message"),
        F.count_if(msg.isNotNull() & blank_msg).cast(LongType()).alias("blank_message"),
        F.count_if(has_msg & (F.length(msg) > long_chars)).cast(LongType()).alias("long_message"),
        F.avg(F.when(has_msg, F.length(msg))).alias("avg_message_chars"),
    )
