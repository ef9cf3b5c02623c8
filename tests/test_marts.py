"""A small silver state worked out by hand, and every mart's expected rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.functions.geo import haversine_km
from marketlake.plans import marts

M = DecimalType(27, 9)


def ts(text):
    return datetime.fromisoformat(text) if text else None


def d(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="module")
def silver(spark):
    s = StringType()
    customers = spark.createDataFrame(
        [("c1", "SP", True, False), ("c1", "RJ", True, True), ("c2", "SP", True, True), ("c3", "MG", False, True)],
        StructType([StructField("customer_id", s), StructField("customer_state", s),
                    StructField("is_valid", BooleanType()), StructField("is_active", BooleanType())]),
    )
    sellers = spark.createDataFrame(
        [("s1", True, True), ("s2", True, True)],
        StructType([StructField("seller_id", s), StructField("is_valid", BooleanType()), StructField("is_active", BooleanType())]),
    )
    products = spark.createDataFrame(
        [("p1", "toys", True, False), ("p1", "games", True, True), ("p2", "books", True, True),
         ("p3", None, False, True), ("p4", "music", True, True)],
        StructType([StructField("product_id", s), StructField("product_category_name", s),
                    StructField("is_valid", BooleanType()), StructField("is_active", BooleanType())]),
    )
    t = TimestampType()
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", ts("2023-01-10"), ts("2023-01-20T12:00"), ts("2023-01-20"), True),
            ("o2", "c2", "delivered", ts("2023-01-15"), None, ts("2023-01-25"), True),
            ("o3", "c2", "canceled", ts("2023-03-05"), None, ts("2023-03-15"), True),
            ("o4", "c3", "delivered", ts("2024-01-07"), ts("2024-01-10"), ts("2024-01-17"), True),
            ("o5", "c2", None, ts("2024-03-02"), None, None, True),
            ("o6", "c2", "shipped", None, None, None, False),
        ],
        StructType([StructField("order_id", s), StructField("customer_id", s), StructField("order_status", s),
                    StructField("order_purchase_timestamp", t), StructField("order_delivered_customer_date", t),
                    StructField("order_estimated_delivery_date", t), StructField("is_valid", BooleanType())]),
    )
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", "s1", d(100), d(10), True),
            ("o2", 1, "p2", "s2", d(50), d(5), True),
            ("o2", 2, "p2", "s2", d(20), None, False),
            ("o3", 1, "p2", "s2", d(30), d(3), True),
            ("o4", 1, "p2", "s2", d(50), d(5), True),
            ("o4", 2, "p3", "s1", d(7), d(1), True),
            ("o5", 1, "p2", "s2", d(40), d(4), True),
            ("o6", 1, "p4", "s2", d(9), d(1), True),
        ],
        StructType([StructField("order_id", s), StructField("order_item_id", LongType()), StructField("product_id", s),
                    StructField("seller_id", s), StructField("price", M), StructField("freight_value", M),
                    StructField("is_valid", BooleanType())]),
    )
    payments = spark.createDataFrame(
        [("o1", 1, "card", True), ("o2", 1, "card", True), ("o3", 1, "card", True), ("o3", 2, "voucher", True),
         ("o3", 3, "voucher", True), ("o4", 1, "slip", True), ("o9", 1, "voucher", True)],
        StructType([StructField("order_id", s), StructField("payment_sequential", LongType()),
                    StructField("payment_type", s), StructField("is_valid", BooleanType())]),
    )
    reviews = spark.createDataFrame(
        [("r1", "o1", 1, True), ("r2", "o2", 5, True), ("r2", "o3", 0, True), ("r3", "o4", None, False),
         ("r4", "o6", 4, True), ("r5", "o5", 3, True)],
        StructType([StructField("review_id", s), StructField("order_id", s), StructField("review_score", LongType()),
                    StructField("is_valid", BooleanType())]),
    )
    return dict(customers=customers, sellers=sellers, products=products, orders=orders, items=items,
                payments=payments, reviews=reviews)


def plain(df):
    out = []
    for r in df.collect():
        out.append(tuple(float(v) if isinstance(v, Decimal) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def srt(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_category_ranking(silver):
    got = marts.category_ranking(silver["items"], silver["products"], silver["orders"])
    assert plain(got) == srt([("books", 110.0, 1), ("games", 110.0, 1), ("music", 10.0, 3)])


def test_seller_ranking_counts_every_valid_product_version(silver):
    s = silver
    got = marts.seller_ranking(s["items"], s["products"], s["orders"], s["sellers"])
    assert plain(got) == srt([("s1", 220.0, 1), ("s2", 120.0, 2)])
    current = marts.seller_ranking(s["items"], s["products"], s["orders"], s["sellers"], current_only=True)
    assert plain(current) == srt([("s2", 120.0, 1), ("s1", 110.0, 2)])


def test_order_revenue_counts_invalid_items(silver):
    got = marts.order_revenue(silver["items"], silver["orders"])
    assert plain(got) == srt([("o1", 1, 100.0, 10.0, 110.0), ("o2", 2, 70.0, 5.0, 75.0), ("o4", 2, 57.0, 6.0, 63.0)])


def test_review_satisfaction_labels(silver):
    got = marts.review_satisfaction(silver["reviews"], silver["orders"])
    assert plain(got) == srt(
        [("o1", "c1", 1, "horrivel"), ("o2", "c2", 5, "otimo"), ("o3", "c2", 0, "otimo"), ("o5", "c2", 3, "moderado")]
    )


def test_delivery_by_state(silver):
    s = silver
    revenue = marts.order_revenue(s["items"], s["orders"])
    got = marts.delivery_by_state(s["orders"], s["customers"], revenue)
    assert plain(got) == srt([("RJ", 1, 1, 100.0, 110.0), ("SP", 2, 1, 50.0, 185.0)])
    current = marts.delivery_by_state(s["orders"], s["customers"], revenue, current_only=True)
    assert plain(current) == srt([("RJ", 1, 1, 100.0, 110.0), ("SP", 1, 0, 0.0, 75.0)])


def test_payment_cancellation(silver):
    got = marts.payment_cancellation(silver["payments"], silver["orders"])
    assert plain(got) == srt([("voucher", 2, 1, 50.0), ("card", 3, 1, 33.33), ("slip", 1, 0, 0.0)])


def test_monthly_performance_lags_jump_gaps(silver):
    got = marts.monthly_performance(silver["items"], silver["orders"])
    assert plain(got) == srt(
        [
            (10.0, None, None, None, None),
            (185.0, 2023, 1, 10.0, None),
            (33.0, 2023, 3, 185.0, None),
            (63.0, 2024, 1, 33.0, 185.0),
            (44.0, 2024, 3, 63.0, 33.0),
        ]
    )


def test_monthly_performance_calendar(silver):
    got = marts.monthly_performance(silver["items"], silver["orders"], calendar=True)
    assert plain(got) == srt(
        [
            (185.0, 2023, 1, None, None),
            (33.0, 2023, 3, None, None),
            (63.0, 2024, 1, None, 185.0),
            (44.0, 2024, 3, None, 33.0),
        ]
    )


def test_rounding_is_floating_point_half_up(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(marts.pct(F.lit(23), F.lit(160)).alias("p")).first()
    assert row["p"] == 14.37


def test_order_totals_keep_nine_decimals(spark):
    items = spark.sql("select 'o' as order_id, cast(0.123456789 as decimal(27,9)) as price, cast(1 as decimal(27,9)) as freight_value")
    orders = spark.sql("select 'o' as order_id, 'delivered' as order_status, true as is_valid")
    assert str(marts.order_revenue(items, orders).first().order_total) == "1.123456789"


def test_distance_is_unknown_without_both_points(spark):
    points = spark.sql("select * from values (0d, 0d, 0d, 180d), (0d, 0d, null, 1d), (null, null, 0d, 0d) as t(a, b, c, d)")
    found = [r[0] for r in points.select(haversine_km(*[F.col(c) for c in "abcd"])).collect()]
    assert found[0] > 20000 and found[1:] == [None, None]
