"""Declarative specs of the nine source tables and their silver rules.

Each spec carries the bronze schema, how the table is extracted, how its
silver table is maintained (type 1 upsert, type 2 history or full refresh),
the merge key, the columns whose change counts as a change, the columns a
valid row must have, the floating-point money columns turned into exact
decimals, and whether exact repeats in a batch are dropped first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Exact money type of silver and gold: adding two sums of decimal(27,9) still
# fits decimal(38,9), so totals keep all nine fractional digits.
MONEY = DecimalType(27, 9)

SCD1 = "scd1"
SCD2 = "scd2"
SNAPSHOT = "snapshot"


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """How one source table travels from extract to silver."""

    name: str  # silver table name, e.g. "orders"
    source: str  # source table name in the manifest, e.g. "sales.purchase_order"
    schema: StructType  # bronze schema (landing JSON is read with it)
    strategy: str  # SCD1, SCD2 or SNAPSHOT
    keys: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    distinct: bool = False
    incremental: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def silver_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def silver_schema(self) -> StructType:
        """Bronze schema with money as decimals plus the silver columns."""
        fields = [
            StructField(f.name, MONEY if f.name in self.money else f.dataType, True)
            for f in self.schema.fields
        ]
        fields.append(StructField("is_valid", BooleanType(), True))
        if self.strategy == SCD2:
            fields += [
                StructField("start_date", TimestampType(), True),
                StructField("end_date", TimestampType(), True),
                StructField("is_active", BooleanType(), True),
            ]
        return StructType(fields)


CUSTOMERS = TableSpec(
    name="customers",
    source="crm.customer",
    schema=_schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string, updated_at timestamp"
    ),
    strategy=SCD2,
    keys=("customer_id",),
    # A new stamp alone opens a customer version.
    tracked=(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "updated_at",
    ),
    required=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    distinct=True,
)

SELLERS = TableSpec(
    name="sellers",
    source="crm.seller",
    schema=_schema(
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, "
        "seller_state string, updated_at timestamp"
    ),
    strategy=SCD2,
    keys=("seller_id",),
    tracked=("seller_zip_code_prefix", "seller_city", "seller_state"),
    required=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    distinct=True,
)

ORDERS = TableSpec(
    name="orders",
    source="sales.purchase_order",
    schema=_schema(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp, order_approved_at timestamp, "
        "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
        "order_estimated_delivery_date timestamp, updated_at timestamp"
    ),
    strategy=SCD1,
    keys=("order_id",),
    tracked=(
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    required=("order_id", "customer_id", "order_purchase_timestamp"),
)

GEOLOCATION = TableSpec(
    name="geolocation",
    source="logistics.geo_point",
    schema=_schema(
        "geo_id bigint, geolocation_zip_code_prefix bigint, geolocation_lat double, "
        "geolocation_lng double, geolocation_city string, geolocation_state string, "
        "updated_at timestamp"
    ),
    strategy=SNAPSHOT,
    required=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    incremental=False,
)

PAYMENTS = TableSpec(
    name="payments",
    source="sales.payment",
    schema=_schema(
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double, updated_at timestamp"
    ),
    strategy=SCD1,
    keys=("order_id", "payment_sequential"),
    tracked=("payment_type", "payment_installments", "payment_value"),
    required=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "updated_at",
    ),
    money=("payment_value",),
)

REVIEWS = TableSpec(
    name="reviews",
    source="feedback.review",
    schema=_schema(
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp, "
        "review_answer_timestamp timestamp, updated_at timestamp"
    ),
    strategy=SCD1,
    keys=("review_id", "order_id"),
    tracked=(
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    required=("review_id", "order_id", "review_score"),
)

CATEGORIES = TableSpec(
    name="categories",
    source="catalog.category",
    schema=_schema(
        "product_category_name string, product_category_name_english string, updated_at timestamp"
    ),
    strategy=SNAPSHOT,
    required=("product_category_name", "product_category_name_english"),
    incremental=False,
)

PRODUCTS = TableSpec(
    name="products",
    source="catalog.product",
    schema=_schema(
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double, "
        "updated_at timestamp"
    ),
    strategy=SCD2,
    keys=("product_id",),
    tracked=(
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    required=("product_id", "product_category_name"),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    source="sales.order_item",
    schema=_schema(
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double, updated_at timestamp"
    ),
    strategy=SCD1,
    keys=("order_id", "order_item_id"),
    tracked=("product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    required=(
        "order_id",
        "order_item_id",
        "product_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    money=("price", "freight_value"),
)

# All nine, in the order the silver stage writes them.
ALL_SPECS = (
    CUSTOMERS,
    SELLERS,
    ORDERS,
    GEOLOCATION,
    PAYMENTS,
    REVIEWS,
    CATEGORIES,
    PRODUCTS,
    ORDER_ITEMS,
)

BY_NAME = {s.name: s for s in ALL_SPECS}
BY_SOURCE = {s.source: s for s in ALL_SPECS}

# Column that stamps which landed batch a bronze row came from.
BATCH_COLUMN = "landed_at"
