"""Runnable jobs: each takes a SparkSession and a warehouse folder of landed
tables and returns its result as a DataFrame.

Jobs that maintain a table (silver tables, marts) write it as a new committed
version below the shared checkpoint folder and return what readers of the
table now see. See ``README.md`` for the list and what each job is for.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions import quality
from marketlake.functions.quality import flag_valid, to_money
from marketlake.operators import merge
from marketlake.operators.history import as_of
from marketlake.operators.merge import classify_changes
from marketlake.plans import analytics, approx, pipeline, reports, sales
from marketlake.plans.catalog import Warehouse
from marketlake.plans.ingest import ingest
from marketlake.plans.silver import build_silver, prepare_batches
from marketlake.sources.audit import (
    append_audit,
    append_events,
    audit_events,
    batch_audit,
    latest_watermarks,
    read_audit,
    read_events,
)
from marketlake.sources.jdbc import newer_than
from marketlake.sources.landing import archive_batches, batch_stamp, land, read_archive, read_bronze
from marketlake.sources.manifest import validate_manifest
from marketlake.sources.warehouse import read_source


def _silver_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = Warehouse(spark, root)
    spec = specs.BY_NAME[name]
    partition_by = ("is_active",) if spec.strategy == specs.SCD2 else ()
    df = wh.silver(name)
    written = wh.materialize(spec.silver_name, df, partition_by)
    return written.select(*df.columns)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer history (type 2) rebuilt from every landed customer batch."""
    return _silver_job(spark, root, "customers")


def silver_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller history (type 2) rebuilt from every landed seller batch."""
    return _silver_job(spark, root, "sellers")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders (type 1 upserts of every landed order batch)."""
    return _silver_job(spark, root, "orders")


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation snapshot reloaded from the latest full extract."""
    return _silver_job(spark, root, "geolocation")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current payment lines, money exact (type 1 upserts)."""
    return _silver_job(spark, root, "payments")


def silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews per (review, order) (type 1 upserts)."""
    return _silver_job(spark, root, "reviews")


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category name snapshot reloaded from the latest full extract."""
    return _silver_job(spark, root, "categories")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Product history (type 2) rebuilt from every landed product batch."""
    return _silver_job(spark, root, "products")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines, money exact (type 1 upserts)."""
    return _silver_job(spark, root, "order_items")


# Marts -------------------------------------------------------------------------


def _mart_job(spark: SparkSession, root: str, name: str, publish_as: str | None = None, **options) -> DataFrame:
    wh = Warehouse(spark, root)
    df = wh.mart(name, **options)
    if publish_as is None:
        return df
    return wh.materialize(publish_as, df)


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category of current valid products, ranked; published as a mart."""
    return _mart_job(spark, root, "category_ranking", "category_ranking")


def seller_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sales per active seller, once per valid product version; published as a mart."""
    return _mart_job(spark, root, "seller_ranking", "seller_ranking")


def seller_ranking_current(spark: SparkSession, root: str) -> DataFrame:
    """Sales per active seller through the current valid product version only."""
    return _mart_job(spark, root, "seller_ranking", None, current_only=True)


def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per valid, non-canceled order: item count and totals; published as a mart."""
    return _mart_job(spark, root, "order_revenue", "order_revenue")


def review_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews of valid orders with a satisfaction label; published as a mart."""
    return _mart_job(spark, root, "review_satisfaction", "review_satisfaction")


def delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivery summary per customer state, every valid customer version."""
    wh = Warehouse(spark, root)
    revenue = wh.materialize("order_revenue", wh.mart("order_revenue"))
    return wh.materialize("delivery_by_state", wh.mart("delivery_by_state", revenue=revenue))


def delivery_by_state_current(spark: SparkSession, root: str) -> DataFrame:
    """Delivery summary per state under the current valid customer version."""
    return _mart_job(spark, root, "delivery_by_state", None, current_only=True)


def payment_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paid and canceled orders per payment type; published as a mart."""
    return _mart_job(spark, root, "payment_cancellation", "payment_cancellation")


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales with the previous row's and previous year's totals; published."""
    return _mart_job(spark, root, "monthly_performance", "monthly_performance")


def monthly_performance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales beside the true previous calendar month and year."""
    return _mart_job(spark, root, "monthly_performance", None, calendar=True)


# Row-level rules and single-batch merges ------------------------------------------

# The batch merged on its own by the single-batch jobs below: the run of
# 2024-07-01 05:00 UTC, merged over everything landed before it.
SAMPLE_BATCH = datetime(2024, 7, 1, 5, 0, tzinfo=timezone.utc)
# Instant at which the customer history is read back by ``customers_as_of``.
AS_OF_INSTANT = datetime(2024, 3, 31, 23, 59, 59, tzinfo=timezone.utc)


def validity_flag(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows flagged valid when order, customer and purchase time are present."""
    wh = Warehouse(spark, root)
    return flag_valid(wh.landed("orders"), specs.ORDERS.required)


def distinct_batch(spark: SparkSession, root: str) -> DataFrame:
    """Landed customer rows with exact repeats within a batch removed."""
    return quality.distinct_batch(Warehouse(spark, root).landed("customers"))


def money_cast(spark: SparkSession, root: str) -> DataFrame:
    """Landed order lines with price and freight as exact decimals."""
    return to_money(Warehouse(spark, root).landed("order_items"), specs.ORDER_ITEMS.money)


def _split_at(wh: Warehouse, name: str, batch_at) -> tuple[DataFrame, DataFrame]:
    """Landed rows before one batch (to build the stored table from) and that batch."""
    landed = wh.landed(name)
    at = F.lit(batch_at).cast("timestamp")
    return landed.where(F.col("landed_at") < at), landed.where(F.col("landed_at") == at)


def change_detect(spark: SparkSession, root: str) -> DataFrame:
    """One order batch labelled new, changed or unchanged against the stored orders."""
    wh = Warehouse(spark, root)
    before, batch = _split_at(wh, "orders", SAMPLE_BATCH)
    stored = wh.materialize("silver_orders", build_silver(specs.ORDERS, before))
    labelled = classify_changes(stored, batch, specs.ORDERS.keys, specs.ORDERS.tracked)
    return labelled.select("order_id", "updated_at", "change")


def scd1_merge(spark: SparkSession, root: str) -> DataFrame:
    """One order-line batch upserted (type 1) into the lines stored before it."""
    wh = Warehouse(spark, root)
    before, batch = _split_at(wh, "order_items", SAMPLE_BATCH)
    stored = wh.materialize("silver_order_items", build_silver(specs.ORDER_ITEMS, before))
    prepared = prepare_batches(specs.ORDER_ITEMS, batch)
    return merge.scd1_merge(stored, prepared, specs.ORDER_ITEMS.keys, specs.ORDER_ITEMS.tracked)


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """One product batch merged (type 2) into the product history stored before it."""
    wh = Warehouse(spark, root)
    before, batch = _split_at(wh, "products", SAMPLE_BATCH)
    stored = wh.materialize("silver_products", build_silver(specs.PRODUCTS, before), ("is_active",))
    prepared = prepare_batches(specs.PRODUCTS, batch).drop("landed_at")
    return merge.scd2_merge(stored, prepared, specs.PRODUCTS.keys, specs.PRODUCTS.tracked, SAMPLE_BATCH)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation snapshot replaced by the latest full extract, validity-flagged."""
    return _silver_job(spark, root, "geolocation")


def customers_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The customer table as it stood at a past instant, read from the history."""
    history = Warehouse(spark, root).silver("customers")
    return as_of(history, AS_OF_INSTANT).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "is_valid",
    )


# Reports ---------------------------------------------------------------------------


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values and invalid rows per silver table and column."""
    return reports.data_quality_report(Warehouse(spark, root))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """References between silver tables that point to nothing."""
    return reports.orphan_reference_report(Warehouse(spark, root))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Merge keys repeated within a landed batch."""
    return reports.duplicate_key_check(Warehouse(spark, root))


def stale_update_report(spark: SparkSession, root: str) -> DataFrame:
    """Order rows that overwrote a newer stored state."""
    return reports.stale_update_report(Warehouse(spark, root))


def watermark_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run that a strict watermark extract would have missed."""
    return reports.watermark_gap_report(Warehouse(spark, root))


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Audited row counts beside the rows actually landed by each run."""
    return reports.audit_reconciliation(Warehouse(spark, root))


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Integrity faults of the three history tables."""
    return reports.scd2_history_check(Warehouse(spark, root))


# Analyses --------------------------------------------------------------------------


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase month and current status."""
    return analytics.order_status_funnel(Warehouse(spark, root))


def payment_installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payments, value and mean value per payment type and installments."""
    return analytics.payment_installment_profile(Warehouse(spark, root))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One mean coordinate per zip prefix from usable points."""
    return analytics.zip_centroids(Warehouse(spark, root))


def order_delivery_distance(spark: SparkSession, root: str) -> DataFrame:
    """Seller-to-customer distance of every valid order line."""
    return analytics.order_delivery_distance(Warehouse(spark, root))


def category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Current products with the English name of their category."""
    return analytics.category_translation(Warehouse(spark, root))


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue over every day of the sales span with a 7-day mean."""
    return analytics.daily_sales_trend(Warehouse(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per basket size."""
    return analytics.basket_size_distribution(Warehouse(spark, root))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Review answer times per score."""
    return analytics.review_response_time(Warehouse(spark, root))


def state_to_state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Sales flows from seller state to customer state."""
    return analytics.state_to_state_flows(Warehouse(spark, root))


def late_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries per product category."""
    return analytics.late_rate_by_category(Warehouse(spark, root))


def canceled_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lost to cancellations per purchase month."""
    return analytics.canceled_revenue_by_month(Warehouse(spark, root))


def customer_state_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its customer's state when the order first landed."""
    return analytics.customer_state_at_purchase(Warehouse(spark, root))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price, freight and freight share per product category."""
    return analytics.freight_share_by_category(Warehouse(spark, root))


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late orders and delivery days per seller."""
    return analytics.seller_delivery_performance(Warehouse(spark, root))


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Seller sales with position and cumulative share (Pareto curve)."""
    return analytics.seller_concentration(Warehouse(spark, root))


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Review counts, mean score and poor-score share per category."""
    return analytics.category_review_scores(Warehouse(spark, root))


def state_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per current customer state and purchase month."""
    return analytics.state_month_sales(Warehouse(spark, root))


def customer_repeat_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of persons by their number of orders."""
    return analytics.customer_repeat_purchase(Warehouse(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly buyer cohorts and how many buy again k months later."""
    return analytics.cohort_retention(Warehouse(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value of every buyer."""
    return analytics.rfm_scores(Warehouse(spark, root))


def zip_region_components(spark: SparkSession, root: str) -> DataFrame:
    """Delivery regions of zip prefixes whose centroids chain within 25 km."""
    return analytics.zip_region_components(Warehouse(spark, root))


def approx_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying persons per customer state."""
    return approx.approx_buyers_by_state(Warehouse(spark, root))


def delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return approx.delivery_days_quantiles(Warehouse(spark, root))


def top_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Products carrying a large share of all sold lines."""
    return approx.top_products(Warehouse(spark, root))


# Extract, landing, audit ------------------------------------------------------------

# Run time of the scheduled extract run reproduced by ``daily_ingest_run``.
RUN_AT = datetime(2025, 1, 2, 5, 0, tzinfo=timezone.utc)
# Watermark of the incremental extract reproduced by ``extract_incremental``.
INCREMENTAL_WATERMARK = datetime(2024, 6, 30, 5, 0, tzinfo=timezone.utc)
# Event log runs: audit rows before this instant are appended first, the rest second.
EVENT_SPLIT = datetime(2024, 12, 20, tzinfo=timezone.utc)


def warehouse_source(spark: SparkSession, root: str):
    """Source tables by manifest name, read from the warehouse folder's landed rows
    without their batch stamp (what the operational database holds)."""

    def source(tablename: str) -> DataFrame:
        spec = specs.BY_SOURCE.get(tablename)
        if spec is None:
            raise KeyError(f"no source table for {tablename!r}")
        return read_source(spark, root, spec)

    return source


def extract_full(spark: SparkSession, root: str) -> DataFrame:
    """Full-load extract of the geolocation table: every row and column."""
    return warehouse_source(spark, root)(specs.GEOLOCATION.source)


def extract_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Incremental extract of orders: rows stamped strictly after the watermark."""
    orders = warehouse_source(spark, root)(specs.ORDERS.source)
    return newer_than(orders, "updated_at", INCREMENTAL_WATERMARK)


def latest_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest table, where its next incremental extract starts."""
    wh = Warehouse(spark, root)
    return latest_watermarks(wh.table("load_manifest"), wh.table("load_audit"))


def manifest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest row checked: active, load kind, accepted, and why not."""
    return validate_manifest(Warehouse(spark, root).table("load_manifest"))


def landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Reviews landed as JSON lines (replacing the folder) and read back typed."""
    wh = Warehouse(spark, root)
    path = f"{wh.out}/landing/{specs.REVIEWS.source}"
    land(read_source(spark, root, specs.REVIEWS), path)
    return read_bronze(spark, path, specs.REVIEWS.schema)


def landing_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payment batch archived by day and batch, and read back."""
    wh = Warehouse(spark, root)
    path = f"{wh.out}/archive/{specs.PAYMENTS.source}"
    archive_batches(wh.landed("payments"), path)
    return read_archive(spark, path, specs.PAYMENTS.schema)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every order batch landed, and one audit row per batch for what the landing then holds."""
    wh = Warehouse(spark, root)
    landing, path = f"{wh.out}/landing/{specs.ORDERS.source}", f"{wh.out}/audit"
    batches = wh.landed("orders")
    land(batches, landing, None)
    append_audit(batch_audit(read_bronze(spark, landing, batches.schema), specs.ORDERS.source, "incremental"), path)
    return read_audit(spark, path)


def event_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Events of the audit rows appended to an empty event log in two runs."""
    wh = Warehouse(spark, root)
    path = f"{wh.out}/events"
    audit = wh.table("load_audit")
    split = F.lit(EVENT_SPLIT).cast("timestamp")
    append_events(audit_events(audit.where(F.col("load_timestamp") < split)), path)
    append_events(audit_events(audit.where(F.col("load_timestamp") >= split)), path)
    return read_events(spark, path)


def daily_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled extract run over the manifest: audit rows of every accepted table."""
    wh = Warehouse(spark, root)
    result = ingest(
        spark,
        wh.table("load_manifest"),
        warehouse_source(spark, root),
        f"{wh.out}/lake",
        RUN_AT,
        prior_audit=wh.table("load_audit"),
    )
    return result.audit.select("tablename", "load_type", "record_count", "high_watermark", "status")


# Whole runs -------------------------------------------------------------------------


def silver_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """All nine silver tables rebuilt and written; row, valid and active counts.

    A table that fails keeps its previous content, here none, and is logged as an error.
    """
    tables, _ = pipeline.silver_stage(Warehouse(spark, root))
    return pipeline.silver_counts(tables)


def gold_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Silver tables written, then all seven marts published; their row counts."""
    wh = Warehouse(spark, root)
    _, errors = pipeline.silver_stage(wh)
    if errors:
        raise RuntimeError(f"no marts without these silver tables: {errors}")
    return pipeline.row_counts(pipeline.gold_stage(wh))


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh from landed batches to marts; row counts of every table."""
    wh = Warehouse(spark, root)
    tables = pipeline.medallion_refresh(spark, root, f"{wh.out}/lake", RUN_AT)
    return pipeline.row_counts(tables)


def mart_publish(spark: SparkSession, root: str) -> DataFrame:
    """The category ranking published twice to one mart location, read back."""
    wh = Warehouse(spark, root)
    ranking = wh.mart("category_ranking")
    wh.materialize("category_ranking", ranking)
    return wh.materialize("category_ranking", ranking)


def silver_replay_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product histories after replaying all their archived batches twice."""
    wh = Warehouse(spark, root)
    frames = []
    for spec in (specs.CUSTOMERS, specs.PRODUCTS):
        (key,) = spec.keys
        archive = f"{wh.out}/archive/{spec.source}"
        archive_batches(wh.landed(spec.name), archive)
        archived = read_archive(spark, archive, spec.schema).withColumn("landed_at", batch_stamp(F.col("batch_id")))
        history = pipeline.replay_history(spark, spec, archived)
        frames.append(
            history.select(
                F.lit(spec.silver_name).alias("table_name"),
                F.col(key).alias("key_value"),
                "start_date",
                "end_date",
                "is_active",
            )
        )
    return frames[0].unionByName(frames[1])


# Models ------------------------------------------------------------------------------


def late_delivery_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each open order arrives late, learned from delivered orders."""
    from marketlake.plans.model import late_delivery_risk

    return late_delivery_risk(Warehouse(spark, root))


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales history with trend-and-season forecasts for the next months."""
    from marketlake.plans.forecast import monthly_sales_forecast as forecast

    return forecast(Warehouse(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose valid payments differ from their line total, labelled."""
    return reports.payment_reconciliation(Warehouse(spark, root))


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest batch, stamp and successful load per incremental table, and its lag."""
    return reports.table_freshness(Warehouse(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cancellations, lateness and review score of every active seller."""
    return analytics.seller_scorecard(Warehouse(spark, root))


def review_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Titles, messages, blank and long messages of valid reviews per score."""
    return analytics.review_text_profile(Warehouse(spark, root))


def sales_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Every valid order line with buyer, seller and product as known when it landed; published as a mart."""
    wh = Warehouse(spark, root)
    return wh.materialize("sales_fact_table", sales.sales_fact_table(wh))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought with each product."""
    return sales.bought_together(Warehouse(spark, root))


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sales per category and price quartile."""
    return sales.category_price_bands(Warehouse(spark, root))


def city_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and sales per customer city, all its spellings merged."""
    return sales.city_sales(Warehouse(spark, root))


def installment_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Money due per month and payment type."""
    return sales.installment_receipts(Warehouse(spark, root))


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Sales per month as known at its close and today."""
    return sales.closed_month_restatement(Warehouse(spark, root))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that mark poor reviews in each product category."""
    return sales.complaint_words(Warehouse(spark, root))


def nearest_seller_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """The nearest seller of each sold line's product, beside the actual one."""
    return sales.nearest_seller_sourcing(Warehouse(spark, root))
