"""Late-delivery risk: learn from delivered orders, score the open ones.

Features are built per order with DataFrame joins and aggregates (promised
delivery window, approval delay, basket size and value, freight, distance
between seller and customer, customer state); a logistic regression from
Spark ML is fitted on delivered orders, so training is a distributed
aggregation and scoring a map over the open orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlake.plans.analytics import order_delivery_distance
from marketlake.plans.catalog import Warehouse
from marketlake.session import scratch_dir

NUMERIC_FEATURES = (
    "promised_days",
    "approval_hours",
    "item_count",
    "price_total",
    "freight_total",
    "freight_share",
    "distance_km",
    "purchase_hour",
)


def _hours(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast(DoubleType()) / F.lit(3_600_000_000.0)


def order_features(wh: Warehouse) -> DataFrame:
    """One row per valid order with its features, delivery outcome and status."""
    orders = wh.silver("orders").where(F.col("is_valid"))
    lines = (
        wh.silver("order_items")
        .where(F.col("is_valid"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast(DoubleType()).alias("item_count"),
            F.sum("price").cast(DoubleType()).alias("price_total"),
            F.sum("freight_value").cast(DoubleType()).alias("freight_total"),
        )
    )
    distance = order_delivery_distance(wh).groupBy("order_id").agg(F.avg("distance_km").alias("distance_km"))
    state = wh.silver("customers").where(F.col("is_active")).select("customer_id", "customer_state")
    base = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        (_hours(F.col("order_estimated_delivery_date"), F.col("order_purchase_timestamp")) / 24).alias("promised_days"),
        _hours(F.col("order_approved_at"), F.col("order_purchase_timestamp")).alias("approval_hours"),
        F.hour("order_purchase_timestamp").cast(DoubleType()).alias("purchase_hour"),
        F.col("order_purchase_timestamp"),
    )
    feats = (
        base.join(lines, "order_id", "left")
        .join(distance, "order_id", "left")
        .join(state, "customer_id", "left")
        .withColumn(
            "freight_share",
            F.col("freight_total") / (F.col("price_total") + F.col("freight_total")),
        )
        .fillna(0.0, subset=list(NUMERIC_FEATURES))
        .fillna("unknown", subset=["customer_state"])
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return feats.withColumn("label", F.when(late, 1.0).otherwise(0.0))


def _delivered(features: DataFrame) -> DataFrame:
    return features.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def _open(features: DataFrame) -> DataFrame:
    return features.where(
        F.col("order_delivered_customer_date").isNull()
        & ~F.coalesce(F.lower(F.trim(F.col("order_status"))).isin("delivered", "canceled"), F.lit(False))
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    index = StringIndexer(inputCol="customer_state", outputCol="state_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["state_vec"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    logistic = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[index, onehot, assemble, scale, logistic])


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float | None


def _fit_saved(train: DataFrame, path: str) -> PipelineModel:
    """Fit the pipeline, store the model at ``path`` and load it back.

    The stored model is the artifact to score with later; loading it also
    drops the training summary, which keeps a reference to the session and
    must not travel with the scoring tasks.
    """
    risk_pipeline().fit(train).write().save(path)
    return PipelineModel.load(path)


def fit_risk_model(features: DataFrame, holdout_share: float = 0.2, path: str | None = None) -> RiskModel:
    """Fit on the earlier delivered orders; report AUC on the latest ``holdout_share``.

    The final model is then refitted on all delivered orders and stored below
    ``path`` (a fresh folder in the shared checkpoint folder by default). With a
    share of 0 only the final model is fitted.
    """
    if path is None:
        path = scratch_dir(features.sparkSession, "risk-model")
    delivered = _delivered(features)
    if not holdout_share:
        return RiskModel(_fit_saved(delivered, f"{path}/final"), None)
    micros = F.unix_micros("order_purchase_timestamp")
    cutoff = delivered.agg(F.percentile_approx(micros, 1.0 - holdout_share, 10000).alias("c")).first()["c"]
    train = delivered.where(micros <= F.lit(cutoff))
    test = delivered.where(micros > F.lit(cutoff))
    auc = None
    if not test.isEmpty():
        model = _fit_saved(train, f"{path}/holdout")
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    final = _fit_saved(delivered, f"{path}/final")
    return RiskModel(final, auc)


def score_open_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability that each open order arrives after its estimate."""
    scored = model.transform(_open(features))
    return scored.select(
        "order_id",
        "customer_state",
        "promised_days",
        vector_to_array("probability")[1].alias("late_probability"),
    )


def late_delivery_risk(wh: Warehouse) -> DataFrame:
    """Fit on delivered orders and score the open ones.

    The feature table is written once to the shared checkpoint folder and read
    back: the optimiser iterates over it many times, and each pass then reads
    Parquet instead of recomputing the joins behind it.
    """
    features = wh.materialize("risk_features", order_features(wh))
    fitted = fit_risk_model(features, holdout_share=0)
    return score_open_orders(fitted.model, features)
