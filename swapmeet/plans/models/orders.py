"""Order-level predictions: cancellation risk and delivery time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
    tanh,
    when,
)

from swapmeet.functions.dates import fractional_days_between, start_of_day
from swapmeet.functions.statuses import has_status, is_sale
from swapmeet.model import CATEGORIES, CONDITIONS
from swapmeet.operators.joins import broadcast_if_small, prepare_for_skew_join
from swapmeet.plans.deals import with_listing_columns
from swapmeet.plans.models import DEFAULT_CUTOFF
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_tables

# Smoothing: at this many orders or deliveries, user history and the global prior have equal weight.
PRIOR_ORDERS = 30
PRIOR_DELIVERIES = 1


def predict_cancellation(
    purchases: DataFrame,
    products: DataFrame,
    users: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict cancellation risk for orders placed on or after `cutoff` using logistic regression.

    Features are those known at order time: the amount, listing attributes, buyer and seller
    ratings, and both users' cancellation rates before `cutoff`.
    """
    is_train, label = col("earlier"), col("label")
    orders = purchases.withColumns(
        {
            "earlier": col("created_at") < start_of_day(cutoff),
            "label": has_status("cancelled").cast("double"),
        }
    )
    base_rate = orders.filter(is_train).agg(avg(label)).first()[0] or 0.0
    if 0 < base_rate < 1:
        examples = materialize(
            _build_cancellation_features(orders, products, users, base_rate)
        )
        examples = examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
            examples.filter(is_train)
        )
        scored = model.transform(examples)
        risk = vector_to_array("probability")[1]
    else:
        scored, risk = orders, lit(base_rate)
    return scored.filter(~is_train).select(
        "purchase_id", (label == 1).alias("cancelled"), risk.alias("cancel_risk")
    )


def _build_cancellation_features(
    orders: DataFrame, products: DataFrame, users: DataFrame, base_rate: float
) -> DataFrame:
    is_train, label = col("earlier"), col("label")
    log_amount, log_price = (
        log1p(greatest(name, lit(0))) for name in ("amount", "price")
    )
    features = [
        log_amount,
        when(col("price") > 0, tanh(log_amount - log_price)),
        *[col("category") == category for category in CATEGORIES],
        *[col("condition") == condition for condition in CONDITIONS],
    ]
    df = with_listing_columns(
        orders, products, "category", "condition", "price", how="left"
    )
    for role in ("seller", "buyer"):
        join_key = f"{role}_id"
        order_history = (
            orders.filter(is_train)
            .groupBy(join_key)
            .agg(count("*").alias("orders"), F.sum(label).alias("cancelled"))
        )
        user_stats = (
            users.select(col("user_id").alias(join_key), "rating")
            .join(order_history, join_key, "full")
            .fillna(0)
            .select(join_key, struct("rating", "orders", "cancelled").alias(role))
        )
        df = df.join(prepare_for_skew_join(user_stats), join_key, "left")
        user = col(role)
        # Leave-one-out: exclude a training order from its user's history to avoid target leakage.
        other_orders = user["orders"] - is_train.cast("int")
        other_cancelled = user["cancelled"] - when(is_train, label).otherwise(0)
        has_rating = user["rating"].between(1, 5)
        excess_rate = (other_cancelled - base_rate * other_orders) / (
            other_orders + PRIOR_ORDERS
        )
        features += [has_rating, when(has_rating, user["rating"] - 4), excess_rate]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return df.select(
        "purchase_id", is_train, label, array(*numeric_features).alias("features")
    )


def predict_delivery_days(
    purchases: DataFrame, products: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual days to delivery for each sale paid on or after `cutoff`.

    The prediction is a category baseline plus a seller effect, on a log scale to limit the
    influence of unusually slow deliveries. The effect shrinks towards zero for sellers with few
    deliveries. Both terms are estimated from aggregates per seller and category.
    """
    sales = with_listing_columns(
        purchases.filter(is_sale()), products, "category", how="left"
    )
    has_valid_delivery = has_status("delivered") & (
        col("delivered_at") >= col("paid_at")
    )
    sales = sales.fillna({"category": ""}).withColumn(
        "actual_days",
        when(has_valid_delivery, fractional_days_between("paid_at", "delivered_at")),
    )
    delivery_stats = materialize(
        sales.filter(has_valid_delivery & (col("delivered_at") < start_of_day(cutoff)))
        .groupBy("seller_id", "category")
        .agg(count("*").alias("deliveries"), avg(log1p("actual_days")).alias("mean"))
    )
    deliveries = col("deliveries")
    mean = col("mean")

    def weighted_mean(name: str) -> Column:
        # Weight sellers about equally so that a high-volume seller does not dominate the baseline.
        weight = deliveries / (deliveries + PRIOR_DELIVERIES)
        return (F.sum(weight * mean) / F.sum(weight)).alias(name)

    baselines = broadcast_if_small(
        delivery_stats.groupBy("category").agg(weighted_mean("level"))
    )
    effect = F.sum(deliveries * (mean - col("level"))) / (
        F.sum(deliveries) + PRIOR_DELIVERIES
    )
    seller_effects = (
        delivery_stats.join(baselines, "category")
        .groupBy("seller_id")
        .agg(effect.alias("pace"))
    )
    baseline = coalesce("level", delivery_stats.agg(weighted_mean("overall")).scalar())
    predicted_days = expm1(baseline + coalesce("pace", lit(0.0)))
    return (
        sales.filter(col("paid_at") >= start_of_day(cutoff))
        .join(baselines, "category", "left")
        .join(prepare_for_skew_join(seller_effects), "seller_id", "left")
        .withColumn("days", predicted_days)
        .select(
            "purchase_id",
            "actual_days",
            when(col("days") < 0, 0.0).otherwise(col("days")).alias("predicted_days"),
        )
    )


def run_predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation risk of each new order."""
    tables = read_tables(spark, data_dir, "purchases", "products", "users")
    return predict_cancellation(*tables, cutoff)


def run_predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the delivery time of each newly paid order."""
    return predict_delivery_days(
        *read_tables(spark, data_dir, "purchases", "products"), cutoff
    )
