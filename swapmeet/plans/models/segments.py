"""User segmentation by listing, selling, buying and review activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, lit, log1p

from swapmeet.functions.statuses import has_status
from swapmeet.plans.reports.people import count_per_user
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_tables

ACTIVITY_COLUMNS = (
    "active_products",
    "purchases_made",
    "orders_received",
    "reviews_written",
)


def segment_users(
    users: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    reviews: DataFrame,
    num_segments: int = 5,
    num_restarts: int = 4,
) -> DataFrame:
    """Return each user's four activity counts and `segment`, using k-means on log(1 + count).

    Most users share the same few small counts, so the model is fitted on distinct points weighted
    by user count. This makes it cheap to run several random initializations and keep the best.
    """
    sources = (
        (products.filter(has_status("active")), "seller_id"),
        (purchases, "buyer_id"),
        (purchases, "seller_id"),
        (reviews, "reviewer_id"),
    )
    activity = users.select("user_id")
    for name, (df, user_col) in zip(ACTIVITY_COLUMNS, sources):
        activity = activity.join(count_per_user(df, user_col, name), "user_id", "left")
    activity = materialize(activity.fillna(0))
    points = materialize(
        activity.groupBy(*ACTIVITY_COLUMNS).count().orderBy(*ACTIVITY_COLUMNS)
    )
    if len(points.head(2)) < 2:
        return activity.withColumn("segment", lit(0))

    features = array_to_vector(array(*map(log1p, ACTIVITY_COLUMNS)))
    kmeans = partial(
        KMeans, k=num_segments, weightCol="count", predictionCol="segment", tol=0.01
    )
    fit_tasks = [
        partial(
            kmeans(seed=seed, maxIter=50).fit, points.withColumn("features", features)
        )
        for seed in range(num_restarts)
    ]
    best_model = min(
        run_in_parallel(users.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(activity.withColumn("features", features)).drop(
        "features"
    )


def segment_centres(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's user count and centroid, the mean of log(1 + count)."""
    centroid_cols = [avg(log1p(name)).alias(f"log_{name}") for name in ACTIVITY_COLUMNS]
    return segmented_users.groupBy("segment").agg(
        count("*").alias("users"), *centroid_cols
    )


def run_segment_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster users into five segments and write each segment's centroid and size."""
    tables = read_tables(spark, data_dir, "users", "products", "purchases", "reviews")
    segmented_users = segment_users(*tables)
    output_dir = work_dir or new_folder(spark, "segments")
    publish(segment_centres(segmented_users), f"{output_dir}/segment_centres")
    return segmented_users
