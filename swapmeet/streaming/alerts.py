"""Alerts for negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import DataStreamWriter

from swapmeet.functions.statuses import NEGATIVE_RATING
from swapmeet.plans.reports.people import get_negative_review_details
from swapmeet.sources.outputs import AppendOnlyLog
from swapmeet.sources.scratch import new_folder
from swapmeet.sources.tables import read_tables
from swapmeet.streaming.runner import (
    BatchKeyFilter,
    run_available_now,
    for_each_batch,
    replay,
)


class NegativeReviewAlerts:
    """Stateless job that emits one alert per negative review, with both users and the listing."""

    COLUMNS = (
        "review_id long, rating short, comment string, reviewer string, reviewed_user string, "
        "product_name string, created_at timestamp_ntz"
    )

    def __init__(
        self,
        users: DataFrame,
        purchases: DataFrame,
        products: DataFrame,
        work_dir: str,
        max_rating: int = NEGATIVE_RATING,
    ):
        self.users = users
        self.purchases = purchases
        self.products = products
        self.work_dir = work_dir
        self.max_rating = max_rating
        self.alerts = AppendOnlyLog(
            users.sparkSession, f"{work_dir}/alerts", self.COLUMNS
        )

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        negative_reviews = reviews.filter(col("rating") <= self.max_rating)
        return for_each_batch(negative_reviews, self.work_dir, self.apply)

    def apply(self, reviews: DataFrame, batch_id: int) -> None:
        user_ids = reviews.select(
            explode(array("reviewer_id", "reviewed_id")).alias("user_id")
        )
        users = BatchKeyFilter(user_ids, "user_id").around(self.users)
        purchases = BatchKeyFilter(reviews, "purchase_id").only(self.purchases)
        products = BatchKeyFilter(purchases, "product_id").around(self.products)
        alerts = get_negative_review_details(
            reviews, users, purchases, products, self.max_rating
        )
        self.alerts.write(batch_id, alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()


def run_stream_negative_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each negative review as it arrives."""
    tables = read_tables(spark, data_dir, "users", "purchases", "products")
    job = NegativeReviewAlerts(*tables, work_dir or new_folder(spark, "stream"))
    run_available_now(job.writer(replay(spark, data_dir, "reviews", job.work_dir)))
    return job.result()
