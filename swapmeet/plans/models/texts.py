"""Text models for listings and review comments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    trim,
)

from swapmeet.functions.dates import start_of_day
from swapmeet.functions.statuses import NEGATIVE_RATING
from swapmeet.functions.text import with_bigrams, words
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.ranking import top_n_per_group
from swapmeet.plans.models import DEFAULT_CUTOFF
from swapmeet.session import shuffle_partitions
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table

# Frequent terms co-occur, so this many per source column are fitted jointly. Each remaining
# term's effect is estimated separately from the residuals.
JOINT_TERMS = 256

# The base ridge penalty, and the listing counts below which regularization outweighs the data.
PRICE_RIDGE = 0.01
PRIOR_LISTINGS = 200
PRIOR_LISTINGS_PER_TERM = 10

# Appended to every document so that even an empty one is scored for every label.
_WILDCARD_TERM = "*"

# Sum as decimals so that identical texts get identical scores regardless of row order.
_EXACT_DECIMAL_TYPE = "decimal(28,15)"


def suggest_listing_price(
    products: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest an asking price for each listing created on or after `cutoff`.

    Fits a ridge regression of earlier listings' log prices on category, condition and words, so
    every term, however rare, has its own multiplicative effect on the price.
    """

    def add_prefix(name: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{name}="), value))

    categorical_terms = [
        add_prefix(name, array(name)) for name in ("category", "condition")
    ]
    text_terms = [add_prefix(name, words(name)) for name in ("title", "description")]
    terms = array_distinct(concat(*categorical_terms, *text_terms)).alias("terms")
    past_listings, new_listings = _split(products, cutoff)
    priced_listings = past_listings.filter(col("price") > 0)
    train_df = materialize(priced_listings.select(terms, log("price").alias("label")))
    min_label, max_label, train_count = train_df.agg(
        F.min("label"), F.max("label"), count("*")
    ).first()
    if min_label == max_label:
        scored = new_listings.withColumn("prediction", lit(min_label).cast("double"))
    else:
        scoring_df = materialize(new_listings.select("product_id", "price", terms))
        scored = _predict_ridge(
            train_df,
            scoring_df,
            "product_id",
            PRICE_RIDGE + PRIOR_LISTINGS / train_count,
        )
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return scored.select(
        "product_id", "price", exp(clipped_prediction).alias("suggested_price")
    )


def suggest_listing_category(
    products: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the category of each listing created on or after `cutoff` from its text.

    A high-confidence mismatch indicates a miscategorized listing.
    """
    train_df, scoring_df = (
        df.select(
            "product_id", "category", words("title", "description").alias("terms")
        )
        for df in _split(products, cutoff)
    )
    top_class = F.max(struct("chance", "label"))
    suggestions = (
        _predict_naive_bayes(
            train_df.withColumnRenamed("category", "label"), scoring_df, "product_id"
        )
        .groupBy("product_id")
        .agg(
            top_class["label"].alias("suggested_category"),
            top_class["chance"].alias("confidence"),
        )
    )
    return scoring_df.drop("terms").join(suggestions, "product_id", "left")


def score_review_comments(
    reviews: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score each comment on or after `cutoff` for negative sentiment, regardless of its rating."""
    train_df, scoring_df = (
        df.withColumn("words", words("comment")).select(
            "review_id",
            (col("rating") <= NEGATIVE_RATING).alias("is_negative"),
            with_bigrams("words").alias("terms"),
        )
        for df in _split(reviews.filter(trim("comment") != ""), cutoff)
    )
    probabilities = _predict_naive_bayes(
        train_df.withColumnRenamed("is_negative", "label"), scoring_df, "review_id"
    )
    return scoring_df.join(probabilities.filter("label"), "review_id", "left").select(
        "review_id", "is_negative", coalesce("chance", lit(0.0)).alias("negative_score")
    )


def _split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into rows created before `cutoff` and rows created on or after it.

    Single-file input is repartitioned to parallelize the expensive text processing.
    """
    is_train = col("created_at") < start_of_day(cutoff)
    if len(df.inputFiles()) == 1:
        df = df.repartition(shuffle_partitions(df.sparkSession))
    return df.filter(is_train), df.filter(~is_train)


def _predict_ridge(
    train_df: DataFrame, scoring_df: DataFrame, key: str, reg_param: float
) -> DataFrame:
    """Add a ridge `prediction` of `label` from `terms`, keeping rare-term effects distributed."""
    counts = train_df.select(explode("terms").alias("term")).groupBy("term").count()
    counts = counts.withColumn("source", substring_index("term", "=", 1))
    top_terms = top_n_per_group(
        counts, ["source"], [desc("count"), "term"], JOINT_TERMS
    )
    vocabulary = sorted(row["term"] for row in top_terms.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    model = LinearRegression(regParam=reg_param).fit(vectorizer.transform(train_df))

    rare_terms = F.filter("terms", lambda term: ~term.isin(vocabulary))
    residual = col("label") - col("prediction")
    # Split each row's residual across its rare terms to avoid counting it more than once.
    effect = F.sum("residual") / (F.sum("sharers") + PRIOR_LISTINGS_PER_TERM)
    term_effects = (
        model.transform(vectorizer.transform(train_df))
        .select(
            residual.alias("residual"),
            rare_terms.alias("rare"),
            size(rare_terms).alias("sharers"),
        )
        .withColumn("term", explode("rare"))
        .groupBy("term")
        .agg(effect.alias("effect"))
    )
    adjustments = (
        scoring_df.select(key, explode(rare_terms).alias("term"))
        .join(prepare_for_skew_join(term_effects), "term")
        .groupBy(key)
        .agg(F.sum("effect").alias("added"))
    )
    scored = model.transform(vectorizer.transform(scoring_df)).join(
        adjustments, key, "left"
    )
    return scored.withColumn(
        "prediction", col("prediction") + coalesce("added", lit(0.0))
    )


def _predict_naive_bayes(
    train_df: DataFrame, scoring_df: DataFrame, key: str
) -> DataFrame:
    """Return the naive Bayes probability (`chance`) of every training `label` for each `key`.

    The model is a DataFrame of counts per term and label, so neither has a cardinality limit.
    """
    term = explode(array_distinct(array_append("terms", _WILDCARD_TERM))).alias("term")
    counts = materialize(
        train_df.select(term, "label").groupBy("term", "label").count()
    )
    label_weights = collect_list(
        struct("label", log1p("count").cast(_EXACT_DECIMAL_TYPE).alias("weight"))
    )
    term_weights = materialize(
        counts.groupBy("term").agg(label_weights.alias("weights"))
    )
    label_stats = counts.groupBy("label").agg(
        log1p(F.max("count")).alias("prior"),
        log(F.sum("count") + term_weights.count()).alias("cost_per_term"),
    )
    evidence = (
        scoring_df.select(key, term)
        .join(term_weights, "term")
        .select(key, posexplode("weights"))
        .groupBy(key, col("col.label").alias("label"))
        .agg(
            F.sum("col.weight").alias("weight"),
            count_if(col("pos") == 0).alias("terms"),
        )
        .join(prepare_for_skew_join(label_stats), "label")
    )
    key_window = Window.partitionBy(key)
    log_normalizer = F.sum("terms").over(key_window) * col("cost_per_term")
    odds = exp(col("score") - F.max("score").over(key_window)).cast(_EXACT_DECIMAL_TYPE)
    probability = col("odds").cast("double") / F.sum("odds").over(key_window)
    return (
        evidence.withColumn("score", col("prior") + col("weight") - log_normalizer)
        .withColumn("odds", odds)
        .select(key, "label", probability.alias("chance"))
    )


def run_suggest_listing_price(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest an asking price for each new listing based on earlier listings."""
    return suggest_listing_price(read_table(spark, data_dir, "products"), cutoff)


def run_suggest_listing_category(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest a category for each new listing from its text."""
    return suggest_listing_category(read_table(spark, data_dir, "products"), cutoff)


def run_score_review_comments(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score each new review comment for negative sentiment."""
    return score_review_comments(read_table(spark, data_dir, "reviews"), cutoff)
