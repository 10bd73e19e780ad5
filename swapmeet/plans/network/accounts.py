"""Duplicate accounts that bypass exact-match uniqueness checks through formatting differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    lower,
    ltrim,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    trim,
)

from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.sources.scratch import materialize
from swapmeet.sources.tables import read_table


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Return users transitively linked by email or phone, with their group's oldest account.

    Emails are trimmed and lowercased; phones are normalized to digits without leading zeros.
    Users who share a value are linked to the one with the smallest id rather than pairwise.
    """
    email = lower(trim("email"))
    phone = ltrim(regexp_replace("phone", "[^0-9]", ""), lit("0"))
    contact_keys = ["kind", "value"]
    contacts = users.select(
        col("user_id").alias("src"),
        posexplode(array(email, phone)).alias(*contact_keys),
    ).filter(col("value") != "")
    shared_contacts = (
        contacts.groupBy(*contact_keys)
        .agg(F.min("src").alias("dst"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = contacts.join(prepare_for_skew_join(shared_contacts), contact_keys).filter(
        col("src") != col("dst")
    )
    labels = connected_components(materialize(edges.select("src", "dst")))
    members = labels.withColumnRenamed("node", "user_id")
    groups = (
        members.join(users, "user_id")
        .groupBy("label")
        .agg(
            min_by("user_id", struct("created_at", "user_id")).alias("main_user_id"),
            count("*").alias("group_size"),
        )
    )
    return members.join(prepare_for_skew_join(groups), "label").drop("label")


def run_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a normalized email or phone number."""
    return duplicate_accounts(read_table(spark, data_dir, "users"))
