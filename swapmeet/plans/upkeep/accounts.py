"""Jobs that merge or erase accounts while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    lpad,
    nvl2,
    regexp_extract,
    when,
)

from swapmeet.functions.columns import union_by_name
from swapmeet.functions.dates import start_of_day
from swapmeet.functions.statuses import has_status
from swapmeet.operators.joins import prepare_for_skew_join
from swapmeet.operators.scans import running_count, scan
from swapmeet.plans.network.accounts import duplicate_accounts
from swapmeet.session import run_in_parallel
from swapmeet.sources.outputs import publish
from swapmeet.sources.scratch import materialize, new_folder
from swapmeet.sources.tables import read_table

DORMANT_BEFORE = date(2024, 1, 1)
OPEN_STATUSES = ("pending", "paid", "shipped")

# Foreign keys to users, by table, each mapped to the name of its count column in the output.
USER_FOREIGN_KEYS = {
    "products": {"seller_id": "listings"},
    "purchases": {"buyer_id": "purchases_made", "seller_id": "orders_received"},
    "reviews": {"reviewer_id": "reviews_written", "reviewed_id": "reviews_received"},
}

# An anonymized phone is "x" plus a nine-digit base-36 serial number. The email appends the domain.
ERASED_NAME = "ERASED"
ERASED_DOMAIN = "@erased.invalid"
_PSEUDONYM_PATTERN = r"\Ax([0-9A-Z]{9})"

Frames = Mapping[str, DataFrame]


def merge_duplicate_accounts(tables: Frames, output_dir: str) -> DataFrame:
    """Merge duplicates into their main account, publish the tables and return a per-user summary.

    A group whose members have traded with each other is `blocked` and left unmerged, since a
    purchase would end up with the same buyer and seller. `merged_accounts` records the ID mapping.
    """
    groups = materialize(_find_merge_groups(tables["users"], tables["purchases"]))
    id_mapping = groups.filter("NOT blocked AND user_id != main_user_id").drop(
        "blocked"
    )
    outputs = {
        "merged_accounts": id_mapping,
        "users": tables["users"].join(id_mapping, "user_id", "left_anti"),
        **{
            name: _remap_user_ids(tables[name], name, id_mapping)
            for name in USER_FOREIGN_KEYS
        },
    }
    jobs = [
        partial(publish, df, f"{output_dir}/{name}") for name, df in outputs.items()
    ]
    published = dict(zip(outputs, run_in_parallel(groups.sparkSession, jobs)))

    account_roles = {
        "users": {"user_id": "accounts"},
        "merged_accounts": {"main_user_id": "accounts"},
    }
    user_refs = union_by_name(
        published[name].select(col(column).alias("user_id"), lit(role).alias("role"))
        for name, columns in (account_roles | USER_FOREIGN_KEYS).items()
        for column, role in columns.items()
    )
    activity_roles = [
        role for columns in USER_FOREIGN_KEYS.values() for role in columns.values()
    ]
    counts = [
        count_if(col("role") == role).alias(role)
        for role in ("accounts", *activity_roles)
    ]
    return (
        user_refs.groupBy("user_id")
        .agg(*counts)
        .join(published["users"], "user_id", "left_semi")
        .join(groups, "user_id", "left")
        .fillna({"blocked": False})
        .select("user_id", "accounts", "blocked", *activity_roles)
    )


def erase_dormant_accounts(
    tables: Frames, output_dir: str, cutoff: date = DORMANT_BEFORE
) -> DataFrame:
    """Publish users with dormant accounts' PII removed, and return the action taken per user.

    An account is dormant if it has no activity since `cutoff`, no active listing and no open
    purchase. It is deleted if no row references it. Otherwise it is anonymized using a serial
    number that is not derived from its original contact details.
    """
    users = tables["users"]
    actions = materialize(_get_retention_actions(tables, cutoff))
    pseudonyms = _assign_pseudonyms(
        actions.filter("action = 'anonymized'").select("user_id"), users
    )
    masked_columns = {
        "name": nvl2("pseudonym", lit(ERASED_NAME), "name"),
        "email": coalesce(concat("pseudonym", lit(ERASED_DOMAIN)), "email"),
        "phone": coalesce("pseudonym", "phone"),
    }
    retained_users = users.join(
        actions.filter("action = 'deleted'"), "user_id", "left_anti"
    )
    masked_users = retained_users.join(pseudonyms, "user_id", "left").withColumns(
        masked_columns
    )
    published = publish(masked_users.select(*users.columns), f"{output_dir}/users")
    return actions.join(published.select("user_id", *masked_columns), "user_id", "left")


def _find_merge_groups(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each account in a duplicate group, with its `main_user_id` and `blocked` flag."""
    groups = materialize(duplicate_accounts(users).select("user_id", "main_user_id"))
    blocked = (
        purchases.join(groups.toDF("buyer_id", "main_user_id"), "buyer_id")
        .join(groups.toDF("seller_id", "main_user_id"), ["seller_id", "main_user_id"])
        .select("main_user_id", lit(True).alias("blocked"))
        .distinct()
    )
    flagged = groups.join(
        prepare_for_skew_join(blocked), "main_user_id", "left"
    ).fillna({"blocked": False})
    return flagged.select("user_id", "main_user_id", "blocked")


def _remap_user_ids(df: DataFrame, table_name: str, id_mapping: DataFrame) -> DataFrame:
    for column in USER_FOREIGN_KEYS[table_name]:
        joined = df.join(id_mapping.toDF(column, "main_user_id"), column, "left")
        df = joined.withColumn(column, coalesce("main_user_id", column)).select(
            *df.columns
        )
    return df


def _get_retention_actions(tables: Frames, cutoff: date) -> DataFrame:
    """Return `last_active_at` and the retention `action` for each user."""
    created_at = col("created_at")
    false_lit = lit(False)
    is_open = col("status").isin(*OPEN_STATUSES)
    user_refs = [
        tables["products"].select("seller_id", created_at, has_status("active")),
        tables["purchases"].select(
            explode(array("buyer_id", "seller_id")), created_at, is_open
        ),
        tables["reviews"].select("reviewer_id", created_at, false_lit),
        tables["reviews"].select("reviewed_id", lit(None), false_lit),
    ]
    activity = (
        union_by_name(df.toDF("user_id", "time", "busy") for df in user_refs)
        .groupBy("user_id")
        .agg(F.max("time").alias("time"), bool_or("busy").alias("busy"))
    )
    last_active = greatest("created_at", "updated_at", "time")
    action = (
        when((last_active >= start_of_day(cutoff)) | col("busy"), "kept")
        .when(isnull("busy"), "deleted")
        .otherwise("anonymized")
    )
    joined = tables["users"].join(activity, "user_id", "left")
    return joined.select(
        "user_id", last_active.alias("last_active_at"), action.alias("action")
    )


def _assign_pseudonyms(user_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Assign sequential pseudonyms to `user_ids`, skipping any that prefix a stored contact."""
    digits = regexp_extract("contact", _PSEUDONYM_PATTERN, 1)
    contacts = users.select(explode(array("email", "phone")).alias("contact"))
    used_serials = contacts.filter(digits != "").select(
        conv(digits, 36, 10).cast("long").alias("id")
    )
    used_serials = materialize(used_serials.distinct())
    serials = users.sparkSession.range(user_ids.count() + used_serials.count())
    free_serials = scan(
        serials.join(used_serials, "id", "left_anti"), [], ["id"], place=running_count()
    )
    pseudonym = concat(lit("x"), lpad(conv(col("id").cast("string"), 10, 36), 9, "0"))
    ranked_users = scan(user_ids, [], ["user_id"], place=running_count())
    return ranked_users.join(free_serials, "place").select(
        "user_id", pseudonym.alias("pseudonym")
    )


def _read(spark: SparkSession, data_dir: str) -> Frames:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("users", *USER_FOREIGN_KEYS)
    }


def run_merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge duplicate accounts and remap the user IDs in listings, purchases and reviews."""
    return merge_duplicate_accounts(
        _read(spark, data_dir), work_dir or new_folder(spark, "upkeep")
    )


def run_erase_dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = DORMANT_BEFORE,
) -> DataFrame:
    """Delete unreferenced dormant accounts and anonymize the remaining dormant ones."""
    output_dir = work_dir or new_folder(spark, "upkeep")
    return erase_dormant_accounts(_read(spark, data_dir), output_dir, cutoff)
