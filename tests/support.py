"""Helpers to build test tables and compare results. All people and contact details are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swapmeet.model import SCHEMAS

START = "2024-01-01"


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def user(user_id, **values):
    contact = {"email": f"u{user_id}@example.com", "phone": f"{user_id % 10**10:010d}"}
    profile = {"name": f"User {user_id}", "rating": "4.0", "created_at": START}
    return {"user_id": user_id, **contact, **profile, **values}


def product(product_id, seller_id=1, **values):
    attributes = {
        "category": "coins",
        "title": f"P{product_id}",
        "price": "10",
        "condition": "good",
    }
    state = {
        "status": "active",
        "created_at": START,
        "valid_from": START,
        "is_current": True,
    }
    return {
        "product_id": product_id,
        "seller_id": seller_id,
        **attributes,
        **state,
        **values,
    }


def purchase(purchase_id, product_id=1, buyer_id=2, seller_id=1, **values):
    foreign_keys = {
        "product_id": product_id,
        "buyer_id": buyer_id,
        "seller_id": seller_id,
    }
    defaults = {"amount": "10", "status": "delivered", "created_at": START}
    return {"purchase_id": purchase_id, **foreign_keys, **defaults, **values}


def payment(payment_id, purchase_id=1, **values):
    defaults = {
        "amount": "10",
        "method": "card",
        "status": "completed",
        "created_at": START,
    }
    return {"payment_id": payment_id, "purchase_id": purchase_id, **defaults, **values}


def review(review_id, purchase_id=1, reviewer_id=2, reviewed_id=1, **values):
    foreign_keys = {
        "purchase_id": purchase_id,
        "reviewer_id": reviewer_id,
        "reviewed_id": reviewed_id,
    }
    return {
        "review_id": review_id,
        **foreign_keys,
        "rating": 5,
        "created_at": START,
        **values,
    }


def line(line_id, batch_id, **values):
    """Build a feed record with `created_at` set to the DEFAULT placeholder."""
    metadata = {"line_id": line_id, "batch_id": batch_id, "received_at": "2025-01-10"}
    return {**metadata, "created_at": "DEFAULT", **values}


def change(change_id, changed_at, **values):
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at,
        **values,
    }


def arrow_table(table_name, rows):
    """Build an Arrow table with the schema of `table_name`. Decimals and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def cast_value(value, data_type):
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return parse_timestamp(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    columns = {
        field.name: [cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema)


def frame(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def make_long_df(spark, column_names, rows):
    """Build a DataFrame of LongType columns from tuples."""
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


def write_data(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def collect_multiset(df):
    return Counter(collect_rows(df))


def collect_as_text(df):
    """Collect rows in order as comma-separated strings, with nulls blank and midnight times omitted."""
    return [
        ",".join(
            "" if value is None else str(value).removesuffix(" 00:00:00")
            for value in row
        )
        for row in collect_rows(df)
    ]


def run_duckdb_query(data_dir, query, **dataframes):
    """Run SQL in DuckDB over the tables in `data_dir` and any DataFrames passed by name."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection.execute(query)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
