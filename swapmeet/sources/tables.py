"""Reads tables, feeds and change logs stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmeet.model import READ_SCHEMAS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with its declared schema, without schema inference."""
    return spark.read.schema(READ_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five stored tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in TABLES}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five feeds, keyed by target table name."""
    return {
        name: read_table(spark, data_dir, table.feed) for name, table in TABLES.items()
    }
