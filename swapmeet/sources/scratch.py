"""Materializes intermediate results in the cluster's shared checkpoint directory.

Results that are reused or built on iteratively are written there as Parquet. This truncates
their lineage, protects against executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from swapmeet.jvm import delete_directory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()

# Paths written by `materialize` in this process, keyed by the DataFrame it returned.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where it is unset, a session on one machine gets a temporary folder that lasts as long as
    the process. On a cluster no local folder would be shared, so there it is an error.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if not sc.getCheckpointDir():
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            temp_dir = tempfile.mkdtemp(prefix="swapmeet-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path. An application's paths share a parent so they can expire together."""
    app_id = spark.conf.get("spark.app.id")
    return f"{get_checkpoint_dir(spark)}/swapmeet-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet, and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete the files that `materialize` wrote for these DataFrames. They must not be read again.

    Other DataFrames are ignored, so only directories materialized by this process are deleted.
    """
    for df in frames:
        if path := _materialized_paths.pop(df, None):
            delete_directory(df.sparkSession, path)


def materialize_and_release(rows: DataFrame, *previous_frames: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the DataFrames it was derived from."""
    materialized = materialize(rows)
    release(*previous_frames)
    return materialized
