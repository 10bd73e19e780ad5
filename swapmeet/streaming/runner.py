"""File stream sources and micro-batch processing utilities."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import DataStreamWriter

from swapmeet.functions.columns import union_by_name
from swapmeet.model import READ_SCHEMAS
from swapmeet.operators.joins import (
    BROADCAST_ROWS,
    filter_by_keys,
    force_shuffle_join,
    prepare_for_skew_join,
)
from swapmeet.sources.outputs import AppendOnlyLog
from swapmeet.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
REPLAY_FILE_ROWS = 100_000
MAX_FILES_PER_BATCH = 1_000

MAX_RANGES = 16
CELL_BITS = 8
NUM_SALTS = 16


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema for `name`.

    Overrides `maxFileAge`: by default Spark skips files over a week older than the newest one seen.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(READ_SCHEMAS[name]).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of `batches` or more micro-batches, e.g. for a backfill.

    A table stored as a directory is read in place, so later runs pick up newly added files.
    A file cannot span micro-batches, so a single-file table is first split into several files in
    `work_dir`. The split runs only once and leaves the rows unchanged.
    """
    folder = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if any(file.endswith(f"/{name}.parquet") for file in df.inputFiles()):
        landing = AppendOnlyLog(spark, f"{work_dir}/landing/{name}", READ_SCHEMAS[name])
        rows_per_file = min(math.ceil(df.count() / batches), REPLAY_FILE_ROWS)
        landing.write(0, df, maxRecordsPerFile=rows_per_file)
        folder, df = landing.folder(0), landing.read()
    files_per_batch = max(round(len(df.inputFiles()) / batches), 1)
    return read_stream(spark, folder, name, min(files_per_batch, MAX_FILES_PER_BATCH))


def for_each_batch(
    stream: DataFrame, work_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows and ID to `process_batch`.

    Spark commits streaming state as the rows are computed. For a stateful query, `process_batch`
    must therefore consume the whole batch, even on a replay whose writes it skips.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{work_dir}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchKeyFilter:
    """Filters the tables joined to a micro-batch by the batch's values of the join key."""

    def __init__(self, batch_df: DataFrame, key: str):
        self._key = key
        self._keys = batch_df.select(key).dropna().distinct()
        # Group a large batch's keys into progressively wider bins until they fit BROADCAST_ROWS.
        for shift_bits in range(0, 64, CELL_BITS):
            bins = self._keys.select(shiftright(key, shift_bits).alias(key)).distinct()
            bins = bins.limit(BROADCAST_ROWS + 1).toArrow()
            if bins.num_rows <= BROADCAST_ROWS:
                break
        self._few = (
            None
            if shift_bits
            else batch_df.sparkSession.createDataFrame(bins, self._keys.schema)
        )
        self.ranges = _covering_ranges(np.sort(bins[key].to_numpy()), shift_bits)

    def around(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to a few key ranges that cover all of the batch's keys.

        The range predicates are pushed down, so a scan of a key-sorted table skips the files and
        pages between them. A very old key costs one extra page, not a scan of all later history.
        """
        predicates = [
            expr(f"{self._key} BETWEEN {low}L AND {high}L") for low, high in self.ranges
        ]
        return rows.filter(reduce(or_, predicates, lit(False)))

    def only(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Filter `rows` to the keys in the batch. A hot key's rows must differ in `salt_cols`."""
        rows = self.around(rows)
        if self._few is not None:
            return rows.join(broadcast(self._few), self._key, "left_semi")
        if not salt_cols:
            return filter_by_keys(
                rows, force_shuffle_join(prepare_for_skew_join(self._keys)), [self._key]
            )
        salted_df = rows.withColumn("salt", pmod(F.hash(*salt_cols), NUM_SALTS))
        salted_keys = force_shuffle_join(self._with_salts_of(salted_df))
        return filter_by_keys(salted_df, salted_keys, [self._key, "salt"]).drop("salt")

    def _with_salts_of(self, salted_df: DataFrame) -> DataFrame:
        """Pair each batch key with every `salt` its rows use. Only hot keys use all salts."""
        salt_masks = salted_df.select(
            self._key, expr("shiftleft(1L, salt)").alias("salts")
        )
        return (
            union_by_name([salt_masks, self._keys.withColumn("touched", lit(True))])
            .groupBy(self._key)
            .agg(bit_or("salts").alias("salts"), bool_or("touched").alias("touched"))
            .filter("touched")
            .withColumn("salt", explode(lit(list(range(NUM_SALTS)))))
            .filter(bit_get("salts", "salt") == 1)
            .select(self._key, "salt")
        )


def _covering_ranges(bins: np.ndarray, shift_bits: int) -> list[tuple[int, int]]:
    """Return key ranges that cover `bins` (sorted ascending), split at the widest gaps."""
    gaps = np.diff(bins.astype(np.float64))
    widest_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_RANGES - 1]
    runs = np.split(bins, np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1]) + 1)
    return [
        (int(run[0]) << shift_bits, ((int(run[-1]) + 1) << shift_bits) - 1)
        for run in runs
        if len(run)
    ]
