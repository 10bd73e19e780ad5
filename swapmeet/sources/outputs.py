"""Job outputs with atomic, idempotent writes, so jobs can be interrupted or retried.

An output is a directory of numbered Parquet directories. Each is written once and is committed
only when Spark writes its `_SUCCESS` marker, so readers never see partial writes, and repeating
a committed write number is a no-op. Nothing is overwritten or deleted: expiring old directories
is left to the storage retention policy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from swapmeet.jvm import glob

# Some clusters disable the `_SUCCESS` marker, so each write enables it explicitly.
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

DataFrameFilter = Callable[[DataFrame], DataFrame]


class AppendOnlyLog:
    """An append-only output, whose writes are numbered by load or by micro-batch."""

    # Later writes are sharded into subdirectories, so a lookup never lists the full history.
    WRITES_PER_SHELF = 1000

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = None if schema is None else _as_schema(schema)

    def next_number(self) -> int:
        shard_dirs = sorted(glob(self.spark, f"{self.path}/from-*"), reverse=True)
        non_empty_shards = filter(None, map(self._folders, [*shard_dirs, self.path]))
        return max(next(non_empty_shards, [-1])) + 1

    def folder(self, number: int) -> str | None:
        """Return the directory of the given write, or None if it is not committed."""
        return self._folders(self._shelf(number), f"{number:08d}").get(number)

    def new_folder(self, number: int) -> str:
        """Return a unique path for a new attempt at the given write."""
        return f"{self._shelf(number)}/{number:08d}-{uuid4().hex}"

    def write(self, number: int, rows: DataFrame, **options: str | int) -> None:
        if self.folder(number) is None:
            writer = rows.write.option(MARK_SUCCESS, True).options(**options)
            writer.parquet(self.new_folder(number))

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the committed writes with the given numbers, or all of them by default."""
        if numbers is None:
            shard_dirs = (self.path, f"{self.path}/from-*")
            write_dirs = [
                write_dir
                for shard_dir in shard_dirs
                for write_dir in self._folders(shard_dir).values()
            ]
        else:
            write_dirs = list(filter(None, map(self.folder, numbers)))
        if self.schema is None:
            if not write_dirs:
                raise FileNotFoundError(f"No finished write in {self.path}")
            return self.spark.read.parquet(*write_dirs)
        if not write_dirs:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(*write_dirs)

    def _shelf(self, number: int) -> str:
        shard_start = number - number % self.WRITES_PER_SHELF
        return f"{self.path}/from-{shard_start:012d}" if shard_start > 0 else self.path

    def _folders(self, shard_dir: str, pattern: str = "[0-9]*") -> dict[int, str]:
        markers = glob(self.spark, f"{shard_dir}/{pattern}-*/_SUCCESS")
        write_dirs = [posixpath.dirname(marker) for marker in markers]
        return {
            int(posixpath.basename(write_dir).split("-")[0]): write_dir
            for write_dir in write_dirs
        }


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as the next version of the output at `path`, and return that version.

    The previous version stays readable throughout, so `rows` may be derived from it.
    """
    versions = AppendOnlyLog(rows.sparkSession, path, rows.schema)
    number = versions.next_number()
    versions.write(number, rows)
    return versions.read([number])


def publish_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the output at `path`, computing and publishing it only if it does not exist."""
    if AppendOnlyLog(spark, path).next_number():
        return read_published(spark, path)
    return publish(compute(), path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that `publish` committed at `path`."""
    versions = AppendOnlyLog(spark, path)
    return versions.read([versions.next_number() - 1])


class RollingLog:
    """A log of consecutively numbered writes, with tiered compaction for long-running streams.

    Every `FAN_IN`-th write compacts the writes since the last compaction, every `FAN_IN`-th
    compaction merges those in turn, and so on. Read and write amplification both grow
    logarithmically with the number of writes. Rows keep their `write_number`. They are clustered
    by `sort_columns`, so a filter on the first sort column can skip most of the data.
    """

    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_columns: Sequence[str] = (),
        compact: DataFrameFilter = lambda rows: rows,
    ):
        self.writes = AppendOnlyLog(
            spark, path, _as_schema(schema).add("write_number", "long")
        )
        self._order = sort_columns
        self._condense = compact

    def append(self, number: int, rows: DataFrame) -> None:
        typed_columns = [
            col(field.name).cast(field.dataType) for field in self.writes.schema
        ]
        rows = rows.withColumn("write_number", lit(number)).select(*typed_columns)
        writes_to_compact = set(self.holding(number - 1)) - set(self.holding(number))
        if writes_to_compact:
            rows = self._condense(rows.union(self.writes.read(writes_to_compact)))
        if self._order:
            # Range-partition only large writes: compactions and the first, which may be a backfill.
            rows = (
                rows.repartitionByRange(*self._order)
                if writes_to_compact or not number
                else rows
            )
            rows = rows.sortWithinPartitions(*self._order)
        self.writes.write(number, rows)

    def read(self, last_write: int) -> DataFrame:
        """Read all writes up to and including `last_write`."""
        return self.writes.read(self.holding(last_write))

    def added(self, number: int) -> DataFrame:
        """Return the rows added by the given write."""
        return self.writes.read([number]).filter(col("write_number") == number)

    def holding(self, last_write: int) -> list[int]:
        """Return the numbers of the directories that cover all writes through `last_write`."""
        numbers, span = [], 1
        while last_write >= 0:
            while (last_write + 1) % (span * self.FAN_IN) == 0:
                span *= self.FAN_IN
            numbers.append(last_write)
            last_write -= span
        return numbers


class KeyedOutput:
    """An output that supports upserts and deletes, with last-write-wins semantics per key.

    A merge writes only the changed rows. Write numbers must be consecutive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        schema = _as_schema(schema)
        self.columns = list(schema.names)
        self.key = list(key)
        log_schema = schema.add("deleted", "boolean")
        self._log = RollingLog(spark, path, log_schema, self.key, self._latest)

    def next_number(self) -> int:
        return self._log.writes.next_number()

    def read(
        self,
        last_write: int | None = None,
        key_filter: DataFrameFilter = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of `last_write`, which defaults to the latest write.

        `key_filter` filters the stored rows on key columns before they are deduplicated.
        """
        last_write = self.next_number() - 1 if last_write is None else last_write
        rows = key_filter(self._log.read(last_write))
        if len(self._log.holding(last_write)) > 1:
            rows = self._latest(rows)
        return rows.filter(~col("deleted")).select(*self.columns)

    def merge(self, number: int, changes: DataFrame) -> None:
        """Apply one change per key: a delete if its `deleted` column is true, else an upsert."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        self._log.append(number, changes)

    def replace(self, number: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows `old` with `new`, writing only the differences."""

        def pack_values(rows: DataFrame, alias: str) -> DataFrame:
            return rows.select(*self.key, struct(*value_columns).alias(alias))

        value_columns = [name for name in self.columns if name not in self.key]
        joined = pack_values(old, "old").join(pack_values(new, "new"), self.key, "full")
        changes = joined.filter(~col("old").eqNullSafe(col("new")))
        self.merge(
            number, changes.select(*self.key, "new.*", isnull("new").alias("deleted"))
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.key]
        latest_values = [
            max_by(name, "write_number").alias(name) for name in value_columns
        ]
        return rows.groupBy(*self.key).agg(*latest_values)


def _as_schema(schema: StructType | str) -> StructType:
    """Return a new `StructType`, so fields can be added without mutating the input."""
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )
