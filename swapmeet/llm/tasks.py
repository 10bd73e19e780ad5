"""Helpers for running Python functions on bounded-size Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_SIZE = 4 * 2**20
ROWS_PER_BATCH = 1024


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size object along with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles to its value. A plain broadcast would pickle the class by name."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_SIZE` bytes or list elements in the last column.

    Rows are never split, so a slice can exceed the limit by at most one row.
    """
    for batch in batches:
        if batch.num_rows:
            offsets = get_offsets(batch.columns[-1])[:-1]
            split_points = (
                np.flatnonzero(np.diff((offsets - offsets[0]) // SLICE_SIZE)) + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, followed by the end offset of the last."""
    dtype = values.type
    is_large = pa.types.is_large_string(dtype) or pa.types.is_large_binary(dtype)
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1]


def map_column(
    rows: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_col: Column,
    function: Callable[[pa.Array], Iterable],
    output_ddl: str,
) -> DataFrame:
    """Apply `function` to `input_col`, returning `passthrough_cols` plus the `output_ddl` columns.

    `function` receives a slice of strings or lists and returns one sequence per new column.
    """
    selected = rows.select(*passthrough_cols, input_col)
    schema = StructType([*selected.schema[:-1], *StructType.fromDDL(output_ddl)])
    names = schema.names
    dtypes = to_arrow_schema(StructType.fromDDL(output_ddl)).types

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            outputs = [
                pa.array(column, dtype)
                for column, dtype in zip(function(values), dtypes)
            ]
            yield pa.record_batch([*passthrough, *outputs], names=names)

    return selected.toDF(
        *[f"_{i}" for i in range(len(passthrough_cols) + 1)]
    ).mapInArrow(map_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group of rows. The caller must keep group sizes bounded.

    Unlike `applyInArrow`, this sends many groups per batch, which matters when most are small.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, batch.num_rows, ROWS_PER_BATCH)
            for record in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        results = (
            function(list(group)) for _, group in groupby(records, itemgetter(*keys))
        )
        for output_rows in batched(chain.from_iterable(results), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )
