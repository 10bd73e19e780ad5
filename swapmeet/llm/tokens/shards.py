"""Writes a corpus's token ids as seekable Zstandard files, and reads documents back from them.

Executors write shards directly, using unique file names for each task attempt. A shard becomes
visible only once it is listed in the manifest, which Spark commits last, so readers never see
orphan files from failed or retried tasks. Writing to the same folder again publishes a new version.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array

from swapmeet.jvm import as_uri
from swapmeet.llm.columns import sanitize_text
from swapmeet.llm.tasks import SLICE_SIZE, get_offsets, share, slice_batches
from swapmeet.llm.tokens.encoding import Encoder
from swapmeet.llm.tokens.frames import FrameReader, FrameWriter
from swapmeet.llm.tokens.words import to_list_array
from swapmeet.operators.scans import running_sum, scan
from swapmeet.session import shuffle_partitions
from swapmeet.sources.outputs import AppendOnlyLog, publish, read_published
from swapmeet.sources.scratch import materialize

TOKENS_PER_SHARD = 2**28
DOCUMENTS_PER_SHARD = 2**19

_INDEX_SCHEMA = "doc_id long, n_tokens long, file string, frame long"

# Builds output columns from the token ids of a batch of documents.
_DescribeFn = Callable[[list[np.ndarray]], list]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Write each text's token ids followed by `end_id`, in `doc_id` order, and return the manifest.

    The manifest has each shard's `file`, `n_documents`, `n_tokens` and `start` (its global token
    offset). `folder` must be on a file system that executors can access through Arrow.

    A null or empty text is written as just `end_id`, and a text is never split across shards.
    Rows with a null `doc_id` sort first. Rows with a duplicate `doc_id` are all written, ordered
    by text. Empty input produces no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    shared_encoder = share(spark, encoder)
    uri = as_uri(spark, f"{folder}/shards")

    def tokenize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in slice_batches(batches):
            id_lists = shared_encoder.value.encode(batch["text"])
            ids = id_lists.values.to_numpy()
            spans = pairwise(get_offsets(id_lists).tolist())
            for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), spans):
                yield doc_id, np.append(ids[start:end], end_id)

    index_df = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_shards(
                tokenize(batches), uri, id_bytes, shard_tokens
            ),
            _INDEX_SCHEMA,
        )
    )
    index_log = AppendOnlyLog(spark, f"{folder}/index", _INDEX_SCHEMA)
    version = index_log.next_number()
    index_log.write(version, index_df)

    aggregations = count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    shards = materialize(index_log.read([version]).groupBy("file").agg(*aggregations))
    cumulative_df = scan(shards, [], ["file"], end=running_sum("n_tokens"))
    manifest_columns = {"start": col("end") - col("n_tokens"), "edition": lit(version)}
    return publish(
        cumulative_df.withColumns(manifest_columns).drop("end"), f"{folder}/manifest"
    )


def read_token_shards(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return (`doc_id`, `start`, `ids`) for all documents, or those whose `doc_id` is in `wanted`.

    `start` is the document's global token offset. Only the shards and frames of the requested
    documents are read, and each frame's checksum is verified. Null and unknown ids in `wanted`
    match nothing, and duplicate ids do not duplicate the output.
    """

    def build_ids_column(ids: list[np.ndarray]) -> list[pa.Array]:
        return [
            to_list_array(
                np.cumsum([0, *map(len, ids)]), np.hstack(ids).astype(np.int32)
            )
        ]

    return _read(spark, folder, wanted, build_ids_column, "ids array<int>")


def digest_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back and return its `start`, `n_tokens` and `ids_crc32`.

    The CRC covers the ids as little-endian 32-bit integers, so it can be compared with that of a
    copy in any other format. The ids themselves never leave the reading process.
    """

    def compute_digests(ids: list[np.ndarray]) -> list[list[int]]:
        return [
            list(map(len, ids)),
            [zlib.crc32(token_ids.astype("<u4")) for token_ids in ids],
        ]

    return _read(spark, folder, None, compute_digests, "n_tokens long, ids_crc32 long")


def _read(
    spark: SparkSession,
    folder: str,
    wanted: DataFrame | None,
    describe: _DescribeFn,
    added: str,
) -> DataFrame:
    shards = read_published(spark, f"{folder}/manifest")
    if wanted is not None:
        versions = [shard["edition"] for shard in shards.head(1)]
        index_df = AppendOnlyLog(spark, f"{folder}/index", _INDEX_SCHEMA).read(versions)
        matched_df = index_df.join(wanted.select("doc_id"), "doc_id", "left_semi")
        frames = sort_array(collect_list("frame")).alias("frames")
        shards = shards.join(matched_df.groupBy("file").agg(frames), "file")
    uri = as_uri(spark, f"{folder}/shards")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, describe)

    # Manifest rows are small but each represents a whole file, so set the partition count
    # explicitly to parallelize the reads.
    repartitioned_df = shards.repartition(shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(
        read_partition, f"doc_id long, start long, {added}"
    )


def _write_shards(
    documents: Iterator[tuple[int | None, np.ndarray]],
    uri: str,
    id_bytes: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents to shards whose names sort in write order, yielding index rows."""
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    for shard_number, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():08d}-{shard_number:06d}-{uuid4().hex}.zst"
        with file_system.open_output_stream(f"{folder}/{name}", None, 2**20) as file:
            writer, n_tokens = FrameWriter(file, id_bytes), 0
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                n_tokens += len(ids)
                if (
                    n_tokens >= shard_tokens
                    or len(writer.doc_ids) >= DOCUMENTS_PER_SHARD
                ):
                    break
            writer.finish()
        n_docs = len(writer.doc_ids)
        index = {
            "n_tokens": writer.lengths,
            "file": [name] * n_docs,
            "frame": np.arange(n_docs),
        }
        yield pa.record_batch({"doc_id": pa.array(writer.doc_ids, pa.int64()), **index})


def _read_shard(
    uri: str, shard: dict, describe: _DescribeFn
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{folder}/{shard['file']}") as file:
        reader = FrameReader(file)
        frames = np.array(shard.get("frames", range(len(reader.doc_ids))))
        split_indices = np.flatnonzero(np.diff(reader.starts[frames] // SLICE_SIZE)) + 1
        for batch_frames in np.split(frames, split_indices):
            columns = [
                pa.array([reader.doc_ids[frame] for frame in batch_frames], pa.int64()),
                shard["start"] + reader.starts[batch_frames],
                *describe([reader.ids(frame) for frame in batch_frames]),
            ]
            yield pa.record_batch(columns, names=list(map(str, range(len(columns)))))
