import io
import zlib

import numpy as np
import pytest
import zstandard

from swapmeet.llm.jobs import read_corpus, run_token_shards
from swapmeet.llm.tokens import shards
from swapmeet.llm.tokens.frames import FrameReader, FrameWriter
from swapmeet.llm.tokens.shards import read_token_shards, write_token_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def in_order(rows, library_ids):
    expected, offset = [], 0
    for doc_id, text in rows:
        expected.append((doc_id, offset, library_ids(text) + [0]))
        offset += len(expected[-1][2])
    return expected


def small_file():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, id_bytes=4)
    writer.add(7, np.array([70_000, 123_456, 999_999]))
    writer.add(9, np.array([5]))
    writer.finish()
    return bytearray(buffer.getvalue())


def test_shards_store_reference_token_ids_in_order_as_standard_zstd(
    spark, library_ids, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *[generate_text(seed, 30) for seed in range(200)],
    ]
    ids = [(-1) ** i * i * 2**33 for i in range(len(texts))]
    output_dir = tmp_path / "with space"
    manifest = write_token_shards(
        documents(spark, texts, ids), str(output_dir), shard_tokens=500
    )
    expected = in_order(sorted(zip(ids, texts)), library_ids)
    assert sorted(collect_rows(read_token_shards(spark, str(output_dir)))) == expected

    shard_paths = [
        output_dir / "shards" / row.file for row in manifest.orderBy("start").collect()
    ]
    compressed = b"".join(path.read_bytes() for path in shard_paths)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shard_paths) > 30
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        i for *_, token_ids in expected for i in token_ids
    ]

    lookup_df = spark.createDataFrame(
        [(ids[3],), (ids[3],), (ids[50],), (1,), (None,)], "doc_id long"
    )
    actual = sorted(collect_rows(read_token_shards(spark, str(output_dir), lookup_df)))
    assert actual == [row for row in expected if row[0] in (ids[3], ids[50])]


def test_failed_write_preserves_previous_version_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def failing_publish(*_):
        raise OSError("made-up failure")

    def read_doc_ids():
        return sorted(
            row.doc_id for row in read_token_shards(spark, str(tmp_path)).collect()
        )

    write_token_shards(documents(spark, ["a"]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(shards, "publish", failing_publish)
        write_token_shards(documents(spark, ["a", "b"]), str(tmp_path))
    assert read_doc_ids() == [0]
    write_token_shards(documents(spark, ["a", "b"]), str(tmp_path))
    assert read_doc_ids() == [0, 1]


def test_corrupt_frame_fails_checksum_without_affecting_other_frames():
    content = small_file()
    # Simulate corruption by flipping one bit in the first document's token IDs.
    content[12] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert reader.doc_ids == [7, 9] and reader.ids(1).tolist() == [5]
    with pytest.raises(ValueError, match="checksum"):
        reader.ids(0)


@pytest.mark.parametrize("part", [slice(0, -1), slice(1, None), slice(-3, None)])
def test_truncated_file_is_rejected(part):
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(small_file()[part]))


def test_handles_edge_case_inputs_orphan_files_and_overwrites(
    spark, library_ids, tmp_path
):
    rows = [(None, "nameless"), (1, "a"), (1, "a"), (1, "b"), (2, None)]
    ids, texts = zip(*reversed(rows))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "start", "file", "ids"
    )
    write_token_shards(docs, str(tmp_path))
    (tmp_path / "shards" / "00000000-000000-of-a-lost-task.zst").write_bytes(b"half")
    tokens_df = read_token_shards(spark, str(tmp_path)).orderBy("start")
    assert collect_rows(tokens_df) == in_order(rows, library_ids)

    assert write_token_shards(docs.limit(0), str(tmp_path)).count() == 0
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    assert read_token_shards(spark, str(tmp_path), docs).count() == 0


def test_job_reports_offsets_token_counts_and_checksums(spark, library_ids, sample_dir):
    rows = sorted(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    assert sorted(collect_rows(run_token_shards(spark, sample_dir))) == [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in in_order(rows, library_ids)
    ]
