"""Positioned reads: the bytes of requested ranges of stored files, and their XOR checksums.

A manifest names the ranges (``range_id, path, byte_offset, byte_length``).
Each range is cut into chunks of at most ``chunk_bytes``, the chunks are
spread over tasks by a shuffle of the (tiny) chunk descriptors, and each
task seeks to its chunks and reads only those bytes, so a range of a file
over 2 GiB, or one huge range, is read in parallel and never held whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_SCHEMA = "range_id bigint, piece bigint, path string, piece_offset bigint, content binary"
# Bytes handed on at once.
BATCH_BYTES = 8 << 20


def resolve(location: str):
    """The Arrow file system and inner path for a plain path, ``file:`` path or URI."""
    import pyarrow.fs as pafs

    if location.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    if "://" in location:
        return pafs.FileSystem.from_uri(location)
    return pafs.LocalFileSystem(), location


def _open(location: str):
    fs, inner = resolve(location)
    return fs.open_input_file(inner)


def _chunks(manifest: DataFrame, chunk_bytes: int) -> DataFrame:
    """The readable ranges cut into chunks: range_id, path, chunk (from 0), chunk_offset, chunk_length."""
    length = F.greatest(F.coalesce(F.col("byte_length").cast("bigint"), F.lit(0)), F.lit(0))
    count = F.greatest(F.ceil(length / F.lit(chunk_bytes)), F.lit(1))
    readable = manifest.where((F.col("byte_offset") >= 0) & F.col("path").isNotNull())
    cut = readable.select("range_id", "path", "byte_offset", length.alias("len"), F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("chunk"))
    start = F.col("chunk") * chunk_bytes
    chunks = cut.select(
        "range_id", "path", "chunk", (F.col("byte_offset") + start).alias("chunk_offset"),
        F.least(F.lit(chunk_bytes).cast("bigint"), F.col("len") - start).alias("chunk_length"))
    # Spread evenly, so one huge range is read by many tasks.
    return chunks.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "range_id", "chunk_offset")


def _read_chunks(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[tuple[dict, bytes | None]]:
    """Each chunk with its bytes, cut at the end of the file; None where no file exists. One file is open at a time."""
    location, file = None, None
    try:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            if root + chunk["path"] != location:
                if file:
                    file.close()
                location, file = root + chunk["path"], None
                try:
                    file = _open(location)
                except (FileNotFoundError, IsADirectoryError):
                    pass
            if file is None:
                yield chunk, None
            else:
                size = max(0, min(chunk["chunk_length"], file.size() - chunk["chunk_offset"]))
                yield chunk, file.read_at(size, chunk["chunk_offset"]) if size else b""
    finally:
        if file:
            file.close()


def read_byte_ranges(manifest: DataFrame, root: str = "", piece_bytes: int = 1 << 20, chunk_bytes: int = 64 << 20) -> DataFrame:
    """The bytes of every requested range in pieces: range_id, piece, path, piece_offset, piece_length, content.

    Pieces are ``piece_bytes`` long, but for a range's last one, and numbered from 0.
    A range is cut at the end of its file. Empty ranges, ranges without a valid offset
    and missing files give no row.
    """
    per_chunk = max(1, chunk_bytes // piece_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        rows, size = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for chunk, data in _read_chunks(batches, root):
            for i, start in enumerate(range(0, len(data or b""), piece_bytes)):
                content = data[start : start + piece_bytes]
                rows.append((chunk["range_id"], chunk["chunk"] * per_chunk + i, chunk["path"], chunk["chunk_offset"] + start, content))
                size += len(content)
                if size >= BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    pieces = _chunks(manifest, per_chunk * piece_bytes).mapInArrow(run, PIECE_SCHEMA)
    return pieces.select("range_id", F.col("piece").cast("int").alias("piece"), "path", "piece_offset", F.octet_length("content").alias("piece_length"), "content")


def range_checksums(manifest: DataFrame, root: str = "", chunk_bytes: int = 64 << 20) -> DataFrame:
    """Per manifest row: range_id, path, byte_offset, byte_length, checksum, bits.

    The range is ``[byte_offset, byte_offset + byte_length)`` cut at end of
    file; an empty range XORs to 0. checksum and bits are null when the
    offset is null or negative or no file exists at ``root + path``.
    ``range_id`` must be unique in the manifest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, data in _read_chunks(batches, root):
            part = None if data is None else int(np.bitwise_xor.reduce(np.frombuffer(data, dtype=np.uint8)))
            yield pa.RecordBatch.from_arrays([pa.array([chunk["range_id"]], pa.int64()), pa.array([part], pa.int32())], names=["range_id", "part_xor"])

    parts = _chunks(manifest, chunk_bytes).mapInArrow(run, "range_id bigint, part_xor int")
    merged = parts.groupBy("range_id").agg(F.bit_xor("part_xor").alias("checksum"))
    out = manifest.join(merged, "range_id", "left").select("range_id", "path", "byte_offset", "byte_length", "checksum")
    return out.withColumn("bits", F.lpad(F.bin("checksum"), 8, "0"))


def range_checksum_job(spark: SparkSession, path: str, byte_offset: int, byte_length: int) -> DataFrame:
    """One requested range of one file, given as job arguments."""
    manifest = spark.createDataFrame(
        [(0, os.fspath(path), byte_offset, byte_length)], "range_id bigint, path string, byte_offset bigint, byte_length int"
    )
    return range_checksums(manifest)
