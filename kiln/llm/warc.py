"""Web archives (WARC 1.1) in Zstandard frames: a writer and a validating reader.

An archive starts with a skippable frame that holds a dictionary trained on its
first records; every record follows in a frame of its own, compressed with it.
The reader takes archives as streams, one record in memory at a time, and stops
at anything that does not hold: frame magic, header lines, stated lengths,
record ends and payload digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import checkpoint_root, scratch_path
from kiln.sources.tables import read_table

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit without payload when ``refers_to`` names an earlier response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]", "", uri)
    fields["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def decode_record(raw: bytes) -> dict:
    """The fields of one record; raises ValueError where it breaks the format."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"malformed header line {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing header {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes states {size}")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    if fields["warc-type"] == "revisit":
        payload = None
    elif not gap or stated and int(stated[1]) != len(payload):
        raise ValueError("payload length differs from its HTTP header")
    stored = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if payload is not None and stored and digest(payload) != stored:
        raise ValueError("payload digest differs")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
        "payload_digest": stored, "payload_bytes": int(stated[1]) if stated else len(payload or b""), "payload": payload,
    }


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``; their own text where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes rows ``record_id, target_uri, payload, refers_to`` into archives under ``folder``, a place all executors share.

    Returns one row ``path, records`` per archive. A task that runs again writes
    new files; only those named in the result are complete.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _locate(folder)
        store.create_dir(base, recursive=True)
        rows = (encode_record(r["record_id"], r["target_uri"], r["payload"] or b"", r["refers_to"], date) for b in batches for r in b.to_pylist())
        first: list[bytes] = []
        while first or (first := [r for _, r in zip(range(1), rows)]):
            size = sum(map(len, first))
            for record in rows:
                first.append(record)
                size += len(record)
                if len(first) >= 1000 or size > 100 * DICTIONARY_BYTES:
                    break
            dictionary = _dictionary(first)
            pack, name, count, written = _compressor(dictionary), f"{uuid.uuid4().hex}.warc.zst", 0, 0
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                while written < ARCHIVE_BYTES and (record := first.pop(0) if first else next(rows, None)) is not None:
                    frame = pack.compress(record)
                    out.write(frame)
                    written, count = written + len(frame), count + 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(run, "path string, records bigint")


def read_archive(stream) -> Iterator[dict]:
    """The records of one archive, read from a binary stream frame by frame."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    raw = stream.read(size)
    if len(raw) != size:
        raise ValueError("the dictionary is cut short")
    if raw[:4] == b"\x28\xb5\x2f\xfd":
        raw = zstandard.ZstdDecompressor().decompress(raw)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    data = stream.read(1 << 20)
    while data:
        frame, parts = unpack.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = stream.read(1 << 20)
            if not data:
                raise ValueError("the last record is cut short")
        yield decode_record(b"".join(parts))
        data = frame.unused_data or stream.read(1 << 20)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in column ``path``. A damaged archive fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _locate(path)
                rows, size = [], 0
                with store.open_input_stream(name) as stream:
                    for record in read_archive(stream):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > 8 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A stated number of tasks: paths are short, so adaptive execution would hand all archives to one.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, RECORD)


def as_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages as records; of equal payloads, that with the smallest id is stored and the others refer to it.

    A null page is an empty one. Rows that repeat an id are all stored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    first = rows.groupBy("sha").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    name = lambda c: F.concat(F.lit("urn:kiln:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    refers = F.when(F.col("first_id") < F.col("id"), name("first_id"))
    return rows.join(first, "sha", "left").select(name("id").alias("record_id"), "target_uri", "payload", refers.alias("refers_to"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page into archives, reads them back and lists what each record says."""
    checkpoint_root(spark)
    archives = write_archives(as_records(read_table(spark, tables_dir, "pages")), scratch_path(spark, "warc")).checkpoint()
    page = lambda c: F.substring_index(c, ":", -1).try_cast("bigint")
    found = read_archives(archives)
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")
