"""Passages shared between documents, found by sorting suffixes.

A byte is repeated when a string of ``length`` bytes that covers it also starts
in a document with a smaller id. Equal strings contain the same grams, so each
string is filed under its smallest gram hash (its anchor) and only strings with
equal anchors need comparing. The work moves between two layouts:

1. documents are packed into compressed blocks, written once;
2. each block sends the distinct anchors it holds to hash buckets, which answer
   one bit per anchor: does it occur in more than one document?
3. each block sends the distinct stretches of text around its shared anchors;
   buckets sort their suffixes (see ``suffix_sort``) and answer with the
   smallest document that holds each string;
4. each block removes what a smaller document holds.

Copies inside a block are collapsed before every exchange, so a passage that a
third of all documents share reaches a bucket once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kiln.llm.suffix_sort import equal_substrings
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

GRAM = 24
BLOCK_BYTES = 8 << 20
#: Window starts looked at together, which bounds working memory in long texts.
SLICE = 1 << 18


def _squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; ``_expand`` restores them in order."""
    head = np.array([x.nbytes for x in arrays], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(head + b"".join(x.tobytes() for x in arrays))


def _expand(value: bytes, *types: str) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(value)
    ends = np.cumsum(np.frombuffer(raw, "<i8", len(types))) + 8 * len(types)
    return [np.frombuffer(raw[a:b], t) for a, b, t in zip([8 * len(types), *ends[:-1]], ends, types)]


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 24 bytes from each position."""
    factor, step = 0x100000001B3, 1
    h = text.astype(np.uint64) + np.uint64(1)
    while step < 8:
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    h = (h[:-16] * np.uint64(factor) + h[8:-8]) * np.uint64(factor) + h[16:]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretches(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: first start, number of starts, the anchor's offset and hash, document index.

    ``ends`` holds where each document of the block ends; no string crosses an end.
    """
    width, found = length - GRAM + 1, []
    for lo in range(0, len(text) - length + 1, SLICE):
        h = _gram_hashes(text[lo : lo + SLICE + length - 1])
        place = np.arange(len(h), dtype=np.uint64)
        # The low bits make the leftmost of equal hashes the anchor.
        anchor = (_sliding((h >> np.uint64(21) << np.uint64(21)) | place, width) & np.uint64((1 << 21) - 1)).astype(np.int64)
        start = np.arange(lo, lo + len(anchor))
        a, b = np.searchsorted(ends, [lo, lo + len(anchor) - 1], side="right")
        doc = np.repeat(np.arange(a, b + 1), np.diff(np.r_[lo, ends[a:b], lo + len(anchor)]))
        inside = start + length <= ends[doc]
        start, doc, anchor = start[inside], doc[inside], anchor[inside]
        if len(start):
            first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
            found.append((start[first], np.diff(np.r_[first, len(start)]), lo + anchor[first] - start[first], h[anchor[first]], doc[first]))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    return tuple(np.concatenate(c) for c in zip(*found))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents packed into rows ``block, ids, sizes, body, carried``, sorted by id inside a block."""

    def pack(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        ids, sizes = np.array([r[0] for r in rows], "<i8"), np.array([len(r[1]) for r in rows], "<i8")
        body = zstandard.ZstdCompressor(level=1).compress(b"".join(r[1] for r in rows))
        carried = pa.array([[r[2] for r in rows]], pa.list_(kind))
        return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "sizes": [sizes.tobytes()], "body": pa.array([body], pa.binary()), "carried": carried})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text, carried in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append((doc_id, text or b"", carried))
                size += len(rows[-1][1])
                if size >= block_bytes:
                    yield pack(rows, batch.column(2).type)
                    rows, size = [], 0
        if rows:
            yield pack(rows, batch.column(2).type)

    schema = StructType.fromDDL("ids binary, sizes binary, body binary").add("carried", ArrayType(docs.schema["carried"].dataType))
    packed = docs.mapInArrow(run, schema)
    return packed.select(F.monotonically_increasing_id().alias("block"), "*")


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids, text bytes and document ends."""
    text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["body"]), np.uint8) if row["body"] else np.empty(0, np.uint8)
    return np.frombuffer(row["ids"], "<i8"), text, np.cumsum(np.frombuffer(row["sizes"], "<i8"))


def _each_row(fn, schema: pa.Schema):
    """Applies ``fn`` to every row as a dict; it yields dicts of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                for out in fn(batch.slice(k, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                # Workers outlive their tasks; what Arrow keeps in reserve would add up.
                pa.default_memory_pool().release_unused()

    return run


def _cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted hashes."""
    edges = np.array([(k << 48) // buckets for k in range(1, buckets)], dtype=np.uint64)
    return np.r_[0, np.searchsorted(hashes, edges), len(hashes)]


PARCEL = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("load", pa.binary())])


def _answers(parcels: DataFrame, reply) -> DataFrame:
    """Groups parcels by bucket, lets ``reply`` answer each of a bucket's parcels and gathers the answers per block."""

    def run(table: pa.Table) -> pa.Table:
        loads = reply(table.column("load").to_pylist())
        return pa.table([table.column("bucket"), table.column("block"), pa.array(loads, pa.binary())], schema=PARCEL)

    answered = parcels.groupBy("bucket").applyInArrow(run, "bucket int, block bigint, load binary")
    return answered.groupBy("block").agg(F.collect_list(F.struct("bucket", "load")).alias("answers"))


def _shared_anchors(loads: list[bytes]) -> list[bytes]:
    """One bit per anchor of each parcel: whether more than one document holds it."""
    parts = [_expand(x, "<u2", "<u4", "u1") for x in loads]
    keys = np.concatenate([(hi.astype(np.int64) << 32) | lo for hi, lo, _ in parts])
    _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = (times > 1)[where] | np.concatenate([many for *_, many in parts]).astype(bool)
    return [np.packbits(x).tobytes() for x in np.split(shared, np.cumsum([len(hi) for hi, *_ in parts])[:-1])]


def _smallest_holders(length: int):
    """Answers stretches of text with the smallest document that holds each of their strings."""

    def reply(loads: list[bytes]) -> list[bytes]:
        parts = [_expand(x, "u1", "u1", "<i8", "<i8", "u1") for x in loads]
        known: dict[bytes, int] = {}
        which = []
        for sizes, _, _, _, text in parts:
            raw, ends = text.tobytes(), np.cumsum(sizes, dtype=np.int64)
            which.append(np.array([known.setdefault(raw[a:b], len(known)) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], np.int64))
        everywhere = np.concatenate(which)
        first = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(first, everywhere, np.concatenate([p[2] for p in parts]))
        offset = np.zeros(len(known), np.int64)
        offset[everywhere] = np.concatenate([p[1] for p in parts])
        texts = list(known)
        # Stretches that are alone around their anchor need no sorting: all their strings have one holder.
        around: dict[bytes, int] = {}
        anchor = np.array([around.setdefault(t[o : o + GRAM], len(around)) for t, o in zip(texts, offset.tolist())], np.int64)
        mixed = np.flatnonzero(np.bincount(anchor, minlength=1)[anchor] > 1) if len(anchor) else anchor
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        buffer = np.frombuffer(b"".join(texts[i] for i in mixed.tolist()), np.uint8)
        strings = size[mixed] - length + 1
        owner = np.repeat(np.arange(len(mixed)), strings)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        group = equal_substrings(buffer, (np.cumsum(size[mixed]) - size[mixed])[owner] + inner, length)
        least = np.full(len(owner), np.iinfo(np.int64).max)
        np.minimum.at(least, group, first[mixed][owner])
        holder = least[group]
        # Neighbouring strings with the same holder become one record.
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (holder[1:] != holder[:-1])]) if len(owner) else owner
        alone = np.setdiff1d(np.arange(len(texts)), mixed)
        text_of = np.r_[alone, mixed[owner[new]]]
        begin = np.r_[np.zeros(len(alone), np.int64), inner[new]]
        count = np.r_[size[alone] - length + 1, np.diff(np.r_[new, len(owner)])]
        held = np.r_[first[alone], holder[new]]
        order = np.argsort(text_of, kind="stable")
        begin, count, held = begin[order], count[order], held[order]
        opens = np.searchsorted(text_of[order], np.arange(len(texts) + 1))
        out = []
        for (_, _, _, last, _), texts_here in zip(parts, which):
            n = opens[texts_here + 1] - opens[texts_here]
            item = np.repeat(np.arange(len(texts_here)), n)
            rec = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + opens[texts_here][item]
            use = held[rec] < last[item]
            item, rec = item[use], rec[use]
            out.append(_squeeze(item.astype("<u4"), begin[rec].astype("u1"), count[rec].astype("u1"), held[rec].astype("<i8")))
        return out

    return reply


class _Block:
    """A block's stretches, its distinct anchors and, once it is known which are shared, its distinct shared stretches."""

    def __init__(self, row: dict, length: int):
        self.ids, self.text, self.ends = _open(row)
        self.start, self.count, self.offset, self.hash, self.doc = stretches(self.text, self.ends, length)
        # Anchors are the smallest of many hashes; an odd factor spreads them evenly over the buckets and keeps them apart.
        self.hash = (self.hash >> np.uint64(16)) * np.uint64(0x9E3779B97F4B) & np.uint64((1 << 48) - 1)
        self.anchors, self.of = np.unique(self.hash, return_inverse=True)
        self.length = length

    def in_many(self) -> np.ndarray:
        low, high = np.full(len(self.anchors), len(self.ids)), np.full(len(self.anchors), -1)
        np.minimum.at(low, self.of, self.doc)
        np.maximum.at(high, self.of, self.doc)
        return low < high

    def shared(self, bits: list[dict], cuts: np.ndarray) -> None:
        """Keeps the stretches with shared anchors, in order of anchor, and numbers the distinct ones."""
        flags = np.zeros(len(self.anchors), bool)
        for answer in bits:
            lo, hi = cuts[answer["bucket"]], cuts[answer["bucket"] + 1]
            flags[lo:hi] = np.unpackbits(np.frombuffer(answer["load"], np.uint8), count=hi - lo)
        rows = np.flatnonzero(flags[self.of])
        self.rows = rows[np.argsort(self.of[rows], kind="stable")]
        raw = self.text.tobytes()
        begin = self.start[self.rows]
        self.known: dict[bytes, int] = {}
        ends = begin + self.count[self.rows] + self.length - 1
        self.item = np.array([self.known.setdefault(raw[a:b], len(self.known)) for a, b in zip(begin.tolist(), ends.tolist())], np.int64)
        self.first_row = self.rows[np.unique(self.item, return_index=True)[1]]

    def covered(self, answers: list[dict], cuts: np.ndarray) -> np.ndarray:
        """Which bytes lie in a string that a smaller document holds."""
        edge = np.zeros(len(self.text) + 1, np.int32)
        firsts = np.searchsorted(self.of[self.first_row], cuts)
        rows_of = np.argsort(self.item, kind="stable")
        opens = np.searchsorted(self.item[rows_of], np.arange(len(self.known) + 1))
        for answer in answers:
            item, begin, count, held = _expand(answer["load"], "<u4", "u1", "u1", "<i8")
            item = item.astype(np.int64) + firsts[answer["bucket"]]
            n = opens[item + 1] - opens[item]
            rec = np.repeat(np.arange(len(item)), n)
            row = self.rows[rows_of[np.arange(len(rec)) - np.repeat(np.cumsum(n) - n, n) + opens[item][rec]]]
            hit = held[rec] < self.ids[self.doc[row]]
            rec, row = rec[hit], row[hit]
            at = self.start[row] + begin[rec]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + count[rec] + self.length - 1, -1)
        return np.cumsum(edge[:-1], dtype=np.int32) > 0


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, carried_col: str | None = None, whole_characters: bool = False
) -> DataFrame:
    """Removes from every text the bytes of each ``length``-byte string that also starts in a document with a smaller id.

    One row per document: ``doc_id, n_bytes, spans`` (the maximal removed runs as
    byte offsets ``start, end``), ``kept``, the remaining bytes, and ``text_sha256``,
    which tells texts with equal or no ids apart. Strings are
    compared as UTF-8 bytes of the input and never cross documents; overlaps
    count. A null text is empty, texts shorter than ``length`` stay whole, rows
    with equal ids never remove each other's text, and a null id counts as the
    largest. ``length`` lies between 32 and 150.

    Of the other columns, ``carried_col`` comes back with its row as ``carried``,
    which spares a join with ``docs``; put several into a struct. With
    ``whole_characters``, characters cut in half are missing from ``kept`` too.

    ``block_bytes`` bounds what a task holds at once; raise it with the input,
    since every block sends a parcel to each bucket and buckets outnumber blocks four to one.
    """
    if not 32 <= length <= 150:
        raise ValueError("length must lie between 32 and 150 bytes")
    checkpoint_root(docs.sparkSession)
    none = np.iinfo(np.int64).max
    carried = F.col(carried_col) if carried_col else F.lit(None).cast("string")
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(none)).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"), carried.alias("carried"))
    blocks = _blocks(rows, block_bytes).checkpoint()
    buckets = max(16, 4 * blocks.count())

    def ask(row: dict) -> Iterator[dict]:
        block = _Block(row, length)
        many, cuts = block.in_many(), _cuts(block.anchors, buckets)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                part = block.anchors[a:b]
                load = _squeeze((part >> np.uint64(32)).astype("<u2"), part.astype("<u4"), many[a:b].astype("u1"))
                yield {"bucket": [k], "block": [row["block"]], "load": [load]}

    def send(row: dict) -> Iterator[dict]:
        block = _Block(row, length)
        cuts = _cuts(block.anchors, buckets)
        block.shared(row["answers"] or [], cuts)
        last = np.zeros(len(block.known), np.int64)
        np.maximum.at(last, block.item, block.doc[block.rows])
        texts, first = list(block.known), block.first_row
        firsts = np.searchsorted(block.of[first], cuts)
        for k, (a, b) in enumerate(zip(firsts, firsts[1:])):
            if a < b:
                part = first[a:b]
                sizes = (block.count[part] + length - 1).astype("u1")
                text = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                load = _squeeze(sizes, block.offset[part].astype("u1"), block.ids[block.doc[part]], block.ids[last[a:b]], text)
                yield {"bucket": [k], "block": [row["block"]], "load": [load]}

    def finish(row: dict) -> Iterator[dict]:
        block = _Block(row, length)
        cuts = _cuts(block.anchors, buckets)
        block.shared(row["answers"] or [], cuts)
        gone = block.covered(row["held"] or [], cuts)
        for lo in range(0, len(block.ids), 1000):
            ids, spans, kept, sizes, digests = block.ids[lo : lo + 1000].tolist(), [], [], [], []
            for k in range(lo, lo + len(ids)):
                a, b = (int(block.ends[k - 1]) if k else 0), int(block.ends[k])
                mask, text = gone[a:b], block.text[a:b]
                turns = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])])
                left = (text[~mask] if turns else text).tobytes()
                kept.append(left.decode("utf-8", "ignore").encode() if turns and whole_characters else left)
                sizes.append(b - a)
                digests.append(hashlib.sha256(text.tobytes()).digest())
            yield {"doc_id": [None if i == none else i for i in ids], "n_bytes": sizes, "spans": spans, "kept": kept, "text_sha256": digests, "carried": row["carried"][lo : lo + 1000]}

    parcel = "bucket int, block bigint, load binary"
    shared = _answers(blocks.mapInArrow(_each_row(ask, PARCEL), parcel), _shared_anchors).checkpoint()
    known = blocks.join(shared, "block", "left")
    held = _answers(known.mapInArrow(_each_row(send, PARCEL), parcel), _smallest_holders(length)).withColumnRenamed("answers", "held")
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = rows.select("carried").limit(0).toArrow().schema.field("carried").type
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary()), ("text_sha256", pa.binary()), ("carried", kind)])
    columns = StructType.fromDDL("doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary, text_sha256 binary")
    cut = known.join(held, "block", "left").mapInArrow(_each_row(finish, result), columns.add("carried", rows.schema["carried"].dataType))
    return cut if carried_col else cut.drop("carried")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of earlier ones, and a digest of what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
