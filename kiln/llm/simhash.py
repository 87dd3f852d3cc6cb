"""SimHash near-duplicates through an inverted index of positional bytes.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles. Two 64-bit fingerprints that differ in at most ``d`` bits agree
in at least ``8 - d`` of their eight bytes, so every such pair meets in a
posting list keyed by ``8 - d`` byte positions and their values. Inside a list
the equal bytes of each pair are counted, pairs below the guaranteed minimum
are dropped and the rest verified bit by bit.

Copies never multiply: lists hold distinct fingerprints, and each list only
reports a spanning forest of its verified links. A list too long to compare
pair by pair is linked through midpoints instead: two fingerprints within
``d`` bits have a common point within ``ceil(d / 2)`` bits of one and
``floor(d / 2)`` of the other, and only boundedly many fingerprints surround
a point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.graph import connected_components
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

SEED = 42
#: Posting lists up to this length are compared pair by pair inside one task.
PAIRWISE_LIST = 2048


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of one text.

    A-Z are lower-cased and words are runs free of ASCII white space. A text
    with fewer words than a shingle is one shingle; a text without words (or a
    null) has fingerprint 0. A bit is set when more than half the hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1 :].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def postings(fps: DataFrame, max_bits: int) -> DataFrame:
    """One row ``key, fp`` per fingerprint and choice of ``8 - max_bits`` byte positions."""
    masks = [sum(0xFF << (8 * i) for i in keep) for keep in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])
    return fps.select(F.explode(keys).alias("key"), "fp")


def _list_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each posting list; rows are sorted by key."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    left = np.repeat(np.r_[first[1:], len(keys)], np.diff(np.r_[first, len(keys)])) - np.arange(len(keys))
    rows = np.flatnonzero(left > 1)
    pairs = []
    step = 1
    while len(rows):
        xor = fps[rows] ^ fps[rows + step]
        shared = (xor.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        hit = (shared >= 8 - max_bits) & (np.bitwise_count(xor) <= max_bits)
        pairs.append(np.stack([rows[hit], rows[hit] + step]))
        step += 1
        rows = rows[left[rows] > step]
    if not pairs:
        return fps[:0], fps[:0]
    a, b = np.concatenate(pairs, axis=1)
    root = np.arange(len(fps))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    member = np.flatnonzero(root != np.arange(len(fps)))
    return fps[member], fps[root[member]]


def _link_lists(max_bits: int):
    """Links of short lists (``b`` set) and the members of long ones (``b`` null), from rows sorted by key."""

    def out(key, a, b):
        return pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)) if b is not None else pa.nulls(len(a), pa.int64())], names=["key", "a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps, long_key = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            k, f = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if long_key is not None:
                n = int(np.searchsorted(k, long_key, side="right"))
                if n:
                    yield out(k[:n], f[:n], None)
                k, f = k[n:], f[n:]
                if not len(k):
                    continue
                long_key = None
            keys, fps = np.concatenate([keys, k]), np.concatenate([fps, f])
            open_at = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from close(keys[:open_at], fps[:open_at])
            keys, fps = keys[open_at:], fps[open_at:]
            if len(keys) > PAIRWISE_LIST:
                yield out(keys, fps, None)
                long_key, keys, fps = keys[0], keys[:0], fps[:0]
        yield from close(keys, fps)

    def close(keys, fps):
        if not len(keys):
            return
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.repeat(np.diff(np.r_[first, len(keys)]), np.diff(np.r_[first, len(keys)]))
        long = size > PAIRWISE_LIST
        if long.any():
            yield out(keys[long], fps[long], None)
        some = (size > 1) & ~long
        if some.any():
            a, b = _list_links(keys[some], fps[some], max_bits)
            yield out(np.zeros(len(a), np.int64), a, b)

    return run


def _midpoint_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links inside long lists: everything around a midpoint is tied to a fingerprint of its inner ball."""
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(len(bits) <= near, sum(1 << i for i in bits)) for r in range(far + 1) for bits in combinations(range(64), r)]
    inner = np.array([i for i, _ in flips])
    flip = np.array([m for _, m in flips], dtype=np.uint64)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for lo in range(0, len(fps), 256):
                part = fps[lo : lo + 256]
                points = (part[:, None] ^ flip).ravel()
                columns = [np.repeat(part, len(flip)).view(np.int64), np.tile(inner, len(part)), points.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fp", "inner", "point"])

    around = members.select("fp").distinct().mapInArrow(surround, "fp bigint, inner boolean, point bigint")
    centre = F.min(F.when(F.col("inner"), F.col("fp"))).over(Window.partitionBy("point"))
    return around.select("fp", centre.alias("other")).where(F.col("other") != F.col("fp")).select(F.col("fp").alias("a"), F.col("other").alias("b")).distinct()


def links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints (column ``fp``, distinct) reachable by links of at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    lists = postings(fps, max_bits).repartition("key").sortWithinPartitions("key")
    checkpoint_root(fps.sparkSession)
    found = lists.mapInArrow(_link_lists(max_bits), "key bigint, a bigint, b bigint").checkpoint()
    edges = found.where(F.col("b").isNotNull()).select("a", "b")
    long = found.where(F.col("b").isNull()).select(F.col("a").alias("fp"))
    if not long.isEmpty():
        edges = edges.unionByName(_midpoint_links(long, max_bits))
    return edges.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Null and empty
    texts have fingerprint 0 and are linked like any other; repeated rows stay.
    Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    edges = links(first.select("fp"), max_bits).checkpoint()
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"))
    label = connected_components(ends, edges).select(F.col("node").alias("fp"), F.col("component"))
    owned = first.join(label, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = owned.groupBy("component").agg(F.min("first_id").alias("component_id"))
    home = owned.join(smallest, "component").select("fp", "component_id")
    return prints.join(home, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
