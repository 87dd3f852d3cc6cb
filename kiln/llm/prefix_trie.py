"""Prefix trie of conversations: which openings are shared, and how many words a shared prefix saves.

A node stands for the first d turns that some conversations have in common.
Totals over subtrees are found by time-forward processing: nodes are sorted by
falling depth, and each passes its totals on to its parent through a priority
queue, so parents find them when their turn comes. Subtrees of few conversations
are shards that do this side by side; the few nodes above follow once these are done.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import scratch_path
from kiln.sources.byte_ranges import resolve

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"
#: Conversations whose ids are joined to one piece of text before they reach the task that hashes the pieces.
IDS_PER_PIECE = 4096

STEPS = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, last boolean"
TOTALS = "node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, top boolean"


class SpillingQueue:
    """A priority queue of totals sent to a node: ``(-depth, node, children, leaves, saved)``, deepest node first.

    Beyond ``limit`` entries the later half goes to a sorted file in ``folder``, from
    where it is merged back.
    """

    ENTRY = struct.Struct(">q16sqqq")

    def __init__(self, folder: str, limit: int = 1 << 20):
        self.folder, self.limit = folder, limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # (first entry, number of the run, the rest)
        self.files: list[tuple] = []

    def push(self, *entry) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.limit:
            self.heap.sort()
            half = len(self.heap) // 2
            self._write(self.heap[half:])
            del self.heap[half:]

    def _write(self, entries: list[tuple]) -> None:
        store, base = resolve(self.folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}"
        with store.open_output_stream(path) as out:
            for i in range(0, len(entries), 4096):
                out.write(b"".join(self.ENTRY.pack(*e) for e in entries[i : i + 4096]))
        self.files.append((store, path))
        self._advance(len(self.files), self._read(store, path))

    def _read(self, store, path: str) -> Iterator[tuple]:
        with store.open_input_stream(path) as run:
            while data := run.read(self.ENTRY.size * 4096):
                yield from self.ENTRY.iter_unpack(data)

    def _advance(self, number: int, rest: Iterator[tuple]) -> None:
        first = next(rest, None)
        if first is not None:
            heapq.heappush(self.runs, (first, number, rest))

    def take(self, depth: int, node: bytes) -> Iterator[tuple]:
        """Removes and returns what was sent to a node."""
        to = (-depth, node)
        while self.heap and self.heap[0][:2] == to:
            yield heapq.heappop(self.heap)[2:]
        while self.runs and self.runs[0][0][:2] == to:
            first, number, rest = heapq.heappop(self.runs)
            yield first[2:]
            self._advance(number, rest)

    def close(self) -> None:
        """Removes the files that this queue wrote."""
        self.runs.clear()
        for store, path in self.files:
            store.delete_file(path)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the root and for each turn of a conversation. A node's id is the digest of its parent's and of its turn."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])
    held = None
    for batch in batches:
        rows = []
        for conv, turn, words in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "said", "words")]):
            if held is None or held[0] != conv:
                if held:
                    rows.append((*held, True))
                held = (conv, 0, ROOT, None, 0)
            if turn is not None:
                rows.append((*held, False))
                held = (conv, held[1] + 1, hashlib.blake2b(held[2] + turn, digest_size=16).digest(), held[2], words)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*held, True), schema)], schema=schema)


def _fold(nodes: DataFrame, folder: str, queue_limit: int) -> DataFrame:
    """Totals of all subtrees. ``nodes`` are sorted by falling depth within each partition, which holds a node's children unless
    their totals are already in its columns children, leaves and saved. The flag ``top`` marks nodes whose parent is elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, queue_limit)
        for batch in batches:
            children, leaves, saved = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("node", "parent", "depth", "n_convs", "words", "children", "leaves", "saved", "top")]
            for node, parent, depth, convs, words, below, ends, total in zip(*columns[:8]):
                total += (convs - 1) * words
                for n, e, t in queue.take(depth, node):
                    below, ends, total = below + n, ends + e, total + t
                ends = ends or 1
                children.append(below)
                leaves.append(ends)
                saved.append(total)
                if not columns[8][len(saved) - 1]:
                    queue.push(1 - depth, parent, 1, ends, total)
            own = [batch.column(c) for c in ("node", "parent", "conv_id", "depth", "n_convs")]
            totals = [pa.array(c, pa.int64()) for c in (children, leaves, saved)]
            yield pa.RecordBatch.from_arrays([*own, *totals, batch.column("top")], names=[c.split()[0] for c in TOTALS.split(", ")])
        queue.close()

    return nodes.sortWithinPartitions(F.col("depth").desc(), "node").mapInArrow(run, TOTALS)


def _ends(steps: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    piece = F.expr(f"conv_id DIV {IDS_PER_PIECE}").alias("piece")
    pieces = steps.where("last").groupBy("node", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = n, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_limit: int = 1 << 20) -> DataFrame:
    """The trie over all conversations of ``turns`` (conv_id, turn, role, text), one row per node.

    Returns conv_id, the smallest that starts with the node's turns; depth, their
    number (0: the root); parent_conv_id, null for the root; n_convs, the conversations that
    start so; n_children; n_leaves, childless nodes in the subtree; saved_tokens, the words
    that the subtree's nodes need not repeat for all conversations but one; and
    ends_sha256, over the ids of those with no further turn.

    Turns are ordered by number, null first; equal numbers by role, then by the text's
    digest. A null role or text is an empty one. Repeated rows are further turns. Rows
    without conv_id are left out. ``conversations`` may name further ones, without turns.
    An empty table gives no rows, not even the root.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"), said.alias("said"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    by_turn = rows.where(F.col("conv_id").isNotNull()).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "said")
    work = scratch_path(spark, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work, name))
        return spark.read.parquet(os.path.join(work, name))

    steps = stored(by_turn.mapInArrow(_steps, STEPS), "steps")
    nodes = stored(steps.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "nodes")

    # Heavy nodes hold more than a small share of all conversations, so there are few of them at any depth.
    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    share = total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    is_heavy = (F.col("n_convs") > share) | (F.col("depth") == 0)
    heavy, light = nodes.where(is_heavy), nodes.where(~is_heavy)
    above = heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Each conversation leaves the heavy nodes at one light node: the top of its shard.
    top = light.join(above, "parent", "left_semi").select("node")
    shard = steps.join(top, "node", "left_semi").select("conv_id", F.col("node").alias("shard"))
    none = [F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves", "saved")]
    sharded = light.join(shard, "conv_id").select("*", *none, (F.col("node") == F.col("shard")).alias("top")).repartition("shard")
    below = stored(_fold(sharded, os.path.join(work, "queues"), queue_limit), "below")

    passed = below.where("top").groupBy(F.col("parent").alias("_to")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    received = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
    upper = heavy.join(passed, F.col("node") == F.col("_to"), "left").select(*nodes.columns, *received, (F.col("depth") == 0).alias("top"))
    upper = _fold(upper.repartition(1), os.path.join(work, "queues"), queue_limit)

    # A light parent has few children; the heavy ones, which may have very many, are a small table.
    under_light = below.where(~F.col("top")).join(light.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    under_heavy = below.where("top").unionByName(upper).join(above, "parent", "left")
    out = under_light.unionByName(under_heavy).join(_ends(steps), "node", "left")
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
