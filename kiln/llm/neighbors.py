"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns a unit vector, and the nearest signed axis is its hash. Every vector is
filed in one cell per table, named by one hash or several: the larger the table,
the more and finer the cells. A query looks into the cells nearest to it in each
table, and every vector found there is ranked by its exact distance (Andoni et
al., "Practical and Optimal LSH for Angular Distance", NIPS 2015). A query whose
cells hold too few vectors is compared with all vectors, a block at a time.

Equal vectors are filed once with their smallest ids, since no query can return
more of them, and equal queries are searched once, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

TABLES = 10
#: Vectors per axis of the last hash: each time the table grows by as many, its cells get finer.
AXIS_VECTORS = 6400
#: Cells that a query looks into in each table with one hash; more with finer cells.
PROBES = 16
#: Vectors that one task compares with queries; fuller groups of cells are split.
TASK_VECTORS = 1 << 16
SEED = 7


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-rotation of vectors padded with zeros to a power of two."""
    size = _padded(vectors.shape[1])
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng((SEED, seed, size)).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x, step = x * flip, 1
        while step < size:
            pairs = x.reshape(len(x), size // (2 * step), 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return x


def _padded(size: int) -> int:
    return 1 << max(1, size - 1).bit_length()


def hash_axes(n_vectors: int, size: int) -> list[int]:
    """How many axes each hash of a cell has: all of them in the first ones, fewer in the last."""
    axes, rest = [_padded(size)], n_vectors // AXIS_VECTORS
    while rest:
        axes.append(min(1 << (rest.bit_length() - 1), axes[0]))
        rest //= 2 * axes[0]
    return axes


def n_probes(axes: list[int]) -> int:
    """Cells to look into per table: the square root of how much finer than one hash they are, times ``PROBES``."""
    return round(PROBES * np.sqrt(np.prod([1.0 + a for a in axes[1:]])))


def cells(vectors: np.ndarray, table: int, axes: list[int], probes: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``probes`` nearest cells of each vector, nearest first: the number made of all hashes but the last, and the last hash."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    outer, last, miss = (np.zeros((len(vectors), 1), t) for t in (np.int64, np.int64, np.float64))
    for k, width in enumerate(axes):
        x = rotate(vectors, table * 16 + k)[:, :width] / length
        signed = np.concatenate([x, -x], axis=1)
        near = np.argsort(-signed, axis=1, kind="stable")[:, :probes]
        value = np.take_along_axis(signed, near, 1)
        both = (miss[:, :, None] + ((value[:, :1] - value) ** 2)[:, None, :]).reshape(len(x), -1)
        best = np.argsort(both, axis=1, kind="stable")[:, :probes]
        before, now = best // near.shape[1], best % near.shape[1]
        outer = np.take_along_axis(outer * (2 * axes[k - 1] if k else 1) + last, before, 1)
        last, miss = np.take_along_axis(near, now, 1), np.take_along_axis(both, best, 1)
    return outer, last


def _file(n_vectors: int, tables: int, query: bool):
    """Rows ``size, tbl, cell, query, last, ids, vector``: one per table for a point, one per number of outer hashes for a query, with all last hashes to look into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes):
                axes = hash_axes(n_vectors, int(size))
                rows = np.flatnonzero(sizes == size)
                for lo in range(0, len(rows), 128 if query else 1 << 14):
                    some = batch.take(pa.array(rows[lo : lo + (128 if query else 1 << 14)]))
                    x = np.asarray(some.column(1).flatten(), dtype=np.float64).reshape(-1, size)
                    for table in range(tables):
                        outer, last = cells(x, table, axes, n_probes(axes) if query else 1)
                        who = np.repeat(np.arange(len(x)), outer.shape[1])
                        order = np.lexsort((last.ravel(), outer.ravel(), who))
                        who, outer, last = who[order], outer.ravel()[order], last.ravel()[order]
                        first = np.flatnonzero(np.r_[True, (np.diff(who) != 0) | (np.diff(outer) != 0)])
                        take = pa.array(who[first])
                        lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(who)], pa.int32()), pa.array(last, pa.int32()))
                        same = lambda value, kind: pa.array(np.full(len(first), value), kind)
                        columns = [same(size, pa.int32()), same(table, pa.int32()), pa.array(outer[first]), same(query, pa.bool_()), lists]
                        yield pa.RecordBatch.from_arrays([*columns, some.column(0).take(take), some.column(1).take(take)], names=["size", "tbl", "cell", "query", "last", "ids", "vector"])

    return run


def _rank(k: int):
    """The ``k`` nearest points for each query of a group, by exact distance, among those whose last hash it looks into."""

    def run(group: pa.Table) -> pa.Table:
        query = group.column("query").to_numpy()
        x = np.asarray(group.column("vector").combine_chunks().flatten(), dtype=np.float64).reshape(len(query), -1)
        ids, last = group.column("ids").to_pylist(), group.column("last").to_pylist()
        asked, points = np.flatnonzero(query), np.flatnonzero(~query)
        out: tuple[list, list, list] = ([], [], [])
        at = np.array([last[p][0] for p in points], np.int64)
        order = np.argsort(at, kind="stable")
        points, at = points[order], at[order]
        y, length = x[points], (x[points] ** 2).sum(axis=1)
        for q in asked if len(points) else []:
            bounds = np.searchsorted(at, [last[q], np.add(last[q], 1)])
            held = np.concatenate([np.arange(a, b) for a, b in bounds.T])
            if not len(held):
                continue
            near = length[held] - 2 * y[held] @ x[q]
            # Rounding may swap near ties here, so a margin goes to the exact measure.
            edge = np.partition(near, min(k, len(held)) - 1)[min(k, len(held)) - 1]
            close = held[near <= edge + 1e-9 * (1 + abs(edge))]
            exact = np.sqrt(((y[close] - x[q]) ** 2).sum(axis=1))
            found = sorted((d, i) for d, p in zip(exact.tolist(), points[close]) for i in ids[p])[:k]
            out[0].extend([ids[q][0]] * len(found))
            out[1].extend(i for _, i in found)
            out[2].extend(d for d, _ in found)
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names=["query", "vec_id", "score"])

    return run


def _smallest_ids(k: int):
    """Each distinct vector of a task with its ``k`` smallest ids there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple, list[int]] = {}
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(tuple(v), []).append(i)
            yield pa.RecordBatch.from_arrays([pa.array([sorted(i)[:k] for i in held.values()], pa.list_(pa.int64())), pa.array([list(v) for v in held], batch.column(1).type)], names=["ids", "vector"])

    return run


def _in_parts(points: DataFrame, asked: DataFrame, parts: Column) -> DataFrame:
    """Points and queries of each group in ``parts`` parts: a point in one of them, a query in all."""
    dealt = points.withColumn("part", F.pmod(F.xxhash64("vector"), parts).cast("int"))
    return dealt.unionByName(asked.withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))).drop("parts")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, other than itself.

    Both have columns ``vec_id`` and ``vector``. Result: ``query_id, rank`` from
    1, ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller
    id. Vectors that are null, empty, zero or hold a null or non-finite component take
    no part, and only vectors of equal length are compared. Of rows with one id, that
    with the smallest vector counts. An empty table gives an empty result; other columns are ignored.
    A query has fewer than ``k`` rows only where there are no more vectors of its length.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    by_id = lambda rows: rows.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    kind = dict(vectors.dtypes)["vector"]
    distinct = by_id(vectors).mapInArrow(_smallest_ids(k + 1), f"ids array<bigint>, vector {kind}")
    distinct = distinct.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")).select("ids", "vector")
    checkpoint_root(vectors.sparkSession)
    distinct, asked = distinct.checkpoint(), by_id(queries)
    first = asked.groupBy("vector").agg(F.min("vec_id").alias("query")).checkpoint()
    wanted = first.select(F.array("query").alias("ids"), "vector")
    n_points = distinct.count()
    group = ["size", "tbl", "cell"]
    schema = f"size int, tbl int, cell bigint, query boolean, last array<int>, ids array<bigint>, vector {kind}"
    order = Window.partitionBy("query").orderBy("score", "vec_id")

    def ranked(rows: DataFrame) -> DataFrame:
        found = rows.groupBy(*group, "part").applyInArrow(_rank(k + 1), "query bigint, vec_id bigint, score double")
        return found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")

    filed, looking = distinct.mapInArrow(_file(n_points, tables, False), schema), wanted.mapInArrow(_file(n_points, tables, True), schema)
    parts = F.lit(1)
    if n_points > TASK_VECTORS:
        # Many vectors that are close to each other, but not equal, can fill one cell.
        full = filed.groupBy(*group).count().where(F.col("count") > TASK_VECTORS).select(*group, F.ceil(F.col("count") / TASK_VECTORS).alias("parts"))
        full, parts = full.checkpoint(), F.coalesce("parts", F.lit(1))
        filed, looking = filed.join(full, group, "left"), looking.join(full, group, "left")
    best = ranked(_in_parts(filed, looking, parts)).checkpoint()
    enough = best.groupBy("query").count().where(F.col("count") > k).select("query")
    short = first.join(enough, "query", "left_anti").select(F.array("query").alias("ids"), "vector").checkpoint()
    if not short.isEmpty():
        one_cell = lambda rows, query: rows.select(F.size("vector").alias("size"), F.lit(-1).alias("tbl"), F.lit(0).cast("bigint").alias("cell"), F.lit(query).alias("query"), F.array(F.lit(0)).alias("last"), "ids", "vector")
        same_size = one_cell(distinct, False).join(F.broadcast(short.select(F.size("vector").alias("size")).distinct()), "size", "left_semi")
        every = _in_parts(same_size, one_cell(short, True), F.lit(1 + n_points // TASK_VECTORS))
        best = best.join(enough, "query", "left_semi").unionByName(ranked(every))
    own = asked.join(first, "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = own.join(best, "query").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where(F.col("vec_id") % 100 == 0))
