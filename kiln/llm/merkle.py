"""Merkle manifest of a table: one digest stands for all rows, and every row can prove that it belongs.

Each row is hashed to a leaf. Within a group, 16 neighbours at a time are hashed
to their parent until one digest is left, and the groups' digests likewise up to
the root. ``write_manifest`` stores the levels as rows linked to their parents;
``prove`` climbs from the leaves to the root with a recursive query.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 16
TOP = -1  # Names the tree over the groups' digests.


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in UTF-8 bytes, a colon and the value."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _place(rows: DataFrame, path: str) -> DataFrame:
    """Adds ``tree``, which rises with ``grp`` (null first), the group's size ``n`` and the place ``pos`` by ``ord`` and ``hash``.

    Rows are sorted over all tasks and written. Their places follow from how many
    each part holds, so no task needs a whole group.
    """
    at = F.monotonically_increasing_id().alias("_at")
    rows.orderBy(F.asc_nulls_first("grp"), F.asc_nulls_first("ord"), "hash").select("*", at).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    group = Window.partitionBy("grp")
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("grp", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first")).select(
        F.col("grp").alias("_grp"), F.col("_part").alias("_p"), F.min("_first").over(group).alias("tree"), F.sum("_rows").over(group).alias("n"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = rows.join(parts, F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("_part") == F.col("_p")))
    return placed.withColumn("pos", F.col("_at") + F.col("_shift")).drop("_grp", "_p", "_part", "_at", "_shift", "grp", "ord")


def _grow(level: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes all nodes of the trees over ``level`` (node, tree, n, pos, hash), level by level. Returns the topmost ones."""
    spark = level.sparkSession
    widest = level.agg(F.max("n")).first()[0] or 0
    tops, height = None, 0
    while True:
        up = F.concat_ws("/", F.col("tree"), F.lit(height + 1), F.expr(f"pos DIV {FANOUT}"))
        path = os.path.join(folder, "nodes", f"{name}-{height}")
        level.withColumn("parent", F.when(F.col("n") > 1, up)).write.parquet(path)
        level = spark.read.parquet(path)
        done = level.where(F.col("parent").isNull())
        tops = tops.unionByName(done) if tops else done
        if widest <= 1:
            return tops
        run = level.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node"), "tree", F.ceil(F.col("n") / FANOUT).alias("n"), F.expr(f"pos DIV {FANOUT}").alias("pos"))
        hashes = F.transform(F.array_sort(F.collect_list(F.struct("pos", "hash"))), lambda c: c["hash"])
        level = run.agg(F.sha2(F.concat_ws("", hashes), 256).alias("hash"))
        height, widest = height + 1, -(-widest // FANOUT)


def write_manifest(rows: DataFrame, folder: str, columns: Sequence[str], key: str, group: str, received: Mapping[str, str] | None = None) -> None:
    """Hashes ``columns`` of every row and stores the tree over them in the new folder ``folder``, which all executors share.

    Leaves stand by ``key`` (null first) within their ``group``, groups in the order
    of their names (null first). Rows that share a key stand by their digests; equal
    rows each have a leaf. ``received`` names, for columns that may have changed since,
    the column that holds the value to check. Other columns of ``rows`` don't matter.
    An empty table gives an empty manifest.
    """
    received = received or {}
    leaves = rows.select(
        F.col(group).alias("grp"), F.col(key).alias("ord"), F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("hash"), row_digest([F.col(received.get(c, c)) for c in columns]).alias("received"))
    placed = _place(leaves, os.path.join(folder, "sorted")).withColumn("node", F.concat_ws("/", "tree", F.lit(0), "pos"))
    placed.write.parquet(os.path.join(folder, "leaves"))
    tops = _grow(rows.sparkSession.read.parquet(os.path.join(folder, "leaves")).drop("key", "received"), folder, "group")
    tops = tops.select("node", "hash", F.lit(TOP).alias("grp"), F.col("tree").alias("ord"))
    _grow(_place(tops, os.path.join(folder, "tops")).withColumn("tree", F.lit(TOP)), folder, "top")


CLIMB_SQL = """
WITH RECURSIVE climb(node, hash, parent, subroot, members, folds, above) AS (
    SELECT node, hash, parent, CAST(NULL AS STRING), members, folds, '' FROM {start}
    UNION ALL
    SELECT r.node, r.hash, r.parent, coalesce(c.subroot, IF(r.over_groups, c.hash, NULL)), c.members,
           transform(c.folds, f -> sha2(concat_ws('', transform(r.children, s -> IF(s.node = c.node, f, s.hash))), 256)),
           concat(c.above, concat_ws('', transform(filter(r.children, s -> s.node <> c.node), s -> s.hash)))
    FROM climb c JOIN {runs} r ON c.parent = r.node
)
SELECT members, folds, above, coalesce(subroot, hash) AS subroot, hash AS root FROM climb WHERE parent IS NULL LIMIT ALL
"""


def prove(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of a manifest: key, leaf, subroot, root, proof_sha256, folded_root, verified.

    A proof is the row's siblings on every level, left to right, from the leaf to
    the root; proof_sha256 is the digest of them all. ``folded_root`` is the root that
    they give with the received row, which is verified when that is the root.
    The leaves of one run have the same siblings above it, so one row climbs for up
    to 16 of them and carries a fold for each.
    """
    nodes = spark.read.parquet(os.path.join(folder, "nodes", "*"))
    # The digests of the groups are stored twice: without a parent in their own tree, and with one in that above.
    over = F.substring_index("parent", "/", 1) == str(TOP)
    linked = nodes.groupBy("node", "hash").agg(F.max("parent").alias("parent"))
    child = F.struct("pos", "node", "hash")
    families = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_run"), over.alias("over_groups")).agg(F.array_sort(F.collect_list(child)).alias("children"))
    runs = linked.join(families, F.col("node") == F.col("_run")).drop("_run")

    # A group's only leaf is its digest; other leaves start from the run they are in.
    leaves = spark.read.parquet(os.path.join(folder, "leaves"))
    first = F.when(F.col("n") > 1, F.concat_ws("/", F.col("tree"), F.lit(1), F.expr(f"pos DIV {FANOUT}"))).otherwise(F.col("node"))
    members = leaves.groupBy(first.alias("_first"), (F.col("n") > 1).alias("_hashed")).agg(F.array_sort(F.collect_list(F.struct("pos", "key", "hash", "received"))).alias("members"))
    fold = F.transform("members", lambda m: F.when(~F.col("_hashed"), m["received"]).otherwise(
        F.sha2(F.concat_ws("", F.transform("members", lambda s: F.when(s["pos"] == m["pos"], m["received"]).otherwise(s["hash"]))), 256)))
    start = linked.join(members, F.col("node") == F.col("_first")).select("node", "hash", "parent", "members", fold.alias("folds"))

    top = spark.sql(CLIMB_SQL, start=start, runs=runs)
    row = top.select("*", F.posexplode("members").alias("_i", "_m"))
    beside = F.concat_ws("", F.transform(F.filter("members", lambda s: s["pos"] != F.col("_m.pos")), lambda s: s["hash"]))
    return row.select(
        F.col("_m.key").alias("key"), F.col("_m.hash").alias("leaf"), "subroot", "root",
        F.sha2(F.concat(beside, "above"), 256).alias("proof_sha256"), F.get("folds", F.col("_i")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
