"""Readers and writers for plain text, delimited text and edge lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of every file under ``path``, column ``line``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = "\t") -> DataFrame:
    """Typed scan of separator-delimited text with no header and no quoting.

    Extra fields are dropped, however many; missing, empty or unparseable
    fields are null. Blank lines give no row.
    """
    fields = StructType.fromDDL(schema).fields
    parts = F.split(F.col("line"), r"\Q" + sep + r"\E", len(fields) + 1)
    values = [F.nullif(F.get(parts, F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
    return read_lines(spark, path).where(F.trim("line") != "").select(*values)


def read_numberable_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of plain text files as ``line_id, book, text``, ready for numbering.

    ``book`` is the file's name; ``line_id`` rises along each file and has gaps.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("book"), F.col("value").alias("text")
    )


def read_edges(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Edge list of whitespace-separated integers as ``src, dst`` (bigint).

    Blank lines give no row; a missing or non-integer field is null.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"^\s+", ""), r"\s+", -1)
    return (
        read_lines(spark, path)
        .where(F.col("line").rlike(r"\S"))
        .select(F.get(fields, 0).try_cast("bigint").alias("src"), F.get(fields, 1).try_cast("bigint").alias("dst"))
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", parts: int | None = None, overwrite: bool = False) -> None:
    """Writes rows as separator-delimited part files, verbatim: no quoting or trimming.

    An existing ``path`` is an error unless ``overwrite`` is set.
    """
    out = df.repartition(parts) if parts else df
    render_delimited(out, sep).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def render_json(df: DataFrame) -> DataFrame:
    """Each whole row as one JSON text, column ``record``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"))


def render_delimited(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Each whole row as one separator-joined text, column ``record``; a null is an empty field."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("record"))


def write_sorted_text(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    fmt: str = "json",
    overwrite: bool = False,
) -> None:
    """Writes part files whose concatenation in name order is globally sorted.

    ``orderBy`` range-partitions the rows, so part i holds a contiguous key
    range below that of part i + 1; each row is one text record (JSON or
    tab-separated).
    """
    ordered = df.orderBy(*order_by)
    records = render_json(ordered) if fmt == "json" else render_delimited(ordered)
    records.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_many(df: DataFrame, outputs: dict[str, Callable[[DataFrame], None]]) -> None:
    """Feeds one computed input to several writers, computing it once.

    ``outputs`` maps a name to a function that writes its branch.
    """
    shared = df.persist()
    try:
        for write in outputs.values():
            write(shared)
    finally:
        shared.unpersist()
