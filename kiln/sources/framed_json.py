"""Reading files of concatenated, pretty-printed JSON arrays.

Such files look like::

    [
     {
      "text": "one"
     },
     {
      "text": "two"
     }
    ][
     {
      "text": "three"
     }
    ]

Every top-level object opens on a line holding one space and ``{``; nested
lines are indented further. Reading the files as text records separated by
that opener gives one fragment per object on any split boundary (the Hadoop
line reader handles a multi-byte separator across splits). An object spread
over lines ends at its own closing line (one space and ``}``), an object on one
line at the end of it, and each gets its ``{`` back; whatever follows, such as
brackets or a malformed line, is no part of it. A malformed object stays
malformed and is skipped by the parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPENER = "\n {"


def read_framed_objects(spark: SparkSession, path: str | Sequence[str], opener: str = OPENER) -> DataFrame:
    """One row per top-level object, column ``json`` (its text); an empty file gives no rows."""
    paths = [path] if isinstance(path, str) else list(path)
    frags = spark.read.option("lineSep", opener).text(paths).where(~F.col("value").startswith("["))
    spread = F.regexp_extract("value", r"(?s)\A(\s*\n.*?\n \}),?\s*(?:\n|\z)", 1)
    one_line = F.regexp_extract("value", r"\A([^\n]*?),?\s*(?:\n|\z)", 1)
    body = F.when(F.col("value").rlike(r"\A\s*\n"), spread).otherwise(one_line)
    return frags.select(body.alias("b")).where(F.col("b") != "").select(F.concat(F.lit("{"), F.col("b")).alias("json"))
