"""A search index over books: which books hold a word, where it first occurs and how much it sets each apart.

The index is stored on shelves, folders of the words with one hash, each sorted
by word. Looking up a word opens one folder only, and in it the part whose
range of words holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.tokens import normalized_words

SHELVES = 64
INDEX_COLUMNS = ["word", "book", "occurrences", "lines", "first_line_id", "weight"]


def book_index(lines: DataFrame) -> DataFrame:
    """One row per word and book that holds it.

    ``weight`` is the word's share of the book's words times ln(books / books with the word).
    Each line's words are sorted, so that the first of equal ones marks the line.
    """
    sorted_words = lines.select("book", "line_id", F.array_sort(normalized_words("text")).alias("w"))
    marked = F.transform("w", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (F.get("w", i - 1) != w)).cast("int").alias("first")))
    words = sorted_words.select("book", "line_id", F.explode(marked).alias("m"))
    counts = words.groupBy(F.col("m.word").alias("word"), "book").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("m.first").alias("lines"), F.min("line_id").alias("first_line_id"))
    sizes = lines.groupBy("book").agg(F.sum(F.size(normalized_words("text"))).alias("size")).where(F.col("size") > 0)
    holding = F.count(F.lit(1)).over(Window.partitionBy("word"))
    weight = F.col("occurrences") / F.col("size") * F.ln(sizes.agg(F.count(F.lit(1))).scalar() / F.col("holding"))
    return counts.withColumn("holding", holding).join(sizes, "book").withColumn("weight", weight).select(*INDEX_COLUMNS)


def _shelf(word: Column, shelves: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shelves)).cast("int")


def store_index(index: DataFrame, path: str, shelves: int = SHELVES) -> None:
    """Writes an index to the new folder ``path``."""
    placed = index.withColumn("shelf", _shelf(F.col("word"), shelves)).repartition("shelf")
    placed.sortWithinPartitions("shelf", "word", "book").write.partitionBy("shelf").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def look_up(spark: SparkSession, path: str, word: str, shelves: int = SHELVES) -> DataFrame:
    """The books that hold a word, heaviest first. ``word`` is taken in lower case, as the index holds it."""
    word = word.lower()
    shelf = spark.range(1).select(_shelf(F.lit(word), shelves)).first()[0]
    found = spark.read.parquet(path).where((F.col("shelf") == shelf) & (F.col("word") == word))
    return found.select(*INDEX_COLUMNS).orderBy(F.desc("weight"), "book")
