"""Word, bigram and line operators over a table of text lines.

Counting is ``explode`` then ``groupBy().count()``: the partial aggregate
collapses hot words (Zipf heads, the empty token) inside each task before the
shuffle. Line numbering never puts all lines of a book (or the corpus) in one
task: the order key is cut into blocks of equal width, rows are numbered per
block, and a small table of block offsets makes the numbers
global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.tokens import WHITESPACE, normalized_word_pairs, normalized_words, split_spaces, split_words
from kiln.operators.ranking import best_per_group, top_n_per_group


def tokens(lines: DataFrame, text: str = "text", keep: Sequence[str] = (), delimiters: str = WHITESPACE) -> DataFrame:
    """One row per word with its 0-based position: ``*keep, pos, word``."""
    return lines.select(*keep, F.posexplode(split_words(text, delimiters)).alias("pos", "word"))


def space_tokens(lines: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space token, empty tokens included: ``*keep, pos, word``."""
    return lines.select(*keep, F.posexplode(split_spaces(text)).alias("pos", "word"))


def normalized_tokens(lines: DataFrame, text: str = "text", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per lower-cased normalised word: ``*keep, pos, word``."""
    return lines.select(*keep, F.posexplode(normalized_words(text)).alias("pos", "word"))


def line_bigrams(lines: DataFrame, text: str = "text", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per pair of adjacent normalised words in a line: ``*keep, pos, bigram``."""
    pairs = lines.select(*keep, F.posexplode(normalized_word_pairs(text)).alias("pos", "_p"))
    return pairs.select(*keep, "pos", F.concat_ws(" ", "_p.first", "_p.second").alias("bigram"))


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every whitespace-delimited word, case and punctuation kept."""
    words = lines.select(F.explode(split_words(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sorted_word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Counts of single-space tokens (empties included), ascending by count then word."""
    counts = space_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").asc(), F.col("word").asc())


def bigram_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every pair of adjacent normalised words within a line."""
    pairs = lines.select(F.explode(normalized_word_pairs(text)).alias("_p"))
    pairs = pairs.select(F.concat_ws(" ", "_p.first", "_p.second").alias("bigram"))
    return pairs.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def top_bigram_by_initial(lines: DataFrame, text: str = "text") -> DataFrame:
    """The commonest bigram for each first character; ties go to the smallest bigram."""
    counts = bigram_count(lines, text).withColumn("initial", F.substring("bigram", 1, 1))
    return best_per_group(counts, "initial", "n", "bigram").select("initial", "bigram", "n")


def top_words_per_book(lines: DataFrame, k: int = 10, text: str = "text", book: str = "book") -> DataFrame:
    """The k commonest words of each book, ranked 1..k by count then word."""
    counts = tokens(lines, text, keep=[book]).groupBy(book, "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, book, k, "n", "word", rank_col="word_rank")
    return ranked.select(book, "word_rank", "word", "n")


def book_word_stats(lines: DataFrame, text: str = "text", book: str = "book") -> DataFrame:
    """Per book: lines, lines without words, word tokens and distinct words."""
    per_line = lines.select(book, split_words(text).alias("w"))
    stats = per_line.groupBy(book).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.size("w") == 0, F.lit(1))).alias("empty_lines"),
        F.sum(F.size("w")).cast("bigint").alias("tokens"),
    )
    # explode_outer plus a filter on its output keeps the optimizer from
    # copying the split into an inferred filter below the generator.
    distinct = (
        per_line.select(book, F.explode_outer("w").alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy(book)
        .agg(F.count_distinct("word").alias("distinct_words"))
    )
    joined = stats.join(distinct, book, "left")
    return joined.select(book, "lines", "empty_lines", "tokens", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"))


def approx_distinct_words(lines: DataFrame, text: str = "text", book: str = "book", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words of each book that has any."""
    words = lines.select(book, F.explode(split_words(text)).alias("word"))
    return words.groupBy(book).agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_estimate"))


def gapless_row_number(
    df: DataFrame,
    order_by: str,
    group: Sequence[str] = (),
    out: str = "row_no",
    block_ids: int = 1 << 20,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group by the integer ``order_by``.

    ``order_by`` must be present and unique within a group. So the rows whose
    ids fall into one run of ``block_ids`` integers are at most that many per
    group: a window numbers each such block, and a table with one row per block
    and group holds how many rows come before it. No task ever holds a whole group.
    """
    start = F.col(order_by) - F.pmod(F.col(order_by), F.lit(block_ids))
    keyed = df.withColumn("_blk", start)
    counts = keyed.groupBy("_blk", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", *group, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_blk", *group).orderBy(order_by)
    k, o = keyed.withColumn("_local", F.row_number().over(local)).alias("_k"), offsets.alias("_o")
    cond = [F.col(f"_k.{c}").eqNullSafe(F.col(f"_o.{c}")) for c in ("_blk", *group)]
    return k.join(o, cond).select(
        *[F.col(f"_k.{c}") for c in df.columns],
        (F.col("_o._offset") + F.col("_k._local")).alias(out),
    )


def number_lines(
    lines: DataFrame,
    order_by: str = "line_id",
    group: Sequence[str] = ("book",),
    text: str = "text",
) -> DataFrame:
    """Each line with its gapless 1-based number and ``contents`` = number, space, text."""
    numbered = gapless_row_number(lines, order_by, group, out="line_no")
    return numbered.withColumn("contents", F.concat(F.col("line_no").cast("string"), F.lit(" "), F.col(text)))
