"""Text jobs over ``book_lines`` (line_id, book, text): word and bigram counts, numbering, stats.

The ``*_job`` functions read plain text files and write text part files,
the way a corpus arrives on a cluster; the others read the Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import search
from kiln.operators import text as ops
from kiln.session import scratch_path
from kiln.sources.tables import read_table
from kiln.sources.text import read_lines, write_delimited, write_sorted_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace-delimited word."""
    return ops.word_count(_lines(spark, tables_dir))


def sorted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens, empties included, in ascending order of count."""
    return ops.sorted_word_count(_lines(spark, tables_dir))


def normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens with their positions in the line."""
    return ops.normalized_tokens(_lines(spark, tables_dir))


def line_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bigram occurrence with its line and position."""
    return ops.line_bigrams(_lines(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every bigram of normalised words."""
    return ops.bigram_count(_lines(spark, tables_dir))


def top_bigram_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commonest bigram for each first character."""
    return ops.top_bigram_by_initial(_lines(spark, tables_dir))


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of each book prefixed with its gapless line number."""
    out = ops.number_lines(_lines(spark, tables_dir), "line_id", ("book",))
    return out.select("line_id", "book", "line_no", "contents")


def numbered_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the corpus numbered as one gapless sequence by line_id."""
    out = ops.number_lines(_lines(spark, tables_dir), "line_id", ())
    return out.select("line_id", "line_no", "contents")


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k commonest words of each book."""
    return ops.top_words_per_book(_lines(spark, tables_dir), k)


def book_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, empty lines, word tokens and distinct words."""
    return ops.book_word_stats(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per book."""
    return ops.approx_distinct_words(_lines(spark, tables_dir))


# ---------------------------------------------------------------- text-file jobs


def word_count_job(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> None:
    """Reads every line under ``input_path`` and writes ``word<TAB>n`` part files.

    An existing output folder is refused unless ``overwrite`` is set.
    """
    counts = ops.word_count(read_lines(spark, input_path), text="line")
    write_delimited(counts, output_path, sep="\t", overwrite=overwrite)


def sorted_word_count_job(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> None:
    """Writes single-space token counts as JSON records, globally ordered across part files."""
    counts = ops.sorted_word_count(read_lines(spark, input_path), text="line")
    write_sorted_text(counts, output_path, [F.col("n").asc(), F.col("word").asc()], fmt="json", overwrite=overwrite)


def top_bigram_by_initial_job(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> None:
    """Counts bigrams, picks the winner per initial and writes tab-separated part files."""
    winners = ops.top_bigram_by_initial(read_lines(spark, input_path), text="line")
    write_delimited(winners, output_path, sep="\t", overwrite=overwrite)


def book_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index of all words in all books."""
    path = scratch_path(spark, "book-index")
    search.store_index(search.book_index(read_table(spark, tables_dir, "book_lines")), path)
    return search.read_index(spark, path)


# ---------------------------------------------------------------- reference SQL

_WORDS = r"list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '')"
_NORM = r"""list_filter(regexp_split_to_array(lower(text), '[ \t0-9\\+.!?,;:''"()\[\]{}&\-/]+'), lambda x: x <> '')"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) GROUP BY word
"""

SORTED_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM book_lines)
GROUP BY word ORDER BY n, word
"""

NORMALIZED_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INT) AS pos, unnest(w) AS word
FROM (SELECT line_id, {_NORM} AS w FROM book_lines)
"""

LINE_BIGRAMS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(b, 1) - 1 AS INT) AS pos, unnest(b) AS bigram
FROM (SELECT line_id, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) AS b
      FROM (SELECT line_id, {_NORM} AS w FROM book_lines))
"""

BIGRAM_COUNTS_SQL = f"""
SELECT bigram, count(*) AS n FROM ({LINE_BIGRAMS_SQL}) GROUP BY bigram
"""

TOP_BIGRAM_BY_INITIAL_SQL = f"""
SELECT initial, bigram, n FROM (
  SELECT substring(bigram, 1, 1) AS initial, bigram, n,
         row_number() OVER (PARTITION BY substring(bigram, 1, 1) ORDER BY n DESC, bigram) AS r
  FROM ({BIGRAM_COUNTS_SQL})) WHERE r = 1
"""

NUMBERED_LINES_SQL = """
SELECT line_id, book, line_no, CAST(line_no AS VARCHAR) || ' ' || text AS contents
FROM (SELECT *, row_number() OVER (PARTITION BY book ORDER BY line_id) AS line_no FROM book_lines)
"""

NUMBERED_CORPUS_LINES_SQL = """
SELECT line_id, line_no, CAST(line_no AS VARCHAR) || ' ' || text AS contents
FROM (SELECT *, row_number() OVER (ORDER BY line_id) AS line_no FROM book_lines)
"""

TOP_WORDS_PER_BOOK_SQL = f"""
SELECT book, CAST(word_rank AS INT) AS word_rank, word, n FROM (
  SELECT book, word, n, row_number() OVER (PARTITION BY book ORDER BY n DESC, word) AS word_rank
  FROM (SELECT book, word, count(*) AS n FROM (SELECT book, unnest({_WORDS}) AS word FROM book_lines) GROUP BY book, word))
WHERE word_rank <= 10
"""

BOOK_WORD_STATS_SQL = f"""
WITH l AS (SELECT book, {_WORDS} AS w FROM book_lines),
     s AS (SELECT book, count(*) AS lines, count(*) FILTER (WHERE len(w) = 0) AS empty_lines,
                  CAST(sum(len(w)) AS BIGINT) AS tokens FROM l GROUP BY book),
     d AS (SELECT book, count(DISTINCT word) AS distinct_words FROM (SELECT book, unnest(w) AS word FROM l) GROUP BY book)
SELECT s.book, lines, empty_lines, tokens, coalesce(distinct_words, 0) AS distinct_words FROM s LEFT JOIN d USING (book)
"""

BOOK_SEARCH_INDEX_SQL = f"""
WITH w AS (SELECT word, book, line_id FROM ({NORMALIZED_TOKENS_SQL}) JOIN book_lines USING (line_id)),
     i AS (SELECT word, book, count(*) AS occurrences, count(DISTINCT line_id) AS lines, min(line_id) AS first_line_id FROM w GROUP BY ALL),
     t AS (SELECT book, count(*) AS t FROM w GROUP BY book)
SELECT word, book, occurrences, lines, first_line_id,
       occurrences / t * ln((SELECT count(*) FROM t) / count(*) OVER (PARTITION BY word)) AS weight
FROM i JOIN t USING (book)
"""
