import pytest
from pyspark.sql import functions as F

from kiln.operators import search
from kiln.operators import text as ops
from kiln.plans import text as plan
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (plan.word_counts, plan.WORD_COUNTS_SQL, False),
    (plan.sorted_word_counts, plan.SORTED_WORD_COUNTS_SQL, True),
    (plan.normalized_tokens, plan.NORMALIZED_TOKENS_SQL, False),
    (plan.line_bigrams, plan.LINE_BIGRAMS_SQL, False),
    (plan.bigram_counts, plan.BIGRAM_COUNTS_SQL, False),
    (plan.top_bigram_by_initial, plan.TOP_BIGRAM_BY_INITIAL_SQL, False),
    (plan.numbered_lines, plan.NUMBERED_LINES_SQL, False),
    (plan.numbered_corpus_lines, plan.NUMBERED_CORPUS_LINES_SQL, False),
    (plan.top_words_per_book, plan.TOP_WORDS_PER_BOOK_SQL, False),
    (plan.book_word_stats, plan.BOOK_WORD_STATS_SQL, False),
    (plan.book_search_index, plan.BOOK_SEARCH_INDEX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql, ordered):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


@pytest.fixture()
def lines(spark):
    rows = [(1, "b", "The cat sat"), (2, "b", "the  cat\tran."), (3, "b", ""), (4, "b", "solo")]
    return spark.createDataFrame(rows, "line_id bigint, book string, text string")


def test_hand_worked_tokenisations(lines):
    assert_rows_equal(ops.word_count(lines).collect(),
                      [("cat", 2), ("The", 1), ("the", 1), ("sat", 1), ("ran.", 1), ("solo", 1)])
    assert [tuple(r) for r in ops.sorted_word_count(lines).collect()] == [
        ("The", 1), ("cat", 1), ("cat\tran.", 1), ("sat", 1), ("solo", 1), ("the", 1), ("", 2)]
    assert_rows_equal(ops.bigram_count(lines).collect(), [("the cat", 2), ("cat ran", 1), ("cat sat", 1)])
    assert_rows_equal(ops.top_bigram_by_initial(lines).collect(), [("c", "cat ran", 1), ("t", "the cat", 2)])


def test_numbering_does_not_depend_on_partitioning(spark, lines):
    for parts in (1, 3, 7):
        out = ops.gapless_row_number(lines.repartition(parts), "line_id", ("book",), out="line_no", block_ids=parts + 1)
        numbered = ops.number_lines(lines.repartition(parts))
        assert sorted(r.line_no for r in out.collect()) == [1, 2, 3, 4]
        assert sorted(r.contents for r in numbered.collect()) == ["1 The cat sat", "2 the  cat\tran.", "3 ", "4 solo"]


def test_numbering_spans_many_blocks(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/book_lines.parquet")
    out = ops.gapless_row_number(lines, "line_id", ("book",), out="line_no", block_ids=97)
    bad = out.groupBy("book").agg(F.count("*").alias("c"), F.max("line_no").alias("m"), F.count_distinct("line_no").alias("d"))
    assert bad.where((F.col("c") != F.col("m")) | (F.col("c") != F.col("d"))).count() == 0


def test_approx_distinct_words_within_bounds(spark, sf_dir):
    exact = {r.book: r.distinct_words for r in plan.book_word_stats(spark, sf_dir).collect() if r.distinct_words > 0}
    approx = {r.book: r.n_estimate for r in plan.approx_distinct_words(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[b] - n) / n for b, n in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_word_count_job_refuses_existing_output(spark, tmp_path, lines):
    src = tmp_path / "in"
    lines.select("text").write.text(str(src))
    out = str(tmp_path / "out")
    plan.word_count_job(spark, str(src), out)
    with pytest.raises(Exception):
        plan.word_count_job(spark, str(src), out)
    plan.word_count_job(spark, str(src), out, overwrite=True)
    got = [line.split("\t") for line in spark.read.text(out).collect() for line in [line.value]]
    assert sorted((w, int(n)) for w, n in got) == sorted(tuple(r) for r in ops.word_count(lines).collect())


def test_sorted_word_count_job_is_globally_ordered(spark, tmp_path, sf_dir):
    import glob
    import json

    src = str(tmp_path / "in")
    spark.read.parquet(f"{sf_dir}/book_lines.parquet").select("text").repartition(4).write.text(src)
    out = str(tmp_path / "out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan.sorted_word_count_job(spark, src, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            rows += [json.loads(x) for x in fh.read().split("\n") if x]
    keys = [(r["n"], r["word"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
    assert len(glob.glob(f"{out}/part-*")) > 1


def test_one_very_long_word_is_counted_quickly(spark):
    import time

    lines = spark.createDataFrame([("x" * 1_000_000 + " end",), ("y" * 1_000_000,)], "text string")
    start = time.monotonic()
    assert [r.n for r in ops.bigram_count(lines).collect()] == [1]
    assert time.monotonic() - start < 30


def test_looking_up_a_word_reads_one_shelf(spark, sf_dir, tmp_path, capsys):
    path = str(tmp_path / "index")
    search.store_index(search.book_index(spark.read.parquet(f"{sf_dir}/book_lines.parquet")), path, shelves=8)
    whole = search.read_index(spark, path)
    found = search.look_up(spark, path, "History", shelves=8)
    assert found.count() == whole.where("word = 'history'").count() > 0
    found.explain("formatted")
    plan_text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(shelf" in plan_text and "EqualTo(word,history)" in plan_text


def test_tokens_keep_their_positions(lines):
    assert_rows_equal(ops.tokens(lines, keep=["line_id"]).where("line_id = 2").collect(), [(2, 0, "the"), (2, 1, "cat"), (2, 2, "ran.")])
    assert_rows_equal(ops.space_tokens(lines, keep=["line_id"]).where("line_id > 1").collect(), [(2, 0, "the"), (2, 1, ""), (2, 2, "cat\tran."), (3, 0, ""), (4, 0, "solo")])
