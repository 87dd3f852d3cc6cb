"""Text files in and out, and yearly growth, on unusual rows."""

from kiln.functions.tweets import malformed_records, tweet_fields
from kiln.operators.market import yearly_growth
from kiln.operators.text import number_lines
from kiln.sources.framed_json import read_framed_objects
from kiln.sources.text import read_delimited, read_numberable_lines, write_delimited
from tests.oracle import assert_rows_equal


def test_marks_and_nulls_are_written_verbatim(spark, tmp_path):
    out = str(tmp_path / "out")
    write_delimited(spark.createDataFrame([("#tag", None, 3)], "word string, note string, n int"), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["#tag\t\t3"]


def test_dates_outside_the_calendar_do_not_count(spark):
    quotes = spark.createDataFrame([("A", 19900000, 1.0), ("A", 19900102, 2.0), ("A", 19901228, 4.0)], "ticker string, date int, open double")
    assert [r.growth for r in yearly_growth(quotes).collect()] == [2.0]


def test_very_wide_short_and_blank_lines_are_read(spark, tmp_path):
    src = str(tmp_path / "in")
    lines = ["1.5 7 a", " ".join(["9"] * 30_000), "", "2.5", "3.5 x  d"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(src)
    got = read_delimited(spark, src, "time string, n bigint, host string", " ").collect()
    assert_rows_equal(got, [("1.5", 7, "a"), ("9", 9, "9"), ("2.5", None, None), ("3.5", None, None)])


def test_plain_text_files_are_numbered_in_file_order(spark, tmp_path):
    for name, n in (("a.txt", 300), ("b.txt", 5)):
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in range(1, n + 1)))
    numbered = number_lines(read_numberable_lines(spark, str(tmp_path))).collect()
    assert len(numbered) == 305
    assert all(r.text == f"line {r.line_no}" for r in numbered)


def test_framed_objects_end_where_they_should(spark, tmp_path):
    # Made-up records; two lines are deliberately malformed.
    (tmp_path / "dump.json").write_text(
        '[\n {\n  "id": 1,\n  "user": {\n   "screen_name": "}"\n  }\n },\n {"id": 5} trailing,\n {"id": 2},\n not json }\n][\n {\n  "id": 3\n }\n]\n'
    )
    rows = read_framed_objects(spark, str(tmp_path / "dump.json"))
    assert sorted(r.tweet_id for r in tweet_fields(rows, keep=()).collect()) == [1, 2, 3]
    assert [r.json for r in malformed_records(rows, keep=()).collect()] == ['{"id": 5} trailing']
