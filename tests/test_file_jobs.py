"""Jobs that read and write text files give the rows of the same query over the tables."""

import json

import pytest
from pyspark.sql import functions as F

from kiln.plans import census, graph, market, network, social, text
from kiln.sources.text import render_delimited, write_delimited
from tests.oracle import duck


def lines(spark, path):
    return [r.value for r in spark.read.text(str(path)).collect()]


def rendered(df):
    return [r.record for r in render_delimited(df).collect()]


@pytest.fixture()
def table_file(spark, small_dir, tmp_path):
    """Writes a table's columns, or the given ones, as separated text and returns the folder."""

    def write(name, sep, *columns):
        path = str(tmp_path / name)
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        write_delimited(table.select(*columns) if columns else table, path, sep)
        return path

    return write


@pytest.fixture()
def trace_and_verdicts(table_file):
    trace = table_file("conn_trace", " ", "time", "conn_id", "src_ip", F.lit(">").alias("to"), "dst_ip", "proto", "protodata")
    return trace, table_file("block_verdicts", " ")


@pytest.fixture()
def tweet_dump(small_dir, tmp_path):
    """The well-formed tweets of the table as two concatenated, pretty-printed arrays."""
    texts = duck(small_dir).execute("SELECT json FROM tweet_records WHERE json_valid(json) ORDER BY record_id").fetchall()
    tweets = [json.loads(t) for (t,) in texts]
    path = tmp_path / "dump.json"
    path.write_text(json.dumps(tweets[:40], indent=1) + json.dumps(tweets[40:], indent=1))
    return str(path)


def test_blocked_by_source(spark, small_dir, tmp_path, trace_and_verdicts):
    network.blocked_by_source_job(spark, *trace_and_verdicts, str(tmp_path / "out"))
    expected = network.blocked_by_source(spark, small_dir)
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(expected))


def test_firewall_report(spark, small_dir, tmp_path, trace_and_verdicts):
    network.firewall_report_job(spark, *trace_and_verdicts, str(tmp_path / "log"), str(tmp_path / "top"))
    log = network.firewall_log(spark, small_dir)
    assert len(lines(spark, tmp_path / "log")) == log.count() > 0
    assert sorted(lines(spark, tmp_path / "top")) == sorted(rendered(network.firewall_top_sources(spark, small_dir)))


def test_top_fanout_hosts(spark, small_dir, tmp_path, table_file):
    trace = table_file("net_trace", " ", "time", F.lit("IP").alias("ip"), "src_ip", F.lit(">").alias("to"), "dst_ip", "proto", "protodata")
    network.top_fanout_hosts_job(spark, trace, str(tmp_path / "out"))
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(network.top_fanout_hosts(spark, small_dir)))


def test_top_bigram_by_initial(spark, small_dir, tmp_path, table_file):
    text.top_bigram_by_initial_job(spark, table_file("book_lines", " ", "text"), str(tmp_path / "out"))
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(text.top_bigram_by_initial(spark, small_dir)))


@pytest.mark.parametrize(
    "job,query",
    [
        (social.top_hashtags_job, social.top_hashtags),
        (social.most_followed_users_job, social.most_followed_users),
        (social.prolific_user_hashtags_job, social.prolific_user_hashtags),
    ],
)
def test_tweet_dump_reports(spark, small_dir, tmp_path, tweet_dump, job, query):
    job(spark, tweet_dump, str(tmp_path / "out"))
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(query(spark, small_dir)))


def test_quarantine_splits_all_records(spark, small_dir, tmp_path):
    parsed, malformed = str(tmp_path / "parsed"), str(tmp_path / "malformed")
    social.quarantine_job(spark, f"{small_dir}/tweet_records.parquet", parsed, malformed)
    ids = lambda df: sorted(r.record_id for r in df.select("record_id").collect())
    assert ids(spark.read.parquet(parsed)) == ids(social.tweet_fields(spark, small_dir))
    assert ids(spark.read.parquet(malformed)) == ids(social.malformed_tweet_records(spark, small_dir))


def test_largest_states(spark, small_dir, tmp_path, table_file):
    census.largest_states_job(spark, table_file("tracts", "\t"), str(tmp_path / "out"))
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(census.largest_states(spark, small_dir)))


def test_top_growth_and_rejected_quotes(spark, small_dir, tmp_path, table_file):
    rejected = str(tmp_path / "rejected")
    market.top_growth_job(spark, table_file("stock_quotes", ","), str(tmp_path / "out"), rejected_path=rejected)
    assert lines(spark, tmp_path / "out") == rendered(market.top_growth_ticker(spark, small_dir))
    assert sorted(rendered(spark.read.parquet(rejected))) == sorted(rendered(market.rejected_quotes(spark, small_dir)))


@pytest.mark.parametrize(
    "job,query",
    [
        (graph.top_patents_job, graph.top_patents),
        (graph.top_influential_patents_job, graph.top_influential_patents),
        (graph.clustering_job, graph.citation_clustering),
    ],
)
def test_edge_file_reports(spark, small_dir, tmp_path, table_file, job, query):
    job(spark, table_file("citations", "\t"), str(tmp_path / "out"))
    assert sorted(lines(spark, tmp_path / "out")) == sorted(rendered(query(spark, small_dir)))
