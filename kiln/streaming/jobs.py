"""Streaming jobs: line numbering, keyword and word counts, discounts, hashtag
scores, firewall joins and per-minute packet counts.

Each ``start_*`` function takes a streaming DataFrame and an output folder
and starts its queries (``availableNow`` by default: work off everything
that has arrived, then stop; pass ``once=False`` to keep running). Each
``read_*`` function reads the current result back as a batch table. Every
output folder holds its own checkpoints, so a job started again on the
same folder resumes where it stopped, without gaps or repeats.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from kiln.functions.network import epoch_second, floor_to
from kiln.functions.tokens import BLANKS, split_words
from kiln.functions.tweets import tweet_fields
from kiln.operators.network import BLOCKED, blocked_connections, firewall_log, tcp_destinations
from kiln.operators.purchases import DEFAULT_TIERS, customer_totals, tiered_discount
from kiln.operators.social import hashtag_scores
from kiln.operators.text import gapless_row_number, word_count
from kiln.streaming.sinks import CarriedTable, changelog, read_changelog, start_changelog, start_files, start_snapshot

# Keywords counted by default.
KEYWORDS = ("history", "adventure")

COUNTS_SCHEMA = "keyword string, n bigint"
NUMBERED_SCHEMA = "line_id bigint, book string, line_no bigint, contents string"


def _ck(out_dir: str, branch: str) -> str:
    return os.path.join(out_dir, "_checkpoints", branch)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


# ---------------------------------------------------------------- line numbering


def _reading_once(work):
    """foreachBatch body that reads a micro-batch once for everything that ``work`` does with it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Filled before use: stages that start side by side would each read the source.
            batch.count()
            work(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _number_batch(spark: SparkSession, out_dir: str, order_by: str, groups: DataFrame):
    """foreachBatch body: numbers one micro-batch, continuing each group's count.

    The running count per group is carried from batch to batch, so a replayed
    batch rewrites the same rows.
    """
    group = groups.columns[:-1]
    text = groups.columns[-1]
    counts = CarriedTable(os.path.join(out_dir, "state"), groups.select(*group, F.lit(0).cast("bigint").alias("total")).schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        if order_by not in batch.columns:
            batch = batch.withColumn(order_by, F.monotonically_increasing_id())
        lines = batch.select(order_by, *group, text)
        prev = counts.before(spark, batch_id)
        local = gapless_row_number(lines, order_by, group, out="_local")
        line_no = (F.coalesce(F.col("total"), F.lit(0)) + F.col("_local")).alias("line_no")
        numbered = local.join(prev, group, "left").select(order_by, *group, line_no, text)
        numbered = numbered.select(order_by, *group, "line_no", F.concat(F.col("line_no").cast("string"), F.lit(" "), F.col(text)).alias("contents"))
        numbered.write.mode("overwrite").json(f"{out_dir}/numbered/batch_id={batch_id}")
        added = lines.groupBy(*group).agg(F.count(F.lit(1)).alias("total"))
        counts.write(prev.unionByName(added).groupBy(*group).agg(F.sum("total").cast("bigint").alias("total")), batch_id)

    return run


def start_numbered_lines(
    lines: DataFrame, out_dir: str, order_by: str = "line_id", group: Sequence[str] = ("book",), text: str = "text", once: bool = True
) -> StreamingQuery:
    """Numbers lines per group as they arrive; each numbered line is one JSON text line.

    Within a micro-batch lines are numbered in ``order_by`` order, so lines of
    a group must arrive in that order across batches. Without an ``order_by``
    column, as in plain text files, lines keep the order of their files.
    """
    run = _reading_once(_number_batch(lines.sparkSession, out_dir, order_by, lines.select(*group, text)))
    w = lines.writeStream.foreachBatch(run).option("checkpointLocation", _ck(out_dir, "numbered"))
    return (w.trigger(availableNow=True) if once else w).start()


def read_numbered_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(NUMBERED_SCHEMA).json(os.path.join(out_dir, "numbered")).select("line_id", "book", "line_no", "contents")


# ---------------------------------------------------------------- keyword and word counts


def keyword_counts(lines: DataFrame, keywords: Sequence[str] = KEYWORDS, text: str = "text") -> DataFrame:
    """Exact, case-sensitive keyword tokens (split on runs of space and tab), counted."""
    words = lines.select(F.explode(split_words(text, BLANKS)).alias("keyword"))
    return words.where(F.col("keyword").isin(list(keywords))).groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))


def start_keyword_counts(lines: DataFrame, out_dir: str, keywords: Sequence[str] = KEYWORDS, text: str = "text", once: bool = True) -> StreamingQuery:
    """Running keyword counts: each micro-batch reports the counts it changed."""
    return start_changelog(keyword_counts(lines, keywords, text), os.path.join(out_dir, "keyword_counts"), _ck(out_dir, "keyword_counts"), ["keyword"], once=once)


def read_keyword_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "keyword_counts"), ["keyword"])


def _with_zeros(spark: SparkSession, keywords: Sequence[str]):
    """Gives every keyword a row in a table of counts."""
    wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(keywords)], "keyword string")
    return lambda counts: wanted.join(counts, "keyword", "left").select("keyword", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _start_totals(spark: SparkSession, out_dir: str, keywords: Sequence[str]) -> str:
    """Zeros for every keyword until the first batch lands; a restart keeps the last snapshot."""
    path = os.path.join(out_dir, "keyword_totals")
    if not _exists(spark, path):
        _with_zeros(spark, keywords)(spark.createDataFrame([], COUNTS_SCHEMA)).write.parquet(path)
    return path


def start_keyword_totals(lines: DataFrame, out_dir: str, keywords: Sequence[str] = KEYWORDS, text: str = "text", once: bool = True) -> StreamingQuery:
    """Keyword totals rewritten as one snapshot per batch, every keyword present (0 if unseen)."""
    path = _start_totals(lines.sparkSession, out_dir, keywords)
    shape = _with_zeros(lines.sparkSession, keywords)
    return start_snapshot(keyword_counts(lines, keywords, text), path, _ck(out_dir, "keyword_totals"), once=once, shape=shape)


def read_keyword_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "keyword_totals"))


def start_numbered_cat(lines: DataFrame, out_dir: str, keywords: Sequence[str] = KEYWORDS, once: bool = True) -> list[StreamingQuery]:
    """Three results from one reading of the lines: numbered lines, running keyword counts and keyword totals.

    Each micro-batch is read once and kept while all three are written. The counts so
    far, one row per keyword, are carried from batch to batch.
    """
    spark = lines.sparkSession
    number = _number_batch(spark, out_dir, "line_id", lines.select("book", "text"))
    counts = CarriedTable(os.path.join(out_dir, "keyword_state"), COUNTS_SCHEMA)
    report = changelog(spark, counts.before(spark, 0).schema, os.path.join(out_dir, "keyword_counts"), ["keyword"])
    totals, with_zeros = _start_totals(spark, out_dir, keywords), _with_zeros(spark, keywords)

    def run(batch: DataFrame, batch_id: int) -> None:
        number(batch, batch_id)
        added = keyword_counts(batch, keywords)
        so_far = counts.before(spark, batch_id).unionByName(added).groupBy("keyword").agg(F.sum("n").alias("n"))
        so_far = counts.write(so_far, batch_id)
        report(so_far.join(added.select("keyword"), "keyword", "left_semi"), batch_id)
        with_zeros(so_far).write.mode("overwrite").parquet(totals)

    w = lines.writeStream.foreachBatch(_reading_once(run)).option("checkpointLocation", _ck(out_dir, "numbered_cat"))
    return [(w.trigger(availableNow=True) if once else w).start()]


def start_word_counts(lines: DataFrame, out_dir: str, text: str = "text", once: bool = True) -> StreamingQuery:
    """Running counts of whitespace-delimited words."""
    return start_changelog(word_count(lines, text), os.path.join(out_dir, "word_counts"), _ck(out_dir, "word_counts"), ["word"], once=once)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "word_counts"), ["word"])


# ---------------------------------------------------------------- tweets


def start_hashtag_scores(records: DataFrame, out_dir: str, json: str = "json", once: bool = True) -> StreamingQuery:
    """Running hashtag scores net of retweets over raw tweet records; malformed records skipped."""
    scores = hashtag_scores(tweet_fields(records, json, keep=()))
    return start_changelog(scores, os.path.join(out_dir, "hashtag_scores"), _ck(out_dir, "hashtag_scores"), ["hashtag"], once=once)


def read_hashtag_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "hashtag_scores"), ["hashtag"])


# ---------------------------------------------------------------- purchases


def start_discounts(purchases: DataFrame, out_dir: str, tiers=DEFAULT_TIERS, once: bool = True) -> StreamingQuery:
    """Each purchase discounted and written as one JSON text record."""
    d = tiered_discount(purchases, tiers)
    records = d.select(F.to_json(F.struct(*[F.col(c) for c in d.columns])).alias("value"))
    return start_files(records, os.path.join(out_dir, "discounts"), _ck(out_dir, "discounts"), fmt="text", once=once)


def read_discounts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "customer_id string, customer_name string, customer_purchase int, customer_discount double"
    text = spark.read.text(os.path.join(out_dir, "discounts"))
    return text.select(F.from_json("value", schema).alias("r")).select("r.*")


def start_purchase_totals(purchases: DataFrame, out_dir: str, tiers=DEFAULT_TIERS, once: bool = True) -> StreamingQuery:
    """Running per-customer purchase count, purchase total and discount total."""
    totals = customer_totals(tiered_discount(purchases, tiers))
    return start_changelog(totals, os.path.join(out_dir, "purchase_totals"), _ck(out_dir, "purchase_totals"), ["customer_id"], once=once)


def read_purchase_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "purchase_totals"), ["customer_id"])


# ---------------------------------------------------------------- network


def start_blocked_by_source(trace: DataFrame, verdicts: DataFrame, out_dir: str, action: str = BLOCKED, once: bool = True) -> StreamingQuery:
    """Running blocked-connection counts per source: the trace stream joined to a stored verdict table."""
    blocked = blocked_connections(firewall_log(trace, verdicts.where(F.col("action") == action)), action)
    counts = blocked.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))
    return start_changelog(counts, os.path.join(out_dir, "blocked_by_source"), _ck(out_dir, "blocked_by_source"), ["src_ip"], once=once)


def read_blocked_by_source(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "blocked_by_source"), ["src_ip"])


def start_firewall_log(trace: DataFrame, verdicts: DataFrame, out_dir: str, once: bool = True) -> StreamingQuery:
    """Stream-stream inner join on conn_id: each pair is emitted once, however far apart they arrive.

    With no time bound on the join, both sides stay in the join state; a
    deployment that knows how late a verdict can be should add watermarks
    and a time-range condition so the state can be dropped.
    """
    rows = firewall_log(trace, verdicts)
    return start_files(rows, os.path.join(out_dir, "firewall_log"), _ck(out_dir, "firewall_log"), fmt="json", once=once)


def read_firewall_log(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "time string, conn_id bigint, src_ip string, dst_ip string, action string"
    return spark.read.schema(schema).json(os.path.join(out_dir, "firewall_log"))


def packet_minutes(trace: DataFrame, lateness: str | None = None) -> DataFrame:
    """Packets per UTC minute of capture time and protocol.

    ``time`` is decimal seconds since 1970; other values are left out.
    Every late row counts, and the state holds one row per minute and protocol.
    With ``lateness``, rows further behind the newest capture time are left out
    and their state is dropped.
    """
    ts = trace.select(F.timestamp_seconds(epoch_second("time")).alias("ts"), "proto").where(F.col("ts").isNotNull())
    ts = ts.withWatermark("ts", lateness) if lateness else ts
    counts = ts.groupBy(F.window("ts", "1 minute"), "proto").agg(F.count(F.lit(1)).alias("packets"))
    return counts.select(F.col("window.start").alias("minute"), "proto", "packets")


def start_packet_minutes(trace: DataFrame, out_dir: str, lateness: str | None = None, once: bool = True) -> StreamingQuery:
    return start_changelog(packet_minutes(trace, lateness), os.path.join(out_dir, "packet_minutes"), _ck(out_dir, "packet_minutes"), ["minute", "proto"], once=once)


def read_packet_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "packet_minutes"), ["minute", "proto"])


def port_scans(trace: DataFrame, limit: int = 10, lateness: str | None = None) -> DataFrame:
    """Hosts that reached at least ``limit`` distinct TCP destinations within a UTC hour.

    The state holds each destination of a host and hour once, spread over tasks by all
    three, so a scanning host is no single task's work. Every late row counts in its own
    hour. With ``lateness``, rows further behind the newest capture time are left out and
    their state is dropped.
    """
    rows = trace.withColumn("hour", floor_to(epoch_second("time"), 3600)).where(F.col("hour").isNotNull())
    reached = tcp_destinations(rows, keep=["hour"])
    reached = (reached.withWatermark("hour", lateness) if lateness else reached).dropDuplicates(["hour", "src_host", "dst_ip"])
    counts = reached.groupBy("hour", "src_host").agg(F.count(F.lit(1)).alias("destinations"))
    return counts.where(F.col("destinations") >= limit)


def start_port_scan_alerts(trace: DataFrame, out_dir: str, limit: int = 10, lateness: str | None = None, once: bool = True) -> StreamingQuery:
    """Reports a scanning host in the micro-batch in which it reaches the limit, and again whenever its count grows."""
    alerts = port_scans(trace, limit, lateness)
    return start_changelog(alerts, os.path.join(out_dir, "port_scans"), _ck(out_dir, "port_scans"), ["hour", "src_host"], once=once)


def read_port_scan_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_changelog(spark, os.path.join(out_dir, "port_scans"), ["hour", "src_host"])
