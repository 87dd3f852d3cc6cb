"""Packet-trace and firewall-log operators.

The firewall log is the inner join of a connection trace with a verdict log
on the connection id. Every report below is an aggregate over that join or
over the packet trace; filters on the verdict are written after the join and
Catalyst pushes them into the verdict scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.network import epoch_micros, epoch_second, floor_to, full_match, last_part, strip_last_part
from kiln.operators.ranking import top_k

BLOCKED = "Blocked"


def log_fields(lines: DataFrame, fields: dict[str, int], sep: str = " ", line_col: str = "value") -> DataFrame:
    """Named columns from positional fields of text lines split on a literal separator."""
    parts = F.split(F.col(line_col), r"\Q" + sep + r"\E", -1)
    return lines.select(*[F.get(parts, i).alias(name) for name, i in fields.items()])


def firewall_log(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each traced connection paired with each of its verdicts (inner join on ``conn_id``).

    Null ids never match; repeated rows and repeated verdicts multiply.
    """
    t = trace.select("time", F.col("conn_id").cast("bigint").alias("conn_id"), "src_ip", "dst_ip")
    v = verdicts.select(F.col("conn_id").cast("bigint").alias("conn_id"), "action")
    return t.join(v, "conn_id", "inner").select("time", "conn_id", "src_ip", "dst_ip", "action")


def blocked_connections(log: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Firewall log rows whose verdict equals ``action`` exactly."""
    return log.where(F.col("action") == action)


def connections_by_source(log: DataFrame) -> DataFrame:
    """Joined rows per source address, whatever the verdict."""
    return log.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))


def blocked_by_source(log: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Blocked rows per source, every source, ordered by count descending then address."""
    counts = blocked_connections(log, action).groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("src_ip").asc())


def block_rate_by_source(log: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per source: joined rows, blocked rows and their ratio."""
    blocked = (F.col("action") == action).cast("int")
    return (
        log.groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("connections"), F.sum(F.coalesce(blocked, F.lit(0))).cast("bigint").alias("blocked"))
        .withColumn("rate", F.col("blocked") / F.col("connections"))
    )


def source_counts(trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per source: firewall-log rows and blocked rows, without building the log.

    Both sides are first counted per connection id (the trace per id and
    source), so a connection id repeated on both sides adds the product of
    its counts rather than the product of its rows, and the join moves one
    row per id. Equal to counting ``firewall_log(trace, verdicts)``.
    """
    t = (
        trace.select(F.col("conn_id").cast("bigint").alias("conn_id"), "src_ip")
        .where(F.col("conn_id").isNotNull())
        .groupBy("conn_id", "src_ip")
        .agg(F.count(F.lit(1)).alias("tn"))
    )
    hit = F.coalesce((F.col("action") == action).cast("bigint"), F.lit(0))
    v = (
        verdicts.select(F.col("conn_id").cast("bigint").alias("conn_id"), "action")
        .where(F.col("conn_id").isNotNull())
        .groupBy("conn_id")
        .agg(F.count(F.lit(1)).alias("vn"), F.sum(hit).alias("vb"))
    )
    return t.join(v, "conn_id").groupBy("src_ip").agg(
        F.sum(F.col("tn") * F.col("vn")).cast("bigint").alias("connections"),
        F.sum(F.col("tn") * F.col("vb")).cast("bigint").alias("blocked"),
    )


def top_sources(log: DataFrame, k: int = 10, blocked_only: bool = False) -> DataFrame:
    """The k sources with most logged (or blocked) connections."""
    counts = blocked_by_source(log) if blocked_only else connections_by_source(log)
    return top_k(counts, k, "n", "src_ip")


def unmatched_connections(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Connection ids seen on one side only, labelled ``no_verdict`` or ``no_connection``.

    One union and one aggregate: duplicates collapse in the map-side partial
    aggregate, so no join is needed.
    """
    t = trace.select(F.col("conn_id").cast("bigint").alias("conn_id"), F.lit(1).alias("in_trace"), F.lit(0).alias("in_verdicts"))
    v = verdicts.select(F.col("conn_id").cast("bigint").alias("conn_id"), F.lit(0).alias("in_trace"), F.lit(1).alias("in_verdicts"))
    sides = (
        t.unionByName(v)
        .where(F.col("conn_id").isNotNull())
        .groupBy("conn_id")
        .agg(F.max("in_trace").alias("t"), F.max("in_verdicts").alias("v"))
    )
    return sides.where(F.col("t") != F.col("v")).select(
        "conn_id", F.when(F.col("t") == 1, F.lit("no_verdict")).otherwise(F.lit("no_connection")).alias("side")
    )


def conflicting_verdicts(verdicts: DataFrame) -> DataFrame:
    """Connections with at least two different non-null actions (exact text)."""
    return (
        verdicts.where(F.col("conn_id").isNotNull())
        .groupBy(F.col("conn_id").cast("bigint").alias("conn_id"))
        .agg(F.sort_array(F.collect_set("action")).alias("actions"), F.count(F.lit(1)).alias("verdict_rows"))
        .where(F.size("actions") >= 2)
    )


def blocked_share_by_port(trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per destination port (the fifth part of ``a.b.c.d.port``, 0 to 65535): logged connections, blocked ones and their share.

    Both sides are counted per connection before the join, as in ``source_counts``.
    """
    port = F.when(F.col("dst_ip").rlike(r"\A[^.]*[.][^.]*[.][^.]*[.][^.]*[.][0-9]+\z"), last_part("dst_ip").try_cast("int"))
    by_port = trace.select("conn_id", port.alias("src_ip")).where(F.col("src_ip").between(0, 65535))
    counts = source_counts(by_port, verdicts, action).select(F.col("src_ip").alias("port"), "connections", "blocked")
    return counts.withColumn("blocked_share", F.col("blocked") / F.col("connections"))


def blocked_destinations(log: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per destination (port kept): blocked rows and distinct blocked sources."""
    return (
        blocked_connections(log, action)
        .where(F.col("dst_ip").isNotNull())
        .groupBy("dst_ip")
        .agg(F.count(F.lit(1)).alias("blocked"), F.count_distinct("src_ip").alias("sources"))
    )


def hourly_blocked_connections(log: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per UTC hour of connection time: rows, blocked rows and distinct blocked sources."""
    is_blocked = F.col("action") == action
    return (
        log.withColumn("_sec", epoch_second("time"))
        .where(F.col("_sec").isNotNull())
        .groupBy(floor_to(F.col("_sec"), 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.count(F.when(is_blocked, F.lit(1))).alias("blocked"),
            F.count_distinct(F.when(is_blocked, F.col("src_ip"))).alias("sources"),
        )
    )


def tcp_destinations(trace: DataFrame, proto: str = "tcp", keep: Sequence[str] = ()) -> DataFrame:
    """The source host and destination of each row whose protocol matches ``proto`` exactly.

    The source loses its port; the destination keeps it.
    """
    return (
        trace.where(F.col("proto") == proto if proto.isalnum() else full_match("proto", proto))
        .select(*keep, strip_last_part("src_ip").alias("src_host"), "dst_ip")
        .where(F.col("src_host").isNotNull() & F.col("dst_ip").isNotNull())
    )


def distinct_per_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key the number ``n`` of its distinct non-null values.

    Spark plans this as a partial dedup on (key, value) followed by a count per key,
    so the rows of a hot key are spread over all tasks rather than gathered in one.
    """
    return rows.groupBy(key).agg(F.count_distinct(value).alias("n"))


def distinct_destinations(trace: DataFrame, proto: str = "tcp") -> DataFrame:
    """Exact number of distinct destinations per source host."""
    return distinct_per_key(tcp_destinations(trace, proto), "src_host", "dst_ip")


def approx_distinct_destinations(trace: DataFrame, proto: str = "tcp", log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct destinations per source host, in bounded memory.

    The sketch stays sparse for hosts with few destinations, which most are.
    """
    return (
        tcp_destinations(trace, proto)
        .groupBy("src_host")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("dst_ip", log2_registers)).cast("double").alias("n_estimate"))
    )


def top_fanout_hosts(trace: DataFrame, k: int = 10, proto: str = "tcp") -> DataFrame:
    """The k hosts with the most distinct destinations."""
    return top_k(distinct_destinations(trace, proto), k, "n", "src_host")


def host_fanout_and_blocks(trace: DataFrame, conn_trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per host: distinct TCP destinations in the packet trace beside blocked connections in the log.

    Both sides are already aggregated; a union and a sum replace a full outer join.
    """
    fan = distinct_destinations(trace).select(F.col("src_host").alias("host"), F.col("n").alias("fanout"), F.lit(0).cast("bigint").alias("blocked"))
    counts = source_counts(conn_trace, verdicts.where(F.col("action") == BLOCKED))
    blk = counts.select(F.col("src_ip").alias("host"), F.lit(0).cast("bigint").alias("fanout"), "blocked")
    return fan.unionByName(blk).groupBy("host").agg(F.sum("fanout").alias("fanout"), F.sum("blocked").alias("blocked"))


def first_blocks(conn_trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Per endpoints (src_ip, dst_ip, proto) of blocked connections: ``blocked_at``, microseconds since 1970 of the first."""
    blocked = verdicts.where(F.col("action") == action).select(F.col("conn_id").cast("bigint").alias("conn_id"))
    trace = conn_trace.select(F.col("conn_id").cast("bigint").alias("conn_id"), "src_ip", "dst_ip", "proto", epoch_micros("time").alias("at"))
    hits = trace.where(F.col("at").isNotNull()).join(blocked, "conn_id", "left_semi")
    return hits.groupBy("src_ip", "dst_ip", "proto").agg(F.min("at").alias("blocked_at"))


def traffic_past_blocks(packets: DataFrame, conn_trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Blocked endpoints between which packets were still captured after the first block, with their number and latest time.

    Each pair of endpoints has one first block, so the join gives a packet at most
    once, however many blocked connections the pair has.
    """
    sent = packets.select(strip_last_part("src_ip").alias("src_ip"), "dst_ip", "proto", epoch_micros("time").alias("at"))
    late = sent.join(first_blocks(conn_trace, verdicts, action), ["src_ip", "dst_ip", "proto"]).where(F.col("at") > F.col("blocked_at"))
    found = late.groupBy("src_ip", "dst_ip", "proto", "blocked_at").agg(F.count(F.lit(1)).alias("packets"), F.max("at").alias("last"))
    return found.select("src_ip", "dst_ip", "proto", F.timestamp_micros("blocked_at").alias("first_blocked"), "packets", F.timestamp_micros("last").alias("last_packet"))


def host_sessions(packets: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Each host's sessions of activity: runs of packets of which none comes more than ``idle_seconds`` after the one before.

    Packets in one slot of that length always share a session, so only slots are
    put in order: a busy host is a short list of slots, not a task full of packets.
    Destinations are told apart before that, once per host, and travel on as the
    numbers met per slot. They keep their port; a host without address has no session.
    Payloads that are no number up to 65535 count as 0 bytes.
    """
    idle = idle_seconds * 1_000_000
    length = F.when(full_match("protodata", "[0-9]+"), F.col("protodata").try_cast("bigint"))
    sent = packets.select(
        F.substring_index("src_ip", ".", 4).alias("host"), "dst_ip", epoch_micros("time").alias("at"), F.when(length <= 65535, length).otherwise(0).alias("bytes")
    ).where(F.col("at").isNotNull())
    sent = sent.withColumn("slot", F.col("at") - F.pmod("at", F.lit(idle))).where(F.col("host").isNotNull())
    # Each slot in which a host met a destination, with the slot before it in which they had met.
    met = sent.where(F.col("dst_ip").isNotNull()).groupBy("host", "dst_ip").agg(F.sort_array(F.collect_set("slot")).alias("slots")).select(
        "host", F.inline(F.transform("slots", lambda slot, i: F.struct(slot.alias("slot"), F.get("slots", i - 1).alias("met_before"))))
    )
    no_slot = F.lit(None).cast("bigint")
    traffic = sent.select("host", "slot", no_slot.alias("met_before"), "at", "bytes", F.lit(1).alias("packets"), F.lit(0).alias("destinations"))
    meetings = met.select("host", "slot", "met_before", no_slot.alias("at"), F.lit(0).alias("bytes"), F.lit(0).alias("packets"), F.lit(1).alias("destinations"))
    slots = traffic.unionByName(meetings).groupBy("host", "slot", "met_before").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), *[F.sum(c).alias(c) for c in ("packets", "bytes", "destinations")]
    )
    # A slot's own row, with its times, comes before those of destinations met earlier.
    in_order = Window.partitionBy("host").orderBy("slot", F.col("met_before").asc_nulls_first())
    previous = F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.coalesce(F.col("first") - previous > idle, F.lit(True)), F.col("first"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slots.withColumn("starts", starts).withColumn("start", F.last("starts", ignorenulls=True).over(so_far))
    # A destination counts once in a session: in the first slot in which it was met since the start.
    is_new = F.coalesce(F.col("met_before") + idle <= F.col("start"), F.lit(True))
    found = slots.groupBy("host", "start").agg(
        F.max("last").alias("end"), F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"), F.sum(F.when(is_new, F.col("destinations")).otherwise(0)).alias("destinations")
    )
    return found.select("host", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "packets", "bytes", "destinations")
