"""Network jobs: the firewall log, its per-source and per-destination reports, and trace fan-out.

Each function takes a session and the folder that holds the tables
(``conn_trace``, ``block_verdicts``, ``net_trace`` as Parquet) and returns a
lazy DataFrame. The ``*_job`` functions read and write text files instead.
The ``*_SQL`` constants state the same results in plain SQL over tables of
those names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import network as net
from kiln.operators.ranking import top_k
from kiln.sources.tables import read_table
from kiln.sources.text import read_delimited, read_lines, write_delimited, write_many, write_sorted_text

# Field positions of a connection-trace line and a verdict line, split on single spaces.
TRACE_LINE_FIELDS = {"time": 0, "conn_id": 1, "src_ip": 2, "dst_ip": 4}
VERDICT_LINE_FIELDS = {"conn_id": 0, "action": 1}
TRACE_LINE_SCHEMA = "time string, conn_id bigint, src_ip string, a string, dst_ip string, proto string, protodata string"
VERDICT_LINE_SCHEMA = "conn_id bigint, action string"
PACKET_LINE_SCHEMA = "time string, a string, src_ip string, b string, dst_ip string, proto string, protodata string"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.firewall_log(read_table(spark, tables_dir, "conn_trace"), read_table(spark, tables_dir, "block_verdicts"))


def _source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net.source_counts(read_table(spark, tables_dir, "conn_trace"), read_table(spark, tables_dir, "block_verdicts"))


def firewall_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traced connection joined to each of its verdicts."""
    return _log(spark, tables_dir)


def connections_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined firewall-log rows per source address, any verdict."""
    return _source_counts(spark, tables_dir).select("src_ip", F.col("connections").alias("n"))


def firewall_top_sources(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k sources with the most logged connections."""
    counts = _source_counts(spark, tables_dir).select("src_ip", F.col("connections").alias("n"))
    return top_k(counts, k, "n", "src_ip")


def blocked_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked connections per source, all sources, in descending order of count."""
    # The filter reaches the scan of the verdicts, so other verdicts are never shuffled.
    blocks = read_table(spark, tables_dir, "block_verdicts").where(F.col("action") == net.BLOCKED)
    counts = net.source_counts(read_table(spark, tables_dir, "conn_trace"), blocks).select("src_ip", F.col("blocked").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("src_ip").asc())


def block_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: joined connections, blocked connections and the blocked share."""
    counts = _source_counts(spark, tables_dir)
    return counts.withColumn("rate", F.col("blocked") / F.col("connections"))


def unmatched_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections with no verdict and verdicts naming no traced connection."""
    return net.unmatched_connections(read_table(spark, tables_dir, "conn_trace"), read_table(spark, tables_dir, "block_verdicts"))


def conflicting_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections that received different verdicts."""
    return net.conflicting_verdicts(read_table(spark, tables_dir, "block_verdicts"))


def blocked_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked connections and distinct blocked sources per destination address and port."""
    return net.blocked_destinations(_log(spark, tables_dir))


def hourly_blocked_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged and blocked connections per UTC hour of connection time."""
    return net.hourly_blocked_connections(_log(spark, tables_dir))


def distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct TCP destinations per source host of the packet trace."""
    return net.distinct_destinations(read_table(spark, tables_dir, "net_trace"))


def approx_distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct TCP destinations per source host, in bounded memory."""
    return net.approx_distinct_destinations(read_table(spark, tables_dir, "net_trace"))


def top_fanout_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hosts reaching the most distinct TCP destinations."""
    return net.top_fanout_hosts(read_table(spark, tables_dir, "net_trace"), k)


def host_fanout_and_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: TCP fan-out in the packet trace beside blocked connections in the firewall log."""
    return net.host_fanout_and_blocks(
        read_table(spark, tables_dir, "net_trace"),
        read_table(spark, tables_dir, "conn_trace"),
        read_table(spark, tables_dir, "block_verdicts"),
    )


# ---------------------------------------------------------------- text-file jobs


def read_firewall_log_lines(spark: SparkSession, trace_path: str, verdicts_path: str) -> DataFrame:
    """The firewall log from raw trace and verdict lines split on single spaces."""
    trace = net.log_fields(read_lines(spark, trace_path), TRACE_LINE_FIELDS, " ", "line")
    verdicts = net.log_fields(read_lines(spark, verdicts_path), VERDICT_LINE_FIELDS, " ", "line")
    trace = trace.withColumn("conn_id", F.col("conn_id").try_cast("bigint"))
    verdicts = verdicts.withColumn("conn_id", F.col("conn_id").try_cast("bigint"))
    return net.firewall_log(trace, verdicts)


def blocked_by_source_job(spark: SparkSession, trace_path: str, verdicts_path: str, out_path: str, overwrite: bool = False) -> None:
    """Counts blocked connections per source from raw lines and writes globally ordered part files."""
    counts = net.blocked_by_source(read_firewall_log_lines(spark, trace_path, verdicts_path))
    write_sorted_text(counts, out_path, [F.col("n").desc(), F.col("src_ip").asc()], fmt="tsv", overwrite=overwrite)


def firewall_report_job(
    spark: SparkSession,
    trace_path: str,
    verdicts_path: str,
    log_out: str,
    top_out: str,
    k: int = 10,
    overwrite: bool = False,
) -> None:
    """Stores the joined firewall log and the top-k sources, both from one join.

    The trace and verdict files are space-separated with declared schemas.
    """
    trace = read_delimited(spark, trace_path, TRACE_LINE_SCHEMA, " ")
    verdicts = read_delimited(spark, verdicts_path, VERDICT_LINE_SCHEMA, " ")
    log = net.firewall_log(trace, verdicts)
    write_many(
        log,
        {
            "log": lambda d: write_delimited(d, log_out, sep="\t", overwrite=overwrite),
            "top": lambda d: write_delimited(net.top_sources(d, k), top_out, sep="\t", parts=1, overwrite=overwrite),
        },
    )


def top_fanout_hosts_job(spark: SparkSession, trace_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Reads a space-separated packet trace with a declared schema and writes the top-k fan-out hosts."""
    trace = read_delimited(spark, trace_path, PACKET_LINE_SCHEMA, " ")
    write_delimited(net.top_fanout_hosts(trace, k), out_path, sep="\t", parts=1, overwrite=overwrite)


def read_packet_lines(spark: SparkSession, path: str) -> DataFrame:
    """A packet trace written as space-separated lines, read back with the seven-field schema."""
    return read_delimited(spark, path, PACKET_LINE_SCHEMA, " ").select("time", "src_ip", "dst_ip", "proto", "protodata")


# ---------------------------------------------------------------- learned views


def verdict_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked-verdict probability for every traced connection that has no verdict."""
    from kiln.operators.learning import verdict_classifier as classify

    return classify(read_table(spark, tables_dir, "conn_trace"), read_table(spark, tables_dir, "block_verdicts"))


def host_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Source hosts clustered by traffic behaviour, with a distance-to-centre outlier score."""
    from kiln.operators.learning import host_behavior_clusters as cluster

    return cluster(read_table(spark, tables_dir, "net_trace"), read_table(spark, tables_dir, "conn_trace"),
                   read_table(spark, tables_dir, "block_verdicts"), k=k)


def traffic_past_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked connections between whose endpoints packets were still captured after the block."""
    return net.traffic_past_blocks(*[read_table(spark, tables_dir, t) for t in ("net_trace", "conn_trace", "block_verdicts")])


def blocked_share_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination port: logged connections, blocked ones and their share."""
    return net.blocked_share_by_port(read_table(spark, tables_dir, "conn_trace"), read_table(spark, tables_dir, "block_verdicts"))


def host_sessions(spark: SparkSession, tables_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """When each host was at work, how much it sent and to how many destinations."""
    return net.host_sessions(read_table(spark, tables_dir, "net_trace"), idle_seconds)


# ---------------------------------------------------------------- reference SQL

FIREWALL_LOG_SQL = """
SELECT t.time, t.conn_id, t.src_ip, t.dst_ip, v.action
FROM conn_trace t JOIN block_verdicts v ON t.conn_id = v.conn_id
"""

CONNECTIONS_BY_SOURCE_SQL = f"""
SELECT src_ip, count(*) AS n FROM ({FIREWALL_LOG_SQL}) GROUP BY src_ip
"""

FIREWALL_TOP_SOURCES_SQL = f"""
SELECT src_ip, n FROM ({CONNECTIONS_BY_SOURCE_SQL}) ORDER BY n DESC, src_ip LIMIT 10
"""

BLOCKED_BY_SOURCE_SQL = f"""
SELECT src_ip, count(*) AS n FROM ({FIREWALL_LOG_SQL}) WHERE action = 'Blocked'
GROUP BY src_ip ORDER BY n DESC, src_ip
"""

BLOCK_RATE_BY_SOURCE_SQL = f"""
SELECT src_ip, count(*) AS connections,
       CAST(count(*) FILTER (WHERE action = 'Blocked') AS BIGINT) AS blocked,
       count(*) FILTER (WHERE action = 'Blocked') / count(*) AS rate
FROM ({FIREWALL_LOG_SQL}) GROUP BY src_ip
"""

UNMATCHED_CONNECTIONS_SQL = """
SELECT conn_id, 'no_verdict' AS side FROM conn_trace WHERE conn_id IS NOT NULL
EXCEPT SELECT conn_id, 'no_verdict' FROM block_verdicts
UNION ALL
(SELECT conn_id, 'no_connection' AS side FROM block_verdicts WHERE conn_id IS NOT NULL
 EXCEPT SELECT conn_id, 'no_connection' FROM conn_trace)
"""

CONFLICTING_VERDICTS_SQL = """
SELECT conn_id, list_sort(list_distinct(list(action))) AS actions, count(*) AS verdict_rows
FROM block_verdicts WHERE conn_id IS NOT NULL
GROUP BY conn_id HAVING count(DISTINCT action) >= 2
"""

BLOCKED_DESTINATIONS_SQL = f"""
SELECT dst_ip, count(*) AS blocked, count(DISTINCT src_ip) AS sources
FROM ({FIREWALL_LOG_SQL}) WHERE action = 'Blocked' AND dst_ip IS NOT NULL GROUP BY dst_ip
"""

HOURLY_BLOCKED_CONNECTIONS_SQL = f"""
SELECT epoch_ms(CAST(floor(CAST(time AS DECIMAL(38, 9)) / 3600) * 3600 AS BIGINT) * 1000) AS hour,
       count(*) AS connections,
       count(*) FILTER (WHERE action = 'Blocked') AS blocked,
       count(DISTINCT src_ip) FILTER (WHERE action = 'Blocked') AS sources
FROM ({FIREWALL_LOG_SQL})
WHERE regexp_full_match(time, '-?[0-9]+([.][0-9]+)?')
GROUP BY 1
"""

DISTINCT_DESTINATIONS_SQL = """
SELECT regexp_extract(src_ip, '^(.*)[.]', 1) AS src_host, count(DISTINCT dst_ip) AS n
FROM net_trace WHERE proto = 'tcp' AND strpos(src_ip, '.') > 0
GROUP BY 1
"""

TOP_FANOUT_HOSTS_SQL = f"""
SELECT src_host, n FROM ({DISTINCT_DESTINATIONS_SQL}) ORDER BY n DESC, src_host LIMIT 10
"""

HOST_FANOUT_AND_BLOCKS_SQL = f"""
SELECT coalesce(f.src_host, b.src_ip) AS host, coalesce(f.n, 0) AS fanout, coalesce(b.n, 0) AS blocked
FROM ({DISTINCT_DESTINATIONS_SQL}) f FULL OUTER JOIN ({BLOCKED_BY_SOURCE_SQL}) b ON f.src_host = b.src_ip
"""

_MICROS = "CAST(floor(CAST(time AS DECIMAL(38, 9)) * 1000000) AS BIGINT)"

TRAFFIC_PAST_BLOCKS_SQL = f"""
WITH blocked AS (
    SELECT src_ip, dst_ip, proto, min({_MICROS}) AS at
    FROM conn_trace WHERE conn_id IN (SELECT conn_id FROM block_verdicts WHERE action = 'Blocked')
      AND regexp_full_match(time, '-?[0-9]+([.][0-9]+)?')
    GROUP BY ALL
), packets AS (
    SELECT regexp_extract(src_ip, '^(.*)[.]', 1) AS src_ip, dst_ip, proto, {_MICROS} AS at
    FROM net_trace WHERE strpos(src_ip, '.') > 0 AND regexp_full_match(time, '-?[0-9]+([.][0-9]+)?')
)
SELECT b.src_ip, b.dst_ip, b.proto, make_timestamp(b.at) AS first_blocked, count(*) AS packets, make_timestamp(max(p.at)) AS last_packet
FROM blocked b JOIN packets p USING (src_ip, dst_ip, proto) WHERE p.at > b.at GROUP BY b.src_ip, b.dst_ip, b.proto, b.at
"""

BLOCKED_SHARE_BY_PORT_SQL = f"""
SELECT CAST(regexp_extract(dst_ip, '([0-9]+)$', 1) AS INT) AS port, count(*) AS connections,
       count(*) FILTER (WHERE action = 'Blocked') AS blocked, count(*) FILTER (WHERE action = 'Blocked') / count(*) AS blocked_share
FROM ({FIREWALL_LOG_SQL}) WHERE regexp_full_match(dst_ip, '([^.]*[.]){{4}}[0-9]{{1,5}}') GROUP BY 1
"""

HOST_SESSIONS_SQL = f"""
WITH sent AS (
    SELECT array_to_string(string_split(src_ip, '.')[1:4], '.') AS host, dst_ip, {_MICROS} AS sent_at,
           CASE WHEN regexp_full_match(protodata, '[0-9]+') AND TRY_CAST(protodata AS BIGINT) <= 65535 THEN CAST(protodata AS BIGINT) ELSE 0 END AS bytes
    FROM net_trace WHERE regexp_full_match(time, '-?[0-9]+([.][0-9]+)?')
), gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY host ORDER BY sent_at) > 1800000000 AS fresh FROM sent
), numbered AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY host ORDER BY sent_at) AS session FROM gaps
)
SELECT host, make_timestamp(min(sent_at)) AS session_start, make_timestamp(max(sent_at)) AS session_end, count(*) AS packets,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT dst_ip) AS destinations
FROM numbered GROUP BY host, session
"""
