import pytest
from pyspark.sql import functions as F

from kiln.functions.network import epoch_micros, epoch_second, floor_to
from kiln.operators import network as net
from kiln.plans import network as plan
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (plan.firewall_log, plan.FIREWALL_LOG_SQL, False),
    (plan.connections_by_source, plan.CONNECTIONS_BY_SOURCE_SQL, False),
    (plan.firewall_top_sources, plan.FIREWALL_TOP_SOURCES_SQL, True),
    (plan.blocked_by_source, plan.BLOCKED_BY_SOURCE_SQL, True),
    (plan.block_rate_by_source, plan.BLOCK_RATE_BY_SOURCE_SQL, False),
    (plan.unmatched_connections, plan.UNMATCHED_CONNECTIONS_SQL, False),
    (plan.conflicting_verdicts, plan.CONFLICTING_VERDICTS_SQL, False),
    (plan.blocked_destinations, plan.BLOCKED_DESTINATIONS_SQL, False),
    (plan.hourly_blocked_connections, plan.HOURLY_BLOCKED_CONNECTIONS_SQL, False),
    (plan.distinct_destinations, plan.DISTINCT_DESTINATIONS_SQL, False),
    (plan.top_fanout_hosts, plan.TOP_FANOUT_HOSTS_SQL, True),
    (plan.host_fanout_and_blocks, plan.HOST_FANOUT_AND_BLOCKS_SQL, False),
    (plan.traffic_past_blocks, plan.TRAFFIC_PAST_BLOCKS_SQL, False),
    (plan.blocked_share_by_port, plan.BLOCKED_SHARE_BY_PORT_SQL, False),
    (plan.host_sessions, plan.HOST_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql, ordered):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_approx_distinct_destinations_within_bounds(spark, sf_dir):
    exact = {r.src_host: r.n for r in plan.distinct_destinations(spark, sf_dir).collect()}
    approx = {r.src_host: r.n_estimate for r in plan.approx_distinct_destinations(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[h] - n) / n for h, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_firewall_hand_case(spark):
    trace = spark.createDataFrame(
        [("t1", 1, "x", "d"), ("t2", 2, "x", "d"), ("t3", 3, "y", "d"), ("t4", 4, "z", "d"), ("t5", None, "z", "d")],
        "time string, conn_id bigint, src_ip string, dst_ip string",
    )
    verdicts = spark.createDataFrame(
        [(1, "Blocked"), (2, "Allowed"), (3, "Blocked"), (3, "Blocked"), (9, "Blocked"), (None, "Blocked")],
        "conn_id bigint, action string",
    )
    log = net.firewall_log(trace, verdicts)
    assert log.count() == 4
    assert_rows_equal(net.connections_by_source(log).collect(), [("x", 2), ("y", 2)])
    assert [tuple(r) for r in net.blocked_by_source(log).collect()] == [("y", 2), ("x", 1)]
    assert_rows_equal(net.unmatched_connections(trace, verdicts).collect(), [(4, "no_verdict"), (9, "no_connection")])


def test_distinct_destinations_hand_case(spark):
    rows = [
        ("t1", "10.0.0.1.5000", "10.0.0.9.80", "tcp"),
        ("t2", "10.0.0.1.5001", "10.0.0.9.80", "tcp"),
        ("t3", "10.0.0.1.5002", "10.0.0.9.443", "tcp"),
        ("t4", "10.0.0.2.5000", "10.0.0.9.80", "xtcp"),
        ("t5", "nodots", "10.0.0.9.80", "tcp"),
        ("t6", "10.0.0.3.1", None, "tcp"),
    ]
    trace = spark.createDataFrame(rows, "time string, src_ip string, dst_ip string, proto string")
    assert [tuple(r) for r in net.distinct_destinations(trace).collect()] == [("10.0.0.1", 2)]
    # A pattern must match the whole protocol name.
    assert_rows_equal(net.distinct_destinations(trace, ".?tcp").collect(), [("10.0.0.1", 2), ("10.0.0.2", 1)])
    assert net.distinct_destinations(trace, "t.p|x").count() == 1


def test_blocked_never_exceeds_connections(spark, sf_dir):
    rate = plan.block_rate_by_source(spark, sf_dir)
    assert rate.where((F.col("blocked") > F.col("connections")) | (F.col("rate") > 1)).count() == 0


def test_log_fields_splits_on_single_spaces(spark):
    lines = spark.createDataFrame([("1.5 77 10.0.0.1 > 10.0.0.2.80 tcp 0",), ("short",)], "line string")
    out = net.log_fields(lines, {"time": 0, "conn_id": 1, "src_ip": 2, "dst_ip": 4}, " ", "line").collect()
    assert tuple(out[0]) == ("1.5", "77", "10.0.0.1", "10.0.0.2.80")
    assert tuple(out[1]) == ("short", None, None, None)


def test_times_fall_into_the_bucket_that_holds_them(spark):
    times = ["7199.999999", "7199.99999999999", "7200", "-5.0", "-0.5", "-3600.0", "9" * 23, "1e3", "7200\n", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    got = [r.s for r in df.select("i", F.unix_timestamp(floor_to(epoch_second("t"), 3600)).alias("s")).orderBy("i").collect()]
    assert got == [3600, 3600, 7200, -3600, -3600, -3600, None, None, None, None, None]


def test_times_are_exact_to_the_microsecond(spark):
    times = ["1767225600.123456", "1.5", "0.0000019", "7", "-0.25", "-1.0000001", "-2.000000", "-3", "253402300799.999999", "253402300800", "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    got = [r.m for r in df.select("i", epoch_micros("t").alias("m")).orderBy("i").collect()]
    assert got == [1767225600123456, 1500000, 1, 7000000, -250000, -1000001, -2000000, -3000000, 253402300799999999, None, None]


def test_packets_count_once_however_often_their_endpoints_are_blocked(spark):
    conns = [("5.0", i, "10.0.0.1", "10.0.0.2.80", "tcp") for i in range(3)] + [("2.0", 9, "10.0.0.1", "10.0.0.2.80", "tcp"), ("0", 4, "10.0.0.3", "10.0.0.2.80", "tcp")]
    verdicts = [(0, "Blocked"), (0, "Blocked"), (1, "Blocked"), (2, "Allowed"), (9, "Allowed"), (4, "blocked"), (None, "Blocked")]
    packets = [(t, "10.0.0.1.9", "10.0.0.2.80", "tcp") for t in ("5.0", "5.000001", "8", "8", "4")] + [("9", "10.0.0.1.9", "10.0.0.2.80", None), ("9", "10.0.0.3.9", "10.0.0.2.80", "tcp")]
    found = net.traffic_past_blocks(
        spark.createDataFrame(packets, "time string, src_ip string, dst_ip string, proto string"),
        spark.createDataFrame(conns, "time string, conn_id bigint, src_ip string, dst_ip string, proto string"),
        spark.createDataFrame(verdicts, "conn_id bigint, action string"))
    got = found.select("src_ip", F.unix_micros("first_blocked"), "packets", F.unix_micros("last_packet")).collect()
    assert [tuple(r) for r in got] == [("10.0.0.1", 5_000_000, 3, 8_000_000)]


def test_filters_reach_the_scans(spark, sf_dir, capsys):
    plan.blocked_by_source(spark, sf_dir).explain("formatted")
    assert "EqualTo(action,Blocked)" in capsys.readouterr().out
    plan.top_fanout_hosts(spark, sf_dir).explain("formatted")
    assert "EqualTo(proto,tcp)" in capsys.readouterr().out


def test_sessions_end_after_more_than_the_idle_time(spark):
    rows = [("10.0", "1.2.3.4.5", "9.9.9.9.1", "tcp", "7"), ("1810", "1.2.3.4.6", "9.9.9.9.1", None, "70000"), ("3610.000001", "1.2.3.4.5", "9.9.9.9.2", "udp", "x"), ("1", "1.2.3", "9.9.9.9.2", "udp", None), ("soon", "1.2.3", "9", "udp", "1")]
    packets = spark.createDataFrame(rows, "time string, src_ip string, dst_ip string, proto string, protodata string")
    found = net.host_sessions(packets).select("host", F.unix_micros("session_start"), F.unix_micros("session_end"), "packets", "bytes", "destinations")
    assert sorted(map(tuple, found.collect())) == [("1.2.3", 1_000_000, 1_000_000, 1, 0, 1), ("1.2.3.4", 10_000_000, 1_810_000_000, 2, 7, 1), ("1.2.3.4", 3_610_000_001, 3_610_000_001, 1, 0, 1)]


def test_destinations_count_once_in_each_session(spark):
    # Slots of half an hour: the first session fills three of them, the second begins over an hour later.
    times = {"a": (0, 10, 1700, 3400, 9000), "b": (1700, 3400, 9000, 9001), "c": (5000,), None: (20, 9002)}
    rows = [(str(t), "1.2.3.4.5", d, "1") for d, at in times.items() for t in at] + [("5", None, "a", "1"), ("5", None, None, "1"), ("6", "1.2.3.5.5", None, "1")]
    found = net.host_sessions(spark.createDataFrame(rows, "time string, src_ip string, dst_ip string, protodata string"))
    got = found.select("host", F.unix_micros("session_start") / 1_000_000, "packets", "bytes", "destinations").collect()
    assert sorted(map(tuple, got)) == [("1.2.3.4", 0, 8, 8, 3), ("1.2.3.4", 9000, 4, 4, 2), ("1.2.3.5", 6, 1, 1, 0)]


def test_sessions_move_destinations_once(spark, sf_dir):
    moves = [line for line in plan.host_sessions(spark, sf_dir)._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(moves) == 3 and sum("dst_ip" in line for line in moves) == 1
