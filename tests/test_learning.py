from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kiln.operators import learning
from kiln.plans import network
from tests.oracle import assert_rows_equal, sql_rows


def test_classifier_beats_majority_on_held_out_connections(spark, sf_dir):
    trace = spark.read.parquet(f"{sf_dir}/conn_trace.parquet")
    verdicts = spark.read.parquet(f"{sf_dir}/block_verdicts.parquet")
    labelled = learning.labelled_connections(trace, verdicts)
    held = F.pmod(F.xxhash64("conn_id"), F.lit(5)) == 0
    train, test = labelled.where(~held), labelled.where(held)
    model = learning.fit_verdict_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    acc, base = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg("label")).first()
    # About 4% of ordinary connections are blocked at random, which caps the AUC near 0.84.
    assert auc > 0.75
    assert acc >= max(base, 1 - base)


def test_classifier_scores_exactly_the_connections_without_verdict(spark, odd_dir):
    got = [(r.conn_id, r.src_ip, r.dst_ip) for r in network.verdict_classifier(spark, odd_dir).collect()]
    want = sql_rows(odd_dir, """
        SELECT conn_id, src_ip, dst_ip FROM conn_trace t
        WHERE conn_id IS NULL OR NOT EXISTS (
            SELECT 1 FROM block_verdicts v WHERE v.conn_id = t.conn_id AND v.action IS NOT NULL)
    """)
    assert_rows_equal(got, want)
    probs = network.verdict_classifier(spark, odd_dir).select("blocked_probability").collect()
    assert all(0.0 <= r[0] <= 1.0 for r in probs)


HOST_SQL = """
WITH p AS (
    SELECT CASE WHEN contains(src_ip, '.') THEN regexp_extract(src_ip, '^(.*)[.]', 1) END AS host, count(*) AS packets
    FROM net_trace GROUP BY 1),
c AS (
    SELECT t.src_ip AS host, count(*) AS connections, avg(CASE WHEN v.action = 'Blocked' THEN 1.0 ELSE 0.0 END) AS block_rate
    FROM conn_trace t JOIN block_verdicts v ON t.conn_id = v.conn_id GROUP BY 1)
SELECT coalesce(p.host, c.host) AS host, coalesce(packets, 0)::DOUBLE, coalesce(connections, 0)::DOUBLE, coalesce(block_rate, 0)::DOUBLE
FROM (SELECT * FROM p WHERE host IS NOT NULL) p FULL JOIN c ON p.host = c.host
"""


def test_host_behaviour_aggregates_match_sql(spark, odd_dir):
    out = network.host_behavior_clusters(spark, odd_dir)
    got = [(r.host, r.packets, r.connections, r.block_rate) for r in out.collect()]
    assert_rows_equal(got, sql_rows(odd_dir, HOST_SQL))
    assert out.where((F.col("cluster") < 0) | (F.col("cluster") >= 4) | (F.col("distance") < 0)).count() == 0


def test_scanner_stands_out(spark):
    # Made-up trace: forty ordinary hosts and one host probing many ports on many targets.
    rows = []
    for h in range(40):
        for j in range(5):
            rows.append((f"{j}.0", f"10.0.0.{h}.{40000 + j}", f"172.16.0.{j % 3}.443", "tcp", "100"))
    for j in range(300):
        rows.append((f"{j}.5", f"10.9.9.9.{50000 + j}", f"172.16.{j % 50}.{j % 7}.{j}", "tcp", "0"))
    packets = spark.createDataFrame(rows, "time string, src_ip string, dst_ip string, proto string, protodata string")
    trace = spark.createDataFrame([], "time string, conn_id bigint, src_ip string, dst_ip string, proto string, protodata string")
    verdicts = spark.createDataFrame([], "conn_id bigint, action string")
    out = learning.host_behavior_clusters(packets, trace, verdicts, k=2).collect()
    by_host = {r.host: r for r in out}
    scanner = by_host["10.9.9.9"]
    assert all(r.cluster != scanner.cluster for h, r in by_host.items() if h != "10.9.9.9")
