"""Learned views of the network traces, on Spark ML.

The verdict classifier is a logistic regression over hashed connection
features (protocol, destination port, source host and its /24 and /16
networks, destination host). Feature hashing needs no vocabulary pass and
no per-value table on the driver, so it holds for any number of hosts;
training is Spark's distributed L-BFGS. Host clusters are k-means over
per-host behaviour aggregates (one row per host, built by grouped
aggregates and joins), standardised, with the distance to the nearest
centre as an outlier score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.network import last_part, strip_last_part
from kiln.operators.network import BLOCKED

CATEGORIES = ["proto", "dst_port", "src_host", "src_net24", "src_net16", "dst_host"]


def _prefix(col: str, parts: int) -> F.Column:
    """The first ``parts`` dot-separated fields of an address."""
    return F.array_join(F.slice(F.split(F.col(col), r"[.]"), 1, parts), ".")


def connection_features(trace: DataFrame) -> DataFrame:
    """Categorical features of each traced connection (``src_ip`` is a bare host, ``dst_ip`` host.port)."""
    return trace.select(
        "time", "conn_id", "src_ip", "dst_ip", "proto",
        last_part("dst_ip").alias("dst_port"),
        F.col("src_ip").alias("src_host"),
        _prefix("src_ip", 3).alias("src_net24"),
        _prefix("src_ip", 2).alias("src_net16"),
        strip_last_part("dst_ip").alias("dst_host"),
    )


def labelled_connections(trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """Each traced connection with each of its non-null verdicts, label 1.0 when it equals ``action``."""
    v = verdicts.where(F.col("conn_id").isNotNull() & F.col("action").isNotNull())
    joined = connection_features(trace.where(F.col("conn_id").isNotNull())).join(v.select("conn_id", "action"), "conn_id")
    return joined.withColumn("label", (F.col("action") == action).cast("double"))


def unlabelled_connections(trace: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Traced connections with no non-null verdict."""
    v = verdicts.where(F.col("conn_id").isNotNull() & F.col("action").isNotNull()).select("conn_id")
    return connection_features(trace).join(v, "conn_id", "left_anti")


def verdict_pipeline(num_features: int = 1 << 18, reg: float = 0.01, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORIES, outputCol="features", numFeatures=num_features, categoricalCols=CATEGORIES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr])


def fit_verdict_model(labelled: DataFrame, **params) -> PipelineModel:
    return verdict_pipeline(**params).fit(labelled)


def score_connections(model: PipelineModel, connections: DataFrame) -> DataFrame:
    """time, conn_id, src_ip, dst_ip, proto, blocked_probability, predicted_blocked."""
    scored = model.transform(connections)
    return scored.select(
        "time", "conn_id", "src_ip", "dst_ip", "proto",
        vector_to_array("probability")[1].alias("blocked_probability"),
        (F.col("prediction") == 1.0).alias("predicted_blocked"),
    )


def verdict_classifier(trace: DataFrame, verdicts: DataFrame, **params) -> DataFrame:
    """Trains on every connection with a verdict and scores every connection without one."""
    model = fit_verdict_model(labelled_connections(trace, verdicts), **params)
    return score_connections(model, unlabelled_connections(trace, verdicts))


# ---------------------------------------------------------------- host behaviour

BEHAVIOUR = ["packets", "tcp_destinations", "dst_ports", "tcp_share", "udp_share", "mean_payload", "connections", "block_rate"]


def host_behaviour(packets: DataFrame, trace: DataFrame, verdicts: DataFrame, action: str = BLOCKED) -> DataFrame:
    """One row per source host of the packet trace or the connection trace, with behaviour aggregates.

    Packet-trace sources carry a port (``host.port``), which is stripped.
    Hosts absent from one trace get zero volume and a zero block rate there.
    """
    p = packets.select(
        strip_last_part("src_ip").alias("host"),
        F.col("dst_ip"),
        last_part("dst_ip").alias("port"),
        F.col("proto"),
        F.col("protodata").try_cast("double").alias("payload"),
    ).where(F.col("host").isNotNull())
    per_packet = p.groupBy("host").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_distinct(F.when(F.col("proto") == "tcp", F.col("dst_ip"))).alias("tcp_destinations"),
        F.count_distinct("port").alias("dst_ports"),
        F.avg((F.col("proto") == "tcp").cast("double")).alias("tcp_share"),
        F.avg((F.col("proto") == "udp").cast("double")).alias("udp_share"),
        F.avg("payload").alias("mean_payload"),
    )
    v = verdicts.where(F.col("conn_id").isNotNull()).select("conn_id", "action")
    log = trace.where(F.col("conn_id").isNotNull()).select("conn_id", F.col("src_ip").alias("host")).join(v, "conn_id")
    per_conn = log.groupBy("host").agg(
        F.count(F.lit(1)).alias("connections"),
        F.avg(F.coalesce(F.col("action") == action, F.lit(False)).cast("double")).alias("block_rate"),
    )
    both = per_packet.join(per_conn, "host", "full_outer")
    return both.select("host", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in BEHAVIOUR])


def host_behavior_clusters(packets: DataFrame, trace: DataFrame, verdicts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each host's behaviour, its k-means cluster and its distance to that cluster's centre.

    Volumes enter as log1p, every feature is scaled to unit variance, and the
    distance is in those units: large distances mark unusual hosts.
    """
    hosts = host_behaviour(packets, trace, verdicts)
    volume = {"packets", "tcp_destinations", "dst_ports", "connections", "mean_payload"}
    shaped = hosts.select("*", *[(F.log1p(c) if c in volume else F.col(c)).alias(f"_{c}") for c in BEHAVIOUR])
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in BEHAVIOUR], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(shaped)
    centres = model.stages[-1].clusterCenters()
    spark = hosts.sparkSession
    centre_table = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, _c array<double>")
    out = model.transform(shaped).join(F.broadcast(centre_table), "cluster")
    diff = F.zip_with(vector_to_array("_x"), F.col("_c"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + d))
    return out.select("host", *BEHAVIOUR, F.col("cluster"), distance.alias("distance"))
