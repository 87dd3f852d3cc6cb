"""Citation-graph jobs over ``citations`` (citing, cited).

``citing`` is the source of each edge. The ``*_job`` functions read
whitespace-separated edge lines and write tab-separated part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import graph as g
from kiln.sources.tables import read_table
from kiln.sources.text import read_edges, write_delimited


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.as_edges(read_table(spark, tables_dir, "citations"))


def _und(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.undirected_edges(_edges(spark, tables_dir))


def patent_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations made and received per patent."""
    return g.node_degrees(_edges(spark, tables_dir))


def top_patents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k patents making the most citations."""
    return g.top_patents(_edges(spark, tables_dir), k)


def citation_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct citations plus citations of the citers, per cited patent."""
    return g.citation_influence(_edges(spark, tables_dir))


def top_influential_patents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k patents with the highest influence score."""
    return g.top_influential(_edges(spark, tables_dir), k)


def distinct_two_hop_citers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct direct and two-hop citers per cited patent."""
    return g.distinct_two_hop_citers(_edges(spark, tables_dir))


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple undirected citation graph as pairs a < b."""
    return _und(spark, tables_dir)


def patent_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted undirected neighbours of every patent."""
    return g.adjacency_lists(_und(spark, tables_dir))


def common_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared neighbours of the two ends of every undirected edge."""
    return g.common_neighbors(_und(spark, tables_dir))


def citation_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles, wedges and the global clustering coefficient."""
    return g.global_clustering(_und(spark, tables_dir))


def patent_local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree, triangles and local clustering coefficient per patent."""
    return g.local_clustering(_und(spark, tables_dir))


def _all_nodes(edges: DataFrame) -> DataFrame:
    ends = F.explode(F.array("src", "dst")).alias("node")
    return edges.select(ends).where(F.col("node").isNotNull()).distinct()


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weakly connected component (its smallest patent id) of every patent."""
    edges = _edges(spark, tables_dir)
    return g.connected_components(_all_nodes(edges), g.undirected_edges(edges))


def giant_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, edges and share of the largest weakly connected component."""
    edges = _edges(spark, tables_dir)
    und = g.undirected_edges(edges)
    labels = g.connected_components(_all_nodes(edges), und)
    return g.giant_component(labels, und)


def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary PageRank of the simple directed citation graph."""
    return g.pagerank(_edges(spark, tables_dir))


def related_patents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k patents most often cited together with each patent."""
    return g.related_patents(_edges(spark, tables_dir), k)


def patent_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The community of patents that cite each other to which each patent belongs."""
    return g.communities(_und(spark, tables_dir))


# ---------------------------------------------------------------- edge-file jobs


def top_patents_job(spark: SparkSession, edges_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Parses edge lines (bad integers null), drops self-citations, writes the top-k out-degrees."""
    write_delimited(g.top_patents(read_edges(spark, edges_path), k), out_path, sep="\t", overwrite=overwrite)


def top_influential_patents_job(spark: SparkSession, edges_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Writes the top-k influence scores of an edge-line file as tab-separated part files."""
    write_delimited(g.top_influential(read_edges(spark, edges_path), k), out_path, sep="\t", overwrite=overwrite)


def clustering_job(spark: SparkSession, edges_path: str, out_path: str, overwrite: bool = False) -> None:
    """Writes triangles, wedges and the clustering coefficient as one tab-separated line."""
    write_delimited(g.global_clustering(g.undirected_edges(read_edges(spark, edges_path))), out_path, sep="\t", parts=1, overwrite=overwrite)


# ---------------------------------------------------------------- reference SQL

_E = "SELECT citing AS s, cited AS d FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL AND citing <> cited"
_U = f"SELECT DISTINCT least(s, d) AS a, greatest(s, d) AS b FROM ({_E})"
_ADJ = f"SELECT a AS n, b AS m FROM ({_U}) UNION ALL SELECT b, a FROM ({_U})"

PATENT_DEGREES_SQL = f"""
SELECT node, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
FROM (SELECT s AS node, 1 AS o, 0 AS i FROM ({_E}) UNION ALL SELECT d, 0, 1 FROM ({_E})) GROUP BY node
"""

TOP_PATENTS_SQL = f"""
SELECT s AS node, count(*) AS score FROM ({_E}) GROUP BY s ORDER BY score DESC, node LIMIT 10
"""

CITATION_INFLUENCE_SQL = f"""
WITH e AS ({_E}), indeg AS (SELECT d AS node, count(*) AS c FROM e GROUP BY d)
SELECT e.d AS node, count(*) AS one_hop, CAST(coalesce(sum(i.c), 0) AS BIGINT) AS two_hop,
       CAST(count(*) + coalesce(sum(i.c), 0) AS BIGINT) AS score
FROM e LEFT JOIN indeg i ON e.s = i.node GROUP BY e.d
"""

TOP_INFLUENTIAL_PATENTS_SQL = f"SELECT node, score FROM ({CITATION_INFLUENCE_SQL}) ORDER BY score DESC, node LIMIT 10"

DISTINCT_TWO_HOP_CITERS_SQL = f"""
WITH s AS (SELECT DISTINCT s AS src, d AS dst FROM ({_E})),
     direct AS (SELECT dst AS node, count(*) AS direct_citers FROM s GROUP BY dst),
     two AS (SELECT b.dst AS node, count(DISTINCT a.src) AS c FROM s a JOIN s b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY b.dst)
SELECT node, direct_citers, coalesce(c, 0) AS two_hop_citers FROM direct LEFT JOIN two USING (node)
"""

UNDIRECTED_EDGES_SQL = _U

PATENT_NEIGHBORS_SQL = f"SELECT n AS node, list_sort(list(m)) AS neighbors FROM ({_ADJ}) GROUP BY n"

COMMON_NEIGHBORS_SQL = f"""
WITH u AS ({_U}), adj AS ({_ADJ}),
     c AS (SELECT x.n AS a, y.n AS b, count(*) AS shared FROM adj x JOIN adj y ON x.m = y.m AND x.n < y.n GROUP BY 1, 2)
SELECT u.a AS src, u.b AS dst, coalesce(c.shared, 0) AS shared FROM u LEFT JOIN c USING (a, b)
"""

CITATION_CLUSTERING_SQL = f"""
WITH cn AS ({COMMON_NEIGHBORS_SQL}), deg AS (SELECT n, count(*) AS d FROM ({_ADJ}) GROUP BY n),
     t AS (SELECT CAST(coalesce(sum(shared), 0) / 3 AS BIGINT) AS triangles FROM cn),
     w AS (SELECT CAST(coalesce(sum(d * (d - 1) / 2), 0) AS BIGINT) AS wedges FROM deg)
SELECT triangles, wedges, CASE WHEN wedges > 0 THEN 3.0 * triangles / wedges END AS coefficient FROM t, w
"""

PATENT_LOCAL_CLUSTERING_SQL = f"""
WITH cn AS ({COMMON_NEIGHBORS_SQL}),
     inc AS (SELECT src AS n, shared FROM cn UNION ALL SELECT dst, shared FROM cn),
     t AS (SELECT n, CAST(sum(shared) / 2 AS BIGINT) AS triangles FROM inc GROUP BY n),
     deg AS (SELECT n, count(*) AS degree FROM ({_ADJ}) GROUP BY n)
SELECT deg.n AS node, degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree >= 2 THEN 2.0 * coalesce(triangles, 0) / (degree * (degree - 1)) END AS coefficient
FROM deg LEFT JOIN t USING (n)
"""

RELATED_PATENTS_SQL = f"""
WITH s AS (SELECT DISTINCT s, d FROM ({_E})),
     pairs AS (SELECT x.d AS node, y.d AS related, count(*) AS shared FROM s x JOIN s y ON x.s = y.s AND x.d <> y.d GROUP BY ALL)
SELECT node, CAST(row_number() OVER (PARTITION BY node ORDER BY shared DESC, related) AS INT) AS place, related, shared
FROM pairs QUALIFY place <= 10
"""
