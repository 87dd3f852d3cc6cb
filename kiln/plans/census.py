"""Census jobs over ``tracts``: land area per state, the largest states, per-state totals and nearby population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import census as ops
from kiln.sources.tables import read_table
from kiln.sources.text import read_delimited, write_delimited

# Columns of a tab-separated tract gazetteer line.
GAZETTEER_SCHEMA = (
    "state string, id bigint, pop bigint, hu bigint, aland bigint, awater bigint, "
    "land_sqmi float, water_sqmi float, lat float, lon float"
)


def state_land_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total tract land area per state code."""
    return ops.land_area_by_state(read_table(spark, tables_dir, "tracts"))


def largest_states(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k states with the largest total land area."""
    return ops.largest_states(read_table(spark, tables_dir, "tracts"), k)


def state_area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: tract count, population, housing units, land and water area."""
    return ops.state_area_summary(read_table(spark, tables_dir, "tracts"))


def nearby_population(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """How many people live within ``radius_km`` of each tract."""
    return ops.nearby_population(read_table(spark, tables_dir, "tracts"), radius_km)


def largest_states_job(spark: SparkSession, gazetteer_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Reads a tab-separated gazetteer (bad fields null) and writes the top-k states tab-separated."""
    tracts = read_delimited(spark, gazetteer_path, GAZETTEER_SCHEMA, "\t")
    write_delimited(ops.largest_states(tracts, k), out_path, sep="\t", parts=1, overwrite=overwrite)


STATE_LAND_AREA_SQL = "SELECT state, CAST(sum(aland) AS BIGINT) AS size FROM tracts GROUP BY state"

LARGEST_STATES_SQL = f"SELECT state, size FROM ({STATE_LAND_AREA_SQL}) ORDER BY size DESC NULLS LAST, state LIMIT 10"

STATE_AREA_SUMMARY_SQL = """
SELECT state, count(*) AS tracts, CAST(sum(pop) AS BIGINT) AS pop, CAST(sum(hu) AS BIGINT) AS hu,
       CAST(sum(aland) AS BIGINT) AS aland, CAST(sum(awater) AS BIGINT) AS awater
FROM tracts GROUP BY state
"""

NEARBY_POPULATION_SQL = """
WITH t AS (SELECT DISTINCT ON (id) id, pop, radians(CAST(lat AS DOUBLE)) AS lat, radians(CAST(lon AS DOUBLE)) AS lon
           FROM tracts WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.id, count(*) AS tracts, CAST(sum(b.pop) AS BIGINT) AS population FROM t a JOIN t b
  ON 2 * 6371.0088 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 50
GROUP BY a.id
"""
