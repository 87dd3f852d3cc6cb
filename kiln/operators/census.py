"""Census tracts: land area and totals per state code (exact text), and the people who live near each tract."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.ranking import top_k


def land_area_by_state(tracts: DataFrame) -> DataFrame:
    """Sum of non-null ``aland`` per state as a 64-bit integer; null if all are null."""
    return tracts.groupBy("state").agg(F.sum(F.col("aland").cast("bigint")).alias("size"))


def largest_states(tracts: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the largest land area; null sizes rank last."""
    return top_k(land_area_by_state(tracts), k, "size", "state")


def state_area_summary(tracts: DataFrame) -> DataFrame:
    """Per state: tracts, population, housing units, land and water area."""
    return tracts.groupBy("state").agg(
        F.count(F.lit(1)).alias("tracts"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("pop", "hu", "aland", "awater")],
    )


EARTH_RADIUS_KM = 6371.0088
# Tracts of one cell that one task compares with those around them.
TRACTS_PER_SALT = 1024


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance of two points given in radians (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.col(b) - F.col(a)) / 2), 2)
    h = half(lat1, lat2) + F.cos(lat1) * F.cos(lat2) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_population(tracts: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Per tract with coordinates: the tracts within ``radius_km``, itself included, and their population.

    Points on the sphere are put into cubes as wide as the straight line between two
    points ``radius_km`` apart, so all that are near lie in the same or a touching cube,
    also across the 180th meridian and around the poles. Rows with one id count once.
    The copies for touching cubes are many times the table, so they are never broadcast.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-6
    rows = tracts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).dropDuplicates(["id"])
    at = rows.select("id", F.col("pop").cast("bigint").alias("pop"), F.radians(F.col("lat").cast("double")).alias("lat"), F.radians(F.col("lon").cast("double")).alias("lon"))
    cube = lambda x: F.floor(EARTH_RADIUS_KM * x / chord)
    cell = F.struct(cube(F.cos("lat") * F.cos("lon")).alias("x"), cube(F.cos("lat") * F.sin("lon")).alias("y"), cube(F.sin("lat")).alias("z"))
    placed = at.withColumn("cell", cell)

    # A dense cell's tracts are split into parts, each of which meets all tracts around it.
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TRACTS_PER_SALT).alias("parts"))
    centre = placed.join(parts.hint("merge"), "cell").select("id", "lat", "lon", "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    steps = F.array(*[F.struct(*[F.lit(d).cast("bigint").alias(c) for d, c in zip((x, y, z), "xyz")]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    moved = F.struct(*[(F.col("cell")[c] + F.col("step")[c]).alias(c) for c in "xyz"])
    around = placed.select("*", F.explode(steps).alias("step")).select(moved.alias("cell"), F.col("pop").alias("near_pop"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    around = around.join(parts.hint("merge"), "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    near = centre.join(around.hint("merge"), ["cell", "part"]).where(_distance_km("lat", "lon", "lat2", "lon2") <= radius_km)
    return near.groupBy("id").agg(F.count(F.lit(1)).alias("tracts"), F.sum("near_pop").alias("population"))
