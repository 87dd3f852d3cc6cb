import json
import math
import random

import pytest
from pyspark.sql import functions as F

from kiln.operators import census as cen
from kiln.operators import market as mk
from kiln.operators import purchases as pur
from kiln.plans import census, market
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (census.state_land_area, census.STATE_LAND_AREA_SQL),
    (census.largest_states, census.LARGEST_STATES_SQL),
    (census.state_area_summary, census.STATE_AREA_SUMMARY_SQL),
    (census.nearby_population, census.NEARBY_POPULATION_SQL),
    (market.ticker_drawdowns, market.TICKER_DRAWDOWNS_SQL),
    (market.growth_factors, market.GROWTH_FACTORS_SQL),
    (market.growth_factor_udf, market.GROWTH_FACTORS_SQL),
    (market.top_growth_ticker, market.TOP_GROWTH_TICKER_SQL),
    (market.yearly_growth, market.YEARLY_GROWTH_SQL),
    (market.best_growth_per_year, market.BEST_GROWTH_PER_YEAR_SQL),
    (market.rejected_quotes, market.REJECTED_QUOTES_SQL),
    (market.purchase_discounts, market.PURCHASE_DISCOUNTS_SQL),
    (market.customer_discount_totals, market.CUSTOMER_DISCOUNT_TOTALS_SQL),
    (market.customer_value_classes, market.CUSTOMER_VALUE_CLASSES_SQL),
    (market.discount_tier_summary, market.DISCOUNT_TIER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_hand_worked_growth(spark):
    rows = [("A", 19891229, 5.0), ("A", 19900102, 10.0), ("A", 20000103, 40.0), ("A", 20000104, 99.0),
            ("B", 19950101, 8.0), ("B", 19960101, None), ("C", 19890101, 2.0), ("C", 20010101, 8.0),
            ("D", 20050101, 3.0), ("E", 19900102, 0.0), ("E", 19990101, 5.0),
            ("F", 19950101, 4.0), ("F", 19950101, 2.0), ("F", 19960101, 6.0), ("F", 19960101, 1.0)]
    q = spark.createDataFrame(rows, "ticker string, date int, open double")
    got = {r.ticker: r.growth for r in mk.growth_factors(q).collect()}
    assert got == {"A": 4.0, "B": 1.0, "E": None, "F": 3.0}
    assert [tuple(r) for r in mk.top_growth(q).collect()] == [("A", 4.0)]


def test_tier_bounds(spark):
    rows = [("c", "a", "b", p) for p in (250, 251, 500, 501, 1000, 1001)] + [("c", None, None, None)]
    d = pur.tiered_discount(spark.createDataFrame(rows, "id string, first string, last string, purchase int")).collect()
    want = [0.0, 2.51, 5.0, 10.02, 20.0, 50.05]
    for r, w in zip(d, want):
        assert abs(r.customer_discount - w) <= 1e-9 * max(1.0, w)
    assert d[-1].customer_discount is None and d[-1].customer_name == "" and d[0].customer_name == "a b"


def test_discount_records_round_trip(spark, sf_dir):
    records = market.discount_records(spark, sf_dir).collect()
    rows = market.purchase_discounts(spark, sf_dir).collect()
    parsed = [json.loads(r.record) for r in records]
    assert len(parsed) == len(rows)
    keys = ["customer_id", "customer_name", "customer_purchase", "customer_discount"]
    got = [tuple(p.get(k) for k in keys) for p in parsed]
    assert_rows_equal(got, [tuple(r) for r in rows])
    assert all(set(p) <= set(keys) for p in parsed)


def test_growth_percentiles_rank_error(spark, sf_dir):
    values = sorted(r.growth for r in market.growth_factors(spark, sf_dir).collect() if r.growth is not None)
    m = len(values)
    import math
    for r in market.approx_growth_percentiles(spark, sf_dir).collect():
        target = math.ceil(r.percentile * m)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.growth]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * m


def test_udf_equals_native_with_other_range(spark, sf_dir):
    native = market.growth_factors(spark, sf_dir, 19990101, 20010630).collect()
    udf = market.growth_factor_udf(spark, sf_dir, 19990101, 20010630).collect()
    assert_rows_equal(udf, native)
    assert spark.sql("SELECT growth_factor(d, o) FROM VALUES (19990104, 2.0), (20000103, 3.0) AS t(d, o)").first()[0] == 1.5


def test_hand_worked_drawdowns(spark):
    days = lambda ticker, start, opens: [(ticker, start + i, float(o)) for i, o in enumerate(opens)]
    rows = days("A", 20200101, [10, 8, 12, 6, 9]) + days("UP", 20200101, [1, 2, 3]) + [("ONE", 20200101, 5.0), ("ONE", 20200101, 1.0), ("NONE", 20200101, 0.0), ("NONE", None, 1.0)]
    # Peaks of other years, equal falls, and two rows on the day of the trough.
    rows += [("Y", 20191230, 20.0), ("Y", 20191231, 20.0), ("Y", 20200102, 10.0), ("Y", 20200102, 15.0), ("Y", 20210104, 10.0), ("Y", 20210105, 30.0)]
    got = mk.drawdowns(spark.createDataFrame(rows, "ticker string, date int, open double")).collect()
    assert_rows_equal(got, [("A", 0.5, 20200103, 20200104), ("UP", 0.0, None, None), ("ONE", 0.0, None, None), ("Y", 0.5, 20191231, 20200102)])


@pytest.mark.parametrize("per_salt", [1024, 3])
@pytest.mark.parametrize("radius", [50.0, 3000.0])
def test_nearness_holds_across_the_meridian_and_the_poles(spark, monkeypatch, radius, per_salt):
    monkeypatch.setattr(cen, "TRACTS_PER_SALT", per_salt)
    rng = random.Random(2)
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (45.0, 45.0)]
    points = [(i, 10 + i, lat + rng.uniform(-0.3, 0.3) * (abs(lat) < 89), lon + rng.uniform(-0.3, 0.3)) for i, (lat, lon) in enumerate(places * 8)]

    def distance(a, b):
        (p, q), (r, s) = [[math.radians(v) for v in point[2:]] for point in (a, b)]
        return 6371.0088 * 2 * math.asin(min(1.0, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    want = []
    for a in points:
        near = [b[1] for b in points if distance(a, b) <= radius]
        want.append((a[0], len(near), sum(near)))
    table = spark.createDataFrame(points + points[:3] + [(99, 1, None, 5.0)], "id bigint, pop bigint, lat double, lon double")
    assert_rows_equal(cen.nearby_population(table, radius).collect(), want)


def test_equal_totals_are_placed_by_id(spark):
    totals = spark.range(1000).selectExpr("concat('c', lpad(id, 4, '0')) AS customer_id", "CASE WHEN id = 999 THEN 8000 WHEN id < 500 THEN 4 ELSE 0 END AS total_purchase")
    found = [tuple(r) for r in pur.value_classes(totals).orderBy("place").collect()]
    ids = ["c0999"] + [f"c{i:04d}" for i in range(500)]
    assert [(r[0], r[1], r[3]) for r in found] == [(c, i + 1, 8000 + 4 * i) for i, c in enumerate(ids)]
    # Sales are 10000, so a customer's class changes once 8000 and 9500 have been reached before.
    assert [r[4] for r in found] == ["A"] + ["B"] * 375 + ["C"] * 125


def test_copies_of_tracts_for_nearby_cells_are_never_broadcast(spark, sf_dir):
    plan = census.nearby_population(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
