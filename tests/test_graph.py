import re

import numpy as np
import pytest

from kiln.operators import graph as g
from kiln.plans import graph as plan
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (plan.patent_degrees, plan.PATENT_DEGREES_SQL),
    (plan.top_patents, plan.TOP_PATENTS_SQL),
    (plan.citation_influence, plan.CITATION_INFLUENCE_SQL),
    (plan.top_influential_patents, plan.TOP_INFLUENTIAL_PATENTS_SQL),
    (plan.distinct_two_hop_citers, plan.DISTINCT_TWO_HOP_CITERS_SQL),
    (plan.undirected_edges, plan.UNDIRECTED_EDGES_SQL),
    (plan.patent_neighbors, plan.PATENT_NEIGHBORS_SQL),
    (plan.common_neighbors, plan.COMMON_NEIGHBORS_SQL),
    (plan.citation_clustering, plan.CITATION_CLUSTERING_SQL),
    (plan.patent_local_clustering, plan.PATENT_LOCAL_CLUSTERING_SQL),
    (plan.related_patents, plan.RELATED_PATENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.fixture()
def hand_edges(spark):
    rows = [(1, 2), (2, 3), (1, 3), (4, 1), (4, 1), (5, 5), (6, None)]
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_hand_worked_graph(hand_edges):
    assert_rows_equal(g.citation_influence(hand_edges).collect(), [(1, 2, 0, 2), (2, 1, 2, 3), (3, 2, 3, 5)])
    und = g.undirected_edges(hand_edges)
    assert_rows_equal(g.adjacency_lists(und).collect(), [(1, [2, 3, 4]), (2, [1, 3]), (3, [1, 2]), (4, [1])])
    assert_rows_equal(g.common_neighbors(und).collect(), [(1, 2, 1), (1, 3, 1), (1, 4, 0), (2, 3, 1)])
    assert_rows_equal(g.global_clustering(und).collect(), [(1, 5, 0.6)])


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_components_match_union_find(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    rows = spark.read.parquet(f"{d}/citations.parquet").collect()
    nodes = {v for r in rows for v in (r.citing, r.cited) if v is not None}
    pairs = [(r.citing, r.cited) for r in rows if r.citing is not None and r.cited is not None]
    want = _union_find(pairs, nodes)
    got = {r.node: r.component for r in plan.citation_components(spark, d).collect()}
    assert got == want
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    best = min(sizes, key=lambda c: (-sizes[c], c))
    edges = {(min(a, b), max(a, b)) for a, b in pairs if a != b and want[a] == best}
    row = plan.giant_component(spark, d).collect()
    assert_rows_equal(row, [(best, sizes[best], len(edges), sizes[best] / len(nodes))])


def test_components_on_a_long_path(spark):
    n = 300
    und = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001)], "a bigint, b bigint")
    nodes = spark.createDataFrame([(i,) for i in list(range(n + 1)) + [1000, 1001, 5000]], "node bigint")
    got = {r.node: r.component for r in g.connected_components(nodes, und).collect()}
    assert all(got[i] == 0 for i in range(n + 1)) and got[1001] == 1000 and got[5000] == 5000


def test_pagerank_matches_power_iteration(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/citations.parquet").collect()
    edges = {(r.citing, r.cited) for r in rows if r.citing is not None and r.cited is not None and r.citing != r.cited}
    nodes = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    pr = np.full(n, 1.0 / n)
    src = np.array([idx[s] for s, _ in edges])
    dst = np.array([idx[d] for _, d in edges])
    for _ in range(1000):
        flow = np.zeros(n)
        np.add.at(flow, dst, pr[src] / out[src])
        new = 0.15 / n + 0.85 * (flow + pr[out == 0].sum() / n)
        if np.abs(new - pr).max() < 1e-15:
            pr = new
            break
        pr = new
    got = {r.node: r.page_rank for r in plan.citation_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - pr[idx[v]]) / pr[idx[v]] for v in nodes) < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_pagerank_keeps_its_edges_in_place_between_rounds(hand_edges, monkeypatch):
    rounds, stored = [], g._stored
    monkeypatch.setattr(g, "_stored", lambda df: (rounds.append(df._jdf.queryExecution().executedPlan().toString()), stored(df))[1])
    assert g.pagerank(hand_edges).count() == 4
    assert len(rounds) > 1 and all("InMemoryTableScan" in plan for plan in rounds)


def test_triangles_do_not_depend_on_how_hubs_are_spread(spark, sf_dir, monkeypatch):
    und = g.undirected_edges(g.as_edges(spark.read.parquet(f"{sf_dir}/citations.parquet")))
    whole = g.global_clustering(und).collect()
    monkeypatch.setattr(g, "EDGES_PER_SALT", 2)
    assert g.global_clustering(und).collect() == whole


def test_long_citation_lists_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(g, "MEMBERS_PER_SALT", 4)
    sets = spark.createDataFrame([(s, m) for s, size in ((1, 30), (2, 3), (3, 1)) for m in range(size)], "s int, m int")
    got = {(r.a, r.b): r.shared for r in g.members_together(sets, "s", "m").collect()}
    assert got == {(a, b): 2 if b < 3 else 1 for b in range(30) for a in range(b)}


def test_pairs_come_in_both_orders_on_request(spark, monkeypatch):
    sets = spark.createDataFrame([(s, m) for s in range(9) for m in (0, s + 1, s + 2)] + [(None, 1), (None, 2)], "s int, m int")
    want = {(r.a, r.b): r.shared for r in g.members_together(sets, "s", "m").collect()}
    # Member 0 is in all sets: with many of those it is busy, and its partners are dealt out one by one.
    for most in (512, 5):
        monkeypatch.setattr(g, "LISTS_PER_KEY", most)
        rows = g.members_together(sets, "s", "m", both_orders=True).collect()
        assert len(rows) == 2 * len(want) and {(r.a, r.b): r.shared for r in rows} == want | {(b, a): n for (a, b), n in want.items()}


def test_related_patents_travel_in_lists(spark, sf_dir):
    steps = plan.related_patents(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(a#\w+, spread#", steps) and not re.search(r"Exchange hashpartitioning\(a#\w+, b#", steps)


def test_two_hop_citers_do_not_depend_on_how_the_work_is_spread(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(g, "EDGES_PER_SALT", 2)
    monkeypatch.setattr(g, "PAIRS_PER_TASK", 2000)
    assert_matches_sql(plan.distinct_two_hop_citers(spark, sf_dir), sf_dir, plan.DISTINCT_TWO_HOP_CITERS_SQL)


def test_joins_get_tasks_by_the_pairs_they_make(spark, monkeypatch):
    monkeypatch.setattr(g, "PAIRS_PER_TASK", 10)
    sets = spark.createDataFrame([(s, m) for s in range(5) for m in range(20)], "s int, m int")
    pairs = g.members_together(sets, "s", "m")
    assert ", 95), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    assert {r.shared for r in pairs.collect()} == {5}


def _best_division(edges):
    """Communities found one node at a time, as a yardstick: no two neighbours move at once."""
    ends, links = 2 * len(edges), {}
    for a, b in edges:
        links.setdefault(a, {})[b] = links.setdefault(b, {})[a] = 1
    member = {n: n for n in links}
    while True:
        weight = {n: sum(w.values()) for n, w in links.items()}
        own, total, moved = {n: n for n in links}, dict(weight), True
        while moved:
            moved = False
            for n in links:
                total[own[n]] -= weight[n]
                near = {own[n]: 0}
                for other, w in links[n].items():
                    if other != n:
                        near[own[other]] = near.get(own[other], 0) + w
                to = max(near, key=lambda c: (near[c] - weight[n] * total[c] / ends, c == own[n]))
                moved |= to != own[n]
                own[n] = to
                total[to] += weight[n]
        if len(set(own.values())) == len(links):
            return member
        member = {n: own[c] for n, c in member.items()}
        joined = {}
        for a, near in links.items():
            for b, w in near.items():
                row = joined.setdefault(own[a], {})
                row[own[b]] = row.get(own[b], 0) + w
        links = joined


def test_communities_are_nearly_as_good_as_one_at_a_time(spark, odd_dir):
    und = plan._und(spark, odd_dir).cache()
    found = plan.patent_communities(spark, odd_dir).cache()
    labels = {r.node: r.community for r in found.collect()}
    assert len(labels) == found.count() and set(labels) == {n for e in und.collect() for n in e}
    assert all(c <= n and labels[c] == c for n, c in labels.items())
    other = spark.createDataFrame(list(_best_division([tuple(e) for e in und.collect()]).items()), "node bigint, community bigint")
    assert g.modularity(und, found) > 0.9 * g.modularity(und, other) > 0.3


def test_separate_groups_are_communities(spark):
    groups = [(10 * c + i, 10 * c + j) for c in range(4) for i in range(6) for j in range(i)]
    und = spark.createDataFrame(groups + [(0, 10), (10, 20)], "a bigint, b bigint").select(*[getattr(g.F, f)("a", "b").alias(c) for f, c in (("least", "a"), ("greatest", "b"))])
    assert {(r.node, r.community) for r in g.communities(und).collect()} == {(10 * c + i, 10 * c) for c in range(4) for i in range(6)}


def test_links_stay_in_place_while_nodes_move(spark, monkeypatch):
    stored, plans = g._stored, []
    monkeypatch.setattr(g, "_stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    links = stored(g.symmetrize(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "a bigint, b bigint")).selectExpr("node", "nbr", "1.0D AS w"))
    assert g._move_nodes(links, 8.0, 0.0, 3).count() == 4
    assert len(plans) > 1 and all("InMemoryTableScan" in plan for plan in plans[1:])
