"""Citation-graph operators on an edge list ``(src, dst)`` (citing -> cited).

Degrees and influence scores are aggregates and one join against a
per-node table. Triangles use the degree ordering of Suri and Vassilvitskii
("Counting Triangles and the Curse of the Last Reducer", WWW 2011): every
undirected edge points from the lower to the higher (degree, id), which
bounds each node's out-list by sqrt(2m); a triangle is found once, on its
lowest edge, by intersecting the two endpoints' out-lists. Connected
components use the alternating large-star / small-star rounds of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014), and PageRank
is the power iteration; both checkpoint each round to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.ranking import top_k, top_n_per_group
from kiln.session import checkpoint_root, scratch_path


def as_edges(citations: DataFrame, src: str = "citing", dst: str = "cited") -> DataFrame:
    """Edge list ``src, dst`` as 64-bit ids, every row kept."""
    return citations.select(F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst"))


def counted_edges(edges: DataFrame) -> DataFrame:
    """Edges with both ends present and distinct ends; repeated edges kept."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


def simple_directed(edges: DataFrame) -> DataFrame:
    """Counted edges, each (src, dst) once."""
    return counted_edges(edges).select("src", "dst").distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: each unordered pair once, as ``a < b``."""
    e = counted_edges(edges)
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def symmetrize(und: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, as ``node, nbr``."""
    pair = F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("nbr")),
                            F.struct(F.col("b").alias("node"), F.col("a").alias("nbr"))))
    return und.select(pair)


def node_degrees(edges: DataFrame) -> DataFrame:
    """Per node: counted out- and in-edges, repeats included."""
    ends = F.inline(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                            F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    per = counted_edges(edges).select(ends)
    return per.groupBy("node").agg(F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))


def top_patents(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes with most counted out-edges."""
    out = counted_edges(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("score"))
    return top_k(out, k, "score", "node")


def citation_influence(edges: DataFrame) -> DataFrame:
    """Per cited node: in-degree, the summed in-degrees of its citers, and their total.

    Repeated edges are first collapsed into a multiplicity, so the join with
    the in-degree table moves each distinct edge once.
    """
    mult = counted_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    indeg = mult.groupBy(F.col("dst").alias("src")).agg(F.sum("w").alias("src_in"))
    joined = mult.join(indeg, "src", "left")
    out = joined.groupBy(F.col("dst").alias("node")).agg(
        F.sum("w").cast("bigint").alias("one_hop"),
        F.sum(F.col("w") * F.coalesce(F.col("src_in"), F.lit(0))).cast("bigint").alias("two_hop"),
    )
    return out.withColumn("score", F.col("one_hop") + F.col("two_hop"))


def top_influential(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k nodes with the highest influence score."""
    return top_k(citation_influence(edges).select("node", "score"), k, "score", "node")


# Edges of one node that may meet its list of neighbours in one task.
EDGES_PER_SALT = 4096
# Pairs that a join may make in one task.
PAIRS_PER_TASK = 2_000_000
# Links that a task keeps while nodes move between communities.
TASK_LINKS = 250_000


def _tasks_for(pairs: DataFrame) -> int:
    """Tasks for a join that makes as many rows as the one value of ``pairs`` says. Its small input alone would get too few."""
    least = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-int(pairs.first()[0] or 0) // PAIRS_PER_TASK))


def distinct_two_hop_citers(edges: DataFrame) -> DataFrame:
    """Per cited node: distinct direct citers and distinct citers through one intermediate."""
    s = simple_directed(edges)
    direct = s.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("direct_citers"))
    citers = direct.select(F.col("node").alias("via"), F.ceil(F.col("direct_citers") / EDGES_PER_SALT).alias("salts"), "direct_citers")
    # A patent's citers are spread over several tasks (salts); its own few citations are copied to each.
    first = s.withColumnRenamed("dst", "via").join(citers, "via").select("via", F.col("src").alias("m"), F.pmod(F.xxhash64("src"), "salts").alias("salt"))
    onward = s.withColumnRenamed("src", "via").join(citers, "via")
    second = onward.select("via", F.col("dst").alias("node"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("salts") - 1)).alias("salt"))
    parts = _tasks_for(onward.agg(F.sum("direct_citers")))
    paths = first.repartition(parts, "via", "salt").join(second.repartition(parts, "via", "salt"), ["via", "salt"]).select("m", "node")
    two = paths.where(F.col("m") != F.col("node")).distinct().groupBy("node").agg(F.count(F.lit(1)).alias("two_hop_citers"))
    return direct.join(two, "node", "left").select("node", "direct_citers", F.coalesce("two_hop_citers", F.lit(0)).alias("two_hop_citers"))


def adjacency_lists(und: DataFrame) -> DataFrame:
    """Each node with its sorted, distinct neighbours."""
    return symmetrize(und).groupBy("node").agg(F.sort_array(F.collect_list("nbr")).alias("neighbors"))


def undirected_degrees(und: DataFrame) -> DataFrame:
    """Degree of every node of the simple undirected graph."""
    return symmetrize(und).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def triangles(und: DataFrame) -> DataFrame:
    """Every triangle once, as ``u, v, w``, from the degree-oriented graph."""
    deg = undirected_degrees(und)
    da = deg.select(F.col("node").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("node").alias("b"), F.col("degree").alias("db"))
    e = und.join(da, "a").join(db, "b")
    low, high = F.struct(F.col("da").alias("d"), F.col("a").alias("id")), F.struct(F.col("db").alias("d"), F.col("b").alias("id"))
    ends = e.select(F.least(low, high).alias("l"), F.greatest(low, high).alias("h"))
    # A node's degree bounds its edges on either side. Each edge carries both
    # degrees, so it knows over how many tasks (salts) the edges of its ends are
    # spread; a node's out-list is copied once per salt.
    oriented = ends.select(
        F.col("l.id").alias("u"), F.col("h.id").alias("v"), F.col("l.d").alias("du"),
        F.pmod(F.xxhash64("h.id"), F.ceil(F.col("l.d") / EDGES_PER_SALT)).alias("su"),
        F.pmod(F.xxhash64("l.id"), F.ceil(F.col("h.d") / EDGES_PER_SALT)).alias("sv"),
    )
    outs = oriented.groupBy("u", "du").agg(F.collect_list("v").alias("outs"))
    copies = outs.select("u", "outs", F.explode(F.sequence(F.lit(0), F.ceil(F.col("du") / EDGES_PER_SALT) - 1)).alias("s"))
    of_u = copies.select("u", F.col("s").alias("su"), F.col("outs").alias("ou"))
    of_v = copies.select(F.col("u").alias("v"), F.col("s").alias("sv"), F.col("outs").alias("ov"))
    closed = oriented.join(of_u, ["u", "su"]).join(of_v, ["v", "sv"])
    return closed.select("u", "v", F.explode(F.array_intersect("ou", "ov")).alias("w"))


def global_clustering(und: DataFrame) -> DataFrame:
    """One row: triangles, wedges (sum of d(d-1)/2) and 3 x triangles / wedges (null without wedges)."""
    t = triangles(und).agg(F.count(F.lit(1)).alias("t"))
    deg = undirected_degrees(und)
    w = deg.agg(F.coalesce(F.sum(F.col("degree") * (F.col("degree") - 1) / 2), F.lit(0)).cast("bigint").alias("wedges"))
    out = w.select(t.scalar().alias("triangles"), "wedges")
    return out.select("triangles", "wedges", F.when(F.col("wedges") > 0, 3 * F.col("triangles") / F.col("wedges")).alias("coefficient"))


def common_neighbors(und: DataFrame) -> DataFrame:
    """Per undirected edge (src < dst): the number of nodes adjacent to both, 0 included."""
    t = triangles(und)
    sides = t.select(F.inline(F.array(
        F.struct(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst")),
        F.struct(F.least("u", "w").alias("src"), F.greatest("u", "w").alias("dst")),
        F.struct(F.least("v", "w").alias("src"), F.greatest("v", "w").alias("dst")),
    )))
    shared = sides.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared"))
    edges = und.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return edges.join(shared, ["src", "dst"], "left").select("src", "dst", F.coalesce("shared", F.lit(0)).alias("shared"))


def local_clustering(und: DataFrame) -> DataFrame:
    """Per node: degree, triangles through it and 2t / (d(d-1)), null below degree 2."""
    t = triangles(und).select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    deg = undirected_degrees(und)
    j = deg.join(t, "node", "left").select("node", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))
    coeff = F.when(F.col("degree") >= 2, 2 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    return j.withColumn("coefficient", coeff)


def _durable(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, und: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Labels every node with the smallest node id of its connected component.

    ``nodes`` has column ``node``; ``und`` holds undirected edges ``a, b``.
    The edge set shrinks to stars centred on component minima; each round is
    a few aggregates and joins, checkpointed to cut the lineage.
    """
    e = _durable(und.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(F.col("hi") != F.col("lo")).distinct())
    for _ in range(max_rounds):
        # Large star: each edge (hi, lo) re-attaches hi to the smallest neighbour of lo.
        m_lo = e.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
        large = e.join(m_lo, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()
        # Small star: each node and its smaller neighbours attach to the smallest of them.
        m_hi = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(m_hi, "hi").select(F.col("lo").alias("x"), "m").unionByName(m_hi.select(F.col("hi").alias("x"), "m"))
        e = _durable(moved.where(F.col("x") != F.col("m")).select(F.col("x").alias("hi"), F.col("m").alias("lo")).distinct())
        # Done when every edge is (node, root): no root is itself attached
        # elsewhere and no node hangs from two roots. One job checks both.
        attached_root = e.join(e.select(F.col("hi").alias("lo")), "lo", "left_semi").select(F.lit(1).alias("x"))
        two_roots = e.groupBy("hi").count().where(F.col("count") > 1).select(F.lit(1).alias("x"))
        if attached_root.unionByName(two_roots).limit(1).count() == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = nodes.select(F.col("node").cast("bigint").alias("node")).where(F.col("node").isNotNull()).distinct()
    return labels.join(e, labels["node"] == e["hi"], "left").select("node", F.coalesce("lo", "node").alias("component"))


# Members of one set that one task pairs with all the others.
MEMBERS_PER_SALT = 1024
# A key with more lists than this is busy. Only so many keys are treated so, to keep their table small at any size.
LISTS_PER_KEY = 512
BUSY_KEYS = 1000


def _busiest(rows: DataFrame, key: str) -> DataFrame:
    """The keys with most rows, if those are many."""
    return top_k(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > LISTS_PER_KEY), BUSY_KEYS, "_rows", key)


def _brought_together(lists: DataFrame, key: str, busy: DataFrame, tasks: int) -> DataFrame:
    """All ``members`` of a key's lists as rows (key, spread, member), equal ones in one task.

    A list takes far less room on its way than its members in rows of their own. Only those of
    the few busy keys travel one by one, so that ``spread`` deals them out to all tasks.
    """
    is_busy = F.col("_rows").isNotNull()
    alone = F.transform("members", lambda member: F.array(member))
    sent = lists.join(F.broadcast(busy), key, "left").select(key, is_busy.alias("busy"), F.explode(F.when(is_busy, alone).otherwise(F.array("members"))).alias("members"))
    spread = F.when(F.col("busy"), F.xxhash64("members")).otherwise(0).alias("spread")
    return sent.select(key, spread, "members").repartition(tasks, key, "spread").select(key, "spread", F.explode("members").alias("member"))


def members_together(sets: DataFrame, group: str, member: str, both_orders: bool = False) -> DataFrame:
    """For every two members of a common set: ``a < b`` and ``shared``, the number of sets that hold both.

    ``sets`` holds each (group, member) once. A long set is copied to as many tasks as
    it has runs of members, and each pairs its run with the whole set. With ``both_orders``,
    each two members come twice, also as ``a > b``, and those of one ``a`` are close together.
    """
    sizes = sets.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    tasks = _tasks_for(sizes.agg(F.sum(F.col("_size") * (F.col("_size") - 1) / 2)))
    lists = sets.where(F.col(group).isNotNull()).groupBy(group).agg(F.collect_list(member).alias("members"))
    runs = lists.select(group, "members", F.explode(F.sequence(F.lit(1), F.size("members"), F.lit(MEMBERS_PER_SALT))).alias("first"))
    each = runs.repartition(tasks, group, "first").select(F.explode(F.slice("members", F.col("first"), F.lit(MEMBERS_PER_SALT))).alias("a"), "members")
    if not both_orders:
        each = each.select("a", F.filter("members", lambda b: b > F.col("a")).alias("members"))
    # Pairs are counted where they arrive, which takes twice the room of counts that arrive half done: hence more tasks.
    counting = (4 if both_orders else 2) * tasks
    pairs = _brought_together(each, "a", _busiest(sets.select(F.col(member).alias("a")), "a"), counting).where(F.col("a") != F.col("member"))
    return pairs.groupBy("a", "spread", F.col("member").alias("b")).agg(F.count(F.lit(1)).alias("shared")).select("a", "b", "shared")


def related_patents(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each patent the k others most often cited together with it: node, place, related, shared."""
    # Dealt out by citing patent, the edges stay in place until its list is complete.
    pairs = members_together(simple_directed(edges.repartition("src")), "src", "dst", both_orders=True)
    return top_n_per_group(pairs.select(F.col("a").alias("node"), F.col("b").alias("related"), "shared"), "node", k, "shared", "related", "place").select("node", "place", "related", "shared")


def _stored(df: DataFrame) -> DataFrame:
    """Writes a round's result. Unlike a checkpoint, it leaves no filters behind for the planner to pile up round by round."""
    path = scratch_path(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def modularity(und: DataFrame, labels: DataFrame) -> float:
    """How far a division (node, community) keeps edges inside, beyond what the degrees alone would give."""
    both = symmetrize(und).join(labels, "node").join(labels.select(F.col("node").alias("nbr"), F.col("community").alias("other")), "nbr")
    per = both.groupBy("community").agg(F.count(F.lit(1)).alias("ends"), F.count_if(F.col("community") == F.col("other")).alias("inside"))
    ends, inside, squares = per.agg(F.sum("ends"), F.sum("inside"), F.sum(F.col("ends").cast("double") ** 2)).first()
    return inside / ends - squares / ends**2 if ends else 0.0


def _move_nodes(links: DataFrame, ends: float, settled: float, max_rounds: int, start: DataFrame | None = None) -> DataFrame:
    """Moves nodes between communities while modularity gains by it: node, community.

    ``links`` holds weights (node, nbr, w) in both directions, ``ends`` their sum. In each
    round a random half of the nodes may move at once, so two neighbours seldom swap
    places. Ends when no more than the share ``settled`` of the nodes moved. Each node
    starts alone, or in its community in ``start``.
    """
    nodes = links.groupBy("node").agg(F.sum("w").alias("k"))
    state = _stored(nodes.join(start, "node") if start else nodes.withColumn("community", F.col("node")))
    # Staying is an option too, also for a node without links into its community: hence a link of no weight to itself.
    others = links.where(F.col("node") != F.col("nbr")).select("node", "nbr", "w").unionByName(state.select("node", F.col("node").alias("nbr"), F.lit(0.0).alias("w")))
    # Links stay where they are, sorted, in all rounds.
    parts = 1 + links.count() // TASK_LINKS
    others = others.repartition(parts, "nbr").sortWithinPartitions("nbr").persist()
    for turn in range(max_rounds):
        may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        total = state.groupBy("community").agg(F.sum("k").alias("total"))
        placed = state.join(total, "community").select(F.col("node").alias("nbr"), "community", "total")
        # Only the links of nodes that may move travel, once, to their node.
        near = others.where(may_move).join(placed, "nbr").select("node", "community", "total", "w").repartition(parts, "node")
        options = near.groupBy("node", "community").agg(F.sum("w").alias("w"), F.first("total").alias("total"))
        weighed = options.join(state.where(may_move).select("node", "k", F.col("community").alias("own")), "node")
        rest = F.col("total") - F.when(F.col("community") == F.col("own"), F.col("k")).otherwise(0.0)
        gain = F.round(F.col("w") - F.col("k") * rest / ends, 9)
        best = weighed.groupBy("node", "k", "own").agg(F.max(F.struct(gain.alias("gain"), (F.col("community") == F.col("own")).alias("stays"), (-F.col("community")).alias("to"))).alias("best"))
        waiting = state.where(~may_move).select("node", "k", "community", F.col("community").alias("own"))
        moved = _stored(best.select("node", "k", (-F.col("best.to")).alias("community"), "own").unionByName(waiting))
        state = moved.select("node", "k", "community")
        count, moves = moved.agg(F.count(F.lit(1)), F.count_if(F.col("community") != F.col("own"))).first()
        if moves <= settled * count:
            break
    others.unpersist()
    return state.select("node", "community")


def communities(und: DataFrame, settled: float = 0.05, max_rounds: int = 12) -> DataFrame:
    """Divides a graph into communities of high modularity: node, and the smallest node of its community.

    The method of Blondel et al. ("Fast unfolding of communities in large networks", 2008):
    nodes move to the neighbouring community that gains most, then each community becomes
    one node of a smaller graph, until nothing moves. At last single nodes may move
    between the final communities. Every round is written to the shared folder.
    """
    links = edges = _stored(symmetrize(und).withColumn("w", F.lit(1.0)))
    ends = links.agg(F.sum("w")).first()[0] or 1.0
    member = links.select("node").distinct().withColumn("community", F.col("node"))
    while True:
        step = _move_nodes(links, ends, settled, max_rounds)
        before, after = step.agg(F.count(F.lit(1)), F.count_distinct("community")).first()
        if before == after:
            break
        to = step.select(F.col("node").alias("community"), F.col("community").alias("next"))
        member = _stored(member.join(to, "community").select("node", F.col("next").alias("community")))
        ends_of = [step.select(F.col("node").alias(c), F.col("community").alias(f"{c}_c")) for c in ("node", "nbr")]
        joined = links.join(ends_of[0], "node").join(ends_of[1], "nbr").groupBy(F.col("node_c").alias("node"), F.col("nbr_c").alias("nbr"))
        links = _stored(joined.agg(F.sum("w").alias("w")))
    member = _move_nodes(edges, ends, settled / 5, max_rounds, member)
    names = member.groupBy("community").agg(F.min("node").alias("name"))
    return member.join(names, "community").select("node", F.col("name").alias("community"))


def giant_component(labels: DataFrame, und: DataFrame) -> DataFrame:
    """One row: the largest component (ties to the smaller id), its nodes, edges and share of all nodes."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    giant = top_k(sizes, 1, "nodes", "component")
    inside = und.join(labels.select(F.col("node").alias("a"), "component"), "a").join(F.broadcast(giant.select("component")), "component")
    edges = inside.agg(F.count(F.lit(1))).scalar()
    total = labels.agg(F.count(F.lit(1))).scalar()
    return giant.select("component", "nodes", edges.alias("edges"), (F.col("nodes") / total).alias("share"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """Stationary PageRank of the simple directed graph, rank mass of dangling nodes spread evenly.

    Power iteration until no rank changes by more than ``tol`` relative; the
    remaining error is then about tol x damping / (1 - damping).
    """
    s = simple_directed(edges)
    outdeg = s.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    ends = s.select(F.inline(F.array(F.struct(F.col("src").alias("node")), F.struct(F.col("dst").alias("node"))))).distinct()
    nodes = _durable(ends.join(outdeg.select(F.col("src").alias("node"), F.lit(False).alias("has_out")), "node", "left")
                     .select("node", F.col("has_out").isNull().alias("sink")))
    n, sinks = nodes.agg(F.count(F.lit(1)), F.count_if("sink")).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("page_rank"))
    # Edges stay where they are, sorted, in all rounds; only ranks and the flow between nodes travel.
    parts = int(s.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = _durable(s.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("d")).alias("inv"))).repartition(parts, "src").sortWithinPartitions("src").persist()
    ranks = nodes.select("node", "sink", F.lit(1.0 / n).alias("pr"))
    lost = sinks / n
    for _ in range(max_rounds):
        # One round: rank flowing along edges, plus the sinks' mass spread over all nodes.
        flow = weights.join(ranks.select(F.col("node").alias("src"), "pr"), "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("pr") * F.col("inv")).alias("c"))
        base = (1 - damping) / n + damping * lost / n
        new = _stored(
            ranks.join(flow, "node", "left")
            .select("node", "sink", F.col("pr").alias("old"), (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("pr"))
        )
        ranks = new.select("node", "sink", "pr")
        delta, lost = new.agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("old")), F.coalesce(F.sum(F.when(F.col("sink"), F.col("pr"))), F.lit(0.0))).first()
        if delta <= tol:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    weights.unpersist()
    return ranks.select("node", F.col("pr").alias("page_rank"))
