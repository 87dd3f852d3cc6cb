"""The manifest against a plain recomputation of tree, proofs and folds."""

import hashlib
import random
from collections import defaultdict

import pytest

from kiln.llm import merkle

SCHEMA = "id bigint, grp string, body string, received string, node string, hash int"
COLUMNS = ["id", "grp", "body"]


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over some nodes, and for each the siblings to its left and right on every level."""
    steps, under = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for j in run:
                for i in under[j]:
                    steps[i].append(([level[k] for k in run if k < j], [level[k] for k in run if k > j]))
        under = [[i for j in run for i in under[j]] for run in runs]
        level = [H(*[level[j] for j in run]) for run in runs]
    return level[0], steps


def proofs(rows) -> list[tuple]:
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*r[:3]) for r in groups[g]]) for g in names}
    root, over = climb([trees[g][0] for g in names])
    out = []
    for n, g in enumerate(names):
        for r, steps in zip(groups[g], trees[g][1]):
            fold, beside = leaf(r[0], r[1], r[3]), []
            for left, right in steps + over[n]:
                fold, beside = H(*left, fold, *right), beside + left + right
            out.append((r[0], leaf(*r[:3]), trees[g][0], root, H(*beside), fold, fold == root))
    return out


def table(sizes: dict, rng: random.Random) -> list[tuple]:
    rows = []
    for group, size in sizes.items():
        for _ in range(size):
            body = rng.choice([None, "", "Plain", "Ünïcode: 5:x", "long " * 500]) if rng.random() < 0.3 else f"Text {rng.random()}"
            rows.append((rng.randrange(10**12), group, body, body.lower() if body and rng.random() < 0.4 else body, "clash", 1))
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17}, {None: 300, "a": 1, "b": 2, "ä": 33, "Z": 16, "": 5}, {f"g{i}": 1 + i % 3 for i in range(40)},
], ids=["one leaf", "one run", "two runs", "uneven groups", "many groups"])
def test_proofs_equal_a_plain_recomputation(spark, tmp_path, sizes):
    rows = table(sizes, random.Random(4))
    # Made-up disorder: a row without an id, an id with two texts, and equal rows.
    rows += [(None, rows[0][1], "no id", "no id", None, None), (rows[0][0], rows[0][1], "other", "other", None, None), rows[0], rows[0]]
    merkle.write_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "m"), COLUMNS, "id", "grp", {"body": "received"})
    got = [tuple(r) for r in merkle.prove(spark, str(tmp_path / "m")).collect()]
    assert sorted(got, key=repr) == sorted(proofs(rows), key=repr)


def test_an_empty_table_has_an_empty_manifest(spark, tmp_path):
    merkle.write_manifest(spark.createDataFrame([], SCHEMA), str(tmp_path / "m"), COLUMNS, "id", "grp")
    assert merkle.prove(spark, str(tmp_path / "m")).collect() == []
