"""The conversation trie against one built in plain Python, and its spilling queue."""

import hashlib
import random
import re

import pytest

from kiln.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def trie(rows, further=()) -> list[tuple]:
    said = {c: [] for c in further}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members, ends, children = {}, {}, {}
    for conv in sorted(said):
        path = tuple(said[conv])
        ends.setdefault(path, []).append(conv)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
            if d:
                children.setdefault(path[: d - 1], set()).add(path[:d])
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [totals[c] for c in children.get(path, ())]
        totals[path] = sum(b[0] for b in below) or 1, (len(members[path]) - 1) * words + sum(b[1] for b in below)
    ids = lambda path: hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest()
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children.get(p, ())), *totals[p], ids(p)) for p, m in members.items()]


def conversations(rng: random.Random, count: int) -> list[tuple]:
    """Invented turns from a small stock, so that many conversations share openings."""
    stock = [("user", "hello there"), ("assistant", "how  can I help\n"), ("user", None), (None, "x"), ("user", "long " * 2000)]
    return [(c, t, *rng.choice(stock[: 2 + t % 4]), "clash", t) for c in range(-5, count) for t in range(rng.randint(1, 9))]


@pytest.mark.parametrize("queue_limit", [1 << 20, 4])
def test_trie_equals_a_plain_one(spark, queue_limit):
    rng = random.Random(3)
    rows = conversations(rng, 300)
    # Made-up disorder: many copies of one conversation, a long one, turns without number or conversation, a repeated row.
    rows += [(1000 + c, t, "user", "same", None, None) for c in range(9000) for t in range(2)]
    rows += [(20000, t, "user", f"turn {t}", None, None) for t in range(400)]
    rows += [(3, None, "system", "first", None, None), (None, 1, "user", "nobody's", None, None), rows[0]]
    rng.shuffle(rows)
    further = [-5, 7, 50001, 50002]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in further], "conv_id bigint"), queue_limit)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(trie(rows, further), key=repr)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_what_was_sent_from_memory_and_files(tmp_path):
    rng = random.Random(1)
    queue, sent = SpillingQueue(str(tmp_path / "q"), limit=10), {}
    for i in range(500):
        depth, node = rng.randrange(5), bytes([rng.randrange(9)]) * 16
        queue.push(-depth, node, 1, i, 2 * i)
        sent.setdefault((-depth, node), []).append((1, i, 2 * i))
    assert len(queue.files) > 10
    for depth, node in sorted(sent):
        assert sorted(queue.take(-depth, node)) == sent[depth, node]
    queue.close()
    assert list((tmp_path / "q").iterdir()) == []
