"""The trie of conversation prefixes against plain Python."""

import hashlib
import random
from collections import defaultdict

from almoner.llm import prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def trie(convs: dict[int, tuple]) -> dict:
    """Every node of the conversations' turns, by smallest conversation and depth."""
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
    nodes, below = {}, defaultdict(lambda: (0, 0, 0))
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        children, leaves, saved = below[node]
        leaves, saved = leaves or 1, saved + (n - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        nodes[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, n, children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        if node:
            up = below[node[:-1]]
            below[node[:-1]] = up[0] + 1, up[1] + leaves, up[2] + saved
    return nodes


def found(turns, conversations=None) -> dict:
    rows = prefixes.prefix_trie(turns, conversations).collect()
    assert len(rows) == len({(r["conv_id"], r["depth"]) for r in rows})
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}


def test_nodes_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "CHUNK_IDS", 7)
    rand = random.Random(1)
    # Made-up turns. Two conversations are much longer than a band and part late.
    convs = {i: tuple((rand.choice(["user", "", "assistant"]), rand.choice(["hi", "é🙂", ""])) for _ in range(rand.randint(1, 6))) for i in range(10, 150)}
    long = tuple(("user", f"turn {i}") for i in range(600))
    convs |= {3: long, 200: long[:530] + (("user", "other"),) * 40, 5: long[:17], 201: long[:16]}
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rand.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], TURNS).repartition(5)
    ids = spark.createDataFrame([(900,), (3,), (None,)], "conv_id bigint")
    assert found(turns, ids) == trie({**convs, 900: ()})


def test_repeated_turn_numbers_are_ordered_by_role_and_text(spark):
    rows = [(1, 1, "b", "x", ""), (1, 1, "a", "z", ""), (1, 1, "a", "y", ""), (1, 1, "a", "y", ""), (2, 7, "a", "y", ""), (2, 8, "a", "y", "")]
    assert found(spark.createDataFrame(rows, TURNS)) == trie({1: (("a", "y"), ("a", "y"), ("a", "z"), ("b", "x")), 2: (("a", "y"), ("a", "y"))})


def test_no_conversations_give_no_nodes(spark):
    assert found(spark.createDataFrame([], TURNS)) == {}
