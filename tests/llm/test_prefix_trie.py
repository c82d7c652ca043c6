"""The trie equals one counted in plain Python, whatever the shards."""

import hashlib
import random
from collections import defaultdict

import pytest

from skyledger.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def counted(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        kids = [below[k] for k in children[node]]
        below[node] = (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))
    out = []
    for node, m in members.items():
        ends = ",".join(str(c) for c in m if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(m), len(node), parent, len(m), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def random_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    # Made-up turns, many of them shared; a third of the conversations are copies of one.
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["", "é", "yes", "a longer answer"]))
    common = [turn() for _ in range(6)]
    out = {}
    for c in range(150):
        own = [turn() for _ in range(rng.randrange(5))]
        out[c * 7 % 150] = common if c % 3 == 0 else common[: rng.randrange(7)] + own if c % 3 == 1 else own
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 10_000])
def test_same_nodes_as_counting(spark, shard_turns):
    conversations = random_conversations(shard_turns)
    rows = [(c, i, *t, "clash") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    silent = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id long")
    found = found.unionByName(silent, allowMissingColumns=True)
    nodes = prefix_trie.prefix_trie(found, shard_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == counted(conversations)


def test_odd_turns(spark):
    # Made-up turns: NULLs, repeats, and a role and text that only together look alike.
    rows = [(1, None, None, "a"), (1, 0, "x", None), (2, 5, "", "a"), (2, 6, "x", ""), (3, 0, "ab", "c"), (4, 0, "a", "bc"), (5, 0, "r", "t"), (5, 0, "r", "t"), (None, 0, "r", "t")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    same = [("", "a"), ("x", "")]
    expected = counted({1: same, 2: same, 3: [("ab", "c")], 4: [("a", "bc")], 5: [("r", "t")] * 2})
    assert sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.turn_sequences(frame)).collect()), key=str) == expected
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(frame.limit(0))).count() == 0


def test_a_very_long_conversation(spark):
    rows = spark.range(20_000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "if(id < 19000, string(id div 2), string(id)) as text")
    nodes = prefix_trie.prefix_trie(prefix_trie.turn_sequences(rows), 1000)
    assert nodes.count() == 1 + 9500 + 1000 and nodes.where("n_convs = 2").count() == 9501
    assert nodes.where("depth = 0").first().n_leaves == 2
