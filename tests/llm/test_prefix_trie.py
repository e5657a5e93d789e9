"""The prefix trie of conversations against a brute-force version. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from parcelspark.llm import prefix_trie as P

TURNS = "conv_id long, turn int, role string, text string, turns int"


def made_up_turns():
    pick = random.Random(5)
    rows = []
    for c in range(300):
        if c % 3 == 0:  # one conversation that a third of all share
            talk = [("user", "Hello"), ("assistant", "Good day"), ("user", "Bye é")]
        else:
            talk = [(pick.choice(["user", "assistant", None]), pick.choice(["a", "b", "", None, "long " * 9])) for _ in range(pick.randint(1, 6))]
        rows += [(c, None if i == 0 and c % 2 else i, role, text, 7) for i, (role, text) in enumerate(talk)]
    rows += [(500, i, "user", "again", 7) for i in range(400)]
    pick.shuffle(rows)
    return [*rows, (None, 1, "user", "nobody's", 7)]


def expected_nodes(paths):
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[node]), len(node), above, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("shards", "piece"), [(1, 10_000), (7, 10_000), (40, 3)])
def test_nodes(spark, monkeypatch, shards, piece):
    monkeypatch.setattr(P, "PIECE_IDS", piece)
    rows = made_up_turns()
    paths = defaultdict(list)
    for c, _, role, text, _ in sorted(rows[:-1], key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        paths[c].append((role or "", text or ""))
    paths = {c: tuple(p) for c, p in paths.items()} | {900: (), 901: ()}
    turnless = spark.createDataFrame([(900, None), (901, [])], "conv_id long, turns array<struct<hash:string,size:bigint>>")
    gathered = P.gather_turns(spark.createDataFrame(rows, TURNS)).unionByName(turnless)
    got = P.prefix_trie(gathered, shards).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected_nodes(paths)


def test_no_conversations(spark):
    assert P.prefix_trie(P.gather_turns(spark.createDataFrame([], TURNS))).count() == 0
