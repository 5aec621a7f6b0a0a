"""Prefix trees of small conversations against a tree built in memory."""

import hashlib
import random
from collections import defaultdict

from sensorlake.llm.prefix_trie import number_rows, prefix_trie

COLUMNS = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def tree(conversations):
    """Members of every beginning, and from them each node's row."""
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        below = [totals[child] for child in children[path]]
        totals[path] = (sum(n for n, _ in below) or 1, (len(members[path]) - 1) * words + sum(n for _, n in below))
    rows = {}
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows[min(convs), len(path)] = (parent, len(convs), len(children[path]), *totals[path], hashlib.sha256(ends.encode()).hexdigest())
    return rows


def found(trie):
    return {(r.conv_id, r.depth): tuple(r[c] for c in COLUMNS) for r in trie.collect()}


def test_tree_matches_one_built_in_memory(spark):
    rng = random.Random(4)
    # Chat turns made up for the test: few different ones, so that many beginnings are shared.
    pool = [("user", "hello there"), ("assistant", "hello"), ("user", ""), ("", "a b c"), ("user", "a b\tc\n"), ("us", "erhello there")]
    conversations = {k: [rng.choice(pool[: 1 + k % 6]) for _ in range(rng.choice([1, 2, 3, 5, 9]))] for k in range(400)}
    conversations |= {k: [pool[0], pool[1]] for k in range(400, 900)} | {900: [pool[k % 5] for k in range(150)], 901: [pool[k % 5] for k in range(151)]}
    rows = [(c, t, role or None, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 0, "user", "no id", "x", 1)]
    # Columns named like the operator's own must not matter.
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, name string, step int")
    assert found(prefix_trie(frame)) == tree(conversations)
    ids = spark.createDataFrame([(3,), (2000,), (-5,), (2000,), (None,)], "conv_id long")
    assert found(prefix_trie(frame, ids)) == tree(conversations | {2000: [], -5: []})


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, "a", "first"), (1, 2, "b", "x"), (1, 2, "b", "x"), (2, 0, "a", "first"), (2, 1, "b", "x"), (3, 5, None, None), (4, 5, "", "")]
    expected = tree({1: [("a", "first"), ("b", "x"), ("b", "x")], 2: [("a", "first"), ("b", "x")], 3: [("", "")], 4: [("", "")]})
    assert found(prefix_trie(spark.createDataFrame(rows, schema))) == expected
    nothing = spark.createDataFrame([], schema)
    assert prefix_trie(nothing).collect() == []
    assert found(prefix_trie(nothing, spark.createDataFrame([(7,)], "conv_id long"))) == tree({7: []})


def test_places_within_an_id_that_fills_several_tasks(spark):
    rows = [(5, k) for k in range(5000)] + [(k, 0) for k in range(5)] + [(k, 1) for k in range(6, 300)]
    random.Random(1).shuffle(rows)
    placed = number_rows(spark.createDataFrame(rows, "k long, v long").repartition(7), "k", ["v"]).collect()
    assert len(placed) == len(rows) and all(r.place == (r.v + 1 if r.k == 5 else 1) for r in placed)
