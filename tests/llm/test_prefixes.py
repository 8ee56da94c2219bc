"""The prefix trie against one built turn by turn."""

import hashlib
from collections import defaultdict

from strata.llm.prefixes import prefix_trie


def built(turns):
    """(smallest member, depth) to the node's other columns; ``turns`` maps ids to (role, text) lists."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (own[0], len(node)): (
            members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in own if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def nodes(df):
    return {tuple(r[:2]): tuple(r[2:8]) for r in df.collect()}


def test_trie_with_long_silent_and_odd_conversations(spark):
    # Made-up turns: one conversation of 150, one that leaves it after 70, copies, repeated turns, null fields.
    long = [("user" if k % 2 else "bot", f"turn {k % 7} é") for k in range(150)]
    turns = {1: long, 2: long[:70] + [("user", "else")], 3: long[:9], 5: [], 7: [("", "")], 8: [("", ""), ("", "")], 1029: [("bot", "ab")], 2077: [("bota", "b")]}
    turns |= {k: long[:3] for k in range(3000, 3040)}
    rows = [(c, k + 1 if k else None, r or None, t or None, 1, 2) for c, ts in turns.items() for k, (r, t) in enumerate(ts)]
    rows.append((None, 1, "user", "no id", 1, 2))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, high int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in turns] + [(None,), (5,)], "conv_id long")
    assert nodes(prefix_trie(df, conversations=ids)) == built(turns)
    assert nodes(prefix_trie(df)) == built({c: t for c, t in turns.items() if t})
    assert prefix_trie(df.limit(0)).count() == 0
    assert nodes(prefix_trie(df.limit(0), conversations=ids.where("conv_id = 5"))) == built({5: []})


def test_order_of_equal_turn_numbers_does_not_depend_on_the_rows(spark):
    # Made-up turns that all carry the same number.
    said = [("user", "a"), ("bot", "b"), ("user", "c"), ("user", "a")]
    rows = [(c, 1, r, t) for c, step in ((1, 1), (2, -1)) for r, t in said[::step]]
    found = nodes(prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert len(found) == 5 and all(n[1] == 2 for n in found.values())
