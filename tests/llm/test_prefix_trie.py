"""The trie of conversation beginnings against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from kiln.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"


def expected_nodes(convs):
    """``convs``: turns (role, text) by id."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def below(prefix):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        parts = [below(p) for p in children.get(prefix, [])]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = []
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in ids if len(convs[c]) == len(prefix)))
        above = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(ids), len(prefix), above, len(ids), len(children.get(prefix, [])), *below(prefix), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes_of(spark, convs, rng, conversations=None):
    rows = [(c, t, role, text, "x", "y") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA), conversations)
    return sorted((tuple(r) for r in found.collect()), key=str)


# chat turns made up for the test: few different ones, so that beginnings meet and many conversations are equal
@pytest.mark.parametrize("case", ["few words", "nested", "copies", "one"])
def test_nodes_match_a_dictionary_of_prefixes(spark, case):
    rng = random.Random(case)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no", "größer", "🙂"]))
    if case == "few words":
        convs = {i: [turn() for _ in range(rng.randrange(7))] for i in range(600)}
    elif case == "nested":  # every conversation goes on where the one before it ended
        whole = [turn() for _ in range(60)]
        convs = {100 - i: whole[:i] for i in range(60)}
    elif case == "copies":
        whole = [turn() for _ in range(9)]
        convs = {i: whole if i % 3 else whole[: i % 8] + [turn()] for i in range(500)}
    else:
        convs = {7: [("user", "hi"), ("assistant", "yes")]}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert nodes_of(spark, convs, rng, ids) == expected_nodes(convs)


def test_odd_rows(spark):
    # made-up turns: repeated numbers, null numbers, roles, texts and ids
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth, r.n_convs, r.n_children) for r in prefix_trie.prefix_nodes(turns).collect()}
    assert found == {(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1), (2, 3, 1, 0)}
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0
    far = prefix_trie.prefix_nodes(turns.limit(0), spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.n_children) for r in far] == [(4, 0, 2, 1, 0)]
