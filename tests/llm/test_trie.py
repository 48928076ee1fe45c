"""The tree of conversation beginnings against a plain version.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from trialhouse.llm import trie


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(13)
    rows = []
    for conv in range(300):
        said = [(k, rng.choice(["user", "assistant"]), rng.choice(["yes", "no \t way", ""])) for k in range(rng.randint(1, 7))]
        rows += [(conv, *t) for t in (said if conv % 3 else [(0, "user", "hello there"), (1, "assistant", "hi")])]  # a third are equal
    rows += [(1000, k, "user", f"turn {k}") for k in range(900)] + [(1001, k, "user", f"turn {k}") for k in range(700)]
    return [*rows, (2000, None, None, None), (2000, 5, "user", "x"), (2001, 3, "", ""), (2001, 5, "user", "x"), (2001, 5, "user", "x")]


def plain(turns, more):
    talks = {c: [] for c in more}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append((turn if turn is not None else -1, role or "", text or ""))
    members, ends, children = {}, {}, {}
    for conv, said in talks.items():
        said = tuple((r, t) for _, r, t in sorted(said))
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(conv)
        ends.setdefault(said, []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children.get(node, [])), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, convs in members.items())


@pytest.mark.parametrize("group", [1 << 16, 500])
def test_nodes_equal_a_plain_tree(spark, turns, monkeypatch, group):
    monkeypatch.setattr(trie, "GROUP", group)
    monkeypatch.setattr(trie, "SIBLINGS", group // 10)
    frame = spark.createDataFrame([*turns, (None, 0, "user", "no id")], "conv_id long, turn long, role string, text string").repartition(4)
    got = trie.prefix_trie(frame, spark.createDataFrame([(5000,), (3,), (None,)], "conv_id long")).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got) == plain(turns, [5000])


def test_arcs_are_ranked_whatever_their_order(spark, monkeypatch):
    monkeypatch.setattr(trie, "GROUP", 40)
    names = [(k * 7919 % 1000, k * 31 % 17) for k in range(600)]
    arcs = spark.createDataFrame([(*a, *b) for a, b in zip(names, [*names[1:], (None, None)])], "conv_id long, arc long, next long, next_arc long")
    assert sorted((r.rank, r.conv_id, r.arc) for r in trie.ranked(arcs).collect()) == [(k, *a) for k, a in enumerate(names)]


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
