"""The prefix tree against one built with dictionaries, and list ranking against a walk."""

import hashlib
import random
from collections import defaultdict

import pytest

from hiermatch.llm import prefix_trie as trie
from hiermatch.llm.queries import trie_digests

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, chars int"


def _tree(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` in the columns of the query."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in members) for p in below)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                  sum(len(p) == len(path) + 1 for p in below), leaves,
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("arcs_per_task", [8, 1 << 14])
def test_trie_matches_a_plain_tree(spark, monkeypatch, arcs_per_task):
    monkeypatch.setattr(trie, "ARCS_PER_TASK", arcs_per_task)
    draw = random.Random(2)
    # made-up turns: few different ones, so that many conversations begin alike
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["", "hi", "日本"])) for _ in range(draw.randrange(5))] for c in range(40)}
    talks |= {c: [("user", "the same")] * 2 for c in range(50, 75)} | {80: [("user", str(k)) for k in range(60)]}
    rows = [(c, k or None, role or None, text or None, "x", 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no id", "x", 1)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, None, 3]], "conv_id bigint")
    found = trie_digests(*trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _tree(talks)


def test_without_conversations(spark):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


@pytest.mark.parametrize("size", [1, 2, 500])
def test_list_positions(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "ARCS_PER_TASK", 16)
    order = random.Random(size).sample(range(size), size)
    links = spark.createDataFrame(list(zip(order, order[1:] + [-1])), "arc bigint, next bigint")
    found = {r.arc: r["at"] for r in trie.list_positions(links, size).collect()}
    assert found == {arc: k for k, arc in enumerate(order)}
