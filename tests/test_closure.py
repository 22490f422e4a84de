"""Levels, leaves, leaf closure and cycles against a plain-Python walk."""

from collections import defaultdict

from hiermatch.operators import closure
from hiermatch.session import cut_lineage

# (member, parent) rows in file order, with a self-parent, a two-member cycle and an unknown parent
EDGES = [("R", None), ("X", "R"), ("Y", "X"), ("L", "L"), ("Z", "L"), ("O", "Ghost"),
         ("A", "B"), ("B", "A"), ("C", "A"), ("Y", "R")]


def _rows(spark):
    data = [("s", "d", "f", i, m, p) for i, (m, p) in enumerate(EDGES)]
    return spark.createDataFrame(data, "side string, dimension string, file_name string, row_ord long, "
                                       "member_name string, parent_name string")


def test_levels(spark):
    got = {(r["member_name"], r["row_ord"]): r["derived_level"]
           for r in closure.derive_levels(_rows(spark)).collect()}
    assert got[("R", 0)] == 0 and got[("X", 1)] == 1 and got[("Y", 2)] == 2
    assert got[("L", 3)] == 0 and got[("Z", 4)] == 1 and got[("O", 5)] == 1
    assert got[("A", 6)] == 0 and got[("B", 7)] == 0 and got[("C", 8)] == 0
    assert got[("Y", 9)] == 1


def _children():
    kids = defaultdict(set)
    for m, p in EDGES:
        if p is not None:
            kids[p].add(m)
    return kids


def test_leaf_descendants_brute_force(spark):
    kids = _children()
    nodes = {m for m, _ in EDGES} | {p for _, p in EDGES if p}
    expected = set()
    for n in nodes:
        dist = {n: 0}
        frontier = [n]
        while frontier:
            nxt = []
            for x in frontier:
                for c in kids.get(x, ()):
                    if c not in dist:
                        dist[c] = dist[x] + 1
                        nxt.append(c)
            frontier = nxt
        for x, d in dist.items():
            if not kids.get(x) and (x != n or d == 0):
                expected.add((n, x, d))
    got = {(r["ancestor"], r["leaf"], r["depth_min"]) for r in closure.leaf_descendants(_rows(spark)).collect()}
    assert got == expected


def test_cycles(spark):
    got = {(r["member_name"], r["cycle_size"]) for r in closure.cycle_members(_rows(spark)).collect()}
    assert got == {("L", 1), ("A", 2), ("B", 2)}


def test_long_chain_and_long_cycle_are_complete(spark):
    # made-up members: a chain of 600 and a ring of 600, longer than any fixed number of rounds should allow
    rows = [("source", "chain", f"m{i}", f"m{i - 1}" if i else None) for i in range(600)]
    rows += [("source", "ring", f"r{i}", f"r{(i + 1) % 600}") for i in range(600)]
    table = spark.createDataFrame(rows, "side string, dimension string, member_name string, parent_name string")
    found = closure.leaf_descendants(table.where("dimension = 'chain'"))
    assert (found.count(), found.agg({"depth_min": "max"}).first()[0]) == (600, 599)
    cycles = closure.cycle_members(table.where("dimension = 'ring'"))
    assert cycles.where("cycle_size = 600").count() == 600


def test_only_members_with_children_are_followed(spark, monkeypatch):
    followed = []
    monkeypatch.setattr(closure, "cut_lineage", lambda df: followed.append(df) or cut_lineage(df))
    closure.derive_levels(_rows(spark)).collect()
    assert {r["m"] for df in followed for r in df.collect()} == {"R", "X", "L", "A", "B"}


def test_levels_and_leaves_of_some_rows(spark):
    rows = _rows(spark)
    some = rows.where("row_ord > 5")
    levels = closure.derive_levels(some, whole=rows)
    assert levels.exceptAll(closure.derive_levels(rows).where("row_ord > 5")).count() == 0 and levels.count() == 4
    assert {r["member_name"] for r in closure.derive_leaf_flags(some, whole=rows).where("derived_leaf").collect()} == {"C", "Y"}
