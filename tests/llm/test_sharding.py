"""Shards with new capacities: nothing lost, gapless slots, sizes in proportion, as few bytes moved as possible."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hiermatch.llm.sharding import cheapest_moves, deal_out, reshard
from hiermatch.llm.tables import new_folder

SCHEMA = "doc_id bigint, text string, shard string, pos int, size string"  # names that the files use themselves


@pytest.mark.parametrize("old, new", [(3, 4), (5, 2), (4, 4)])
def test_flow_moves_only_what_has_no_room(old, new):
    draw = random.Random(old)
    sizes = {i: draw.randrange(100) for i in range(old)}
    room = {j: sum(sizes.values()) // new + 1 for j in range(new)}
    moves = cheapest_moves(sizes, room)
    assert {i: sum(n for (a, _), n in moves.items() if a == i) for i in sizes} == sizes
    assert all(sum(n for (_, b), n in moves.items() if b == j) <= room[j] for j in room)
    assert sum(n for (a, b), n in moves.items() if a != b) == sum(max(0, n - room.get(i, 0)) for i, n in sizes.items())


@pytest.mark.parametrize("shares, near", [([1] * 6, 1_500), ([1, 2, 1], 21_000), ([1, 0, 3, 1], 21_000)])
def test_resharding(spark, shares, near):
    """Where a shard is given up, even its longest document has to move, and a cut may miss by half of it."""
    draw = random.Random(1)
    texts = [None, "", "é" * 50] + ["".join(draw.choices("ab ", k=draw.randrange(900))) for _ in range(1500)]
    texts += ["one text that a third of all rows hold"] * 700 + ["x" * 40_000]
    rows = [(k if k % 9 else None, t, "s", k, "y") for k, t in enumerate(texts)] + [(1, "", "s", 1, "y")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    old = deal_out(docs, new_folder(spark, "shards"), 4)
    assert old.select("shard", "block").distinct().count() == 4 * 8  # several files to a shard, most of them never rewritten
    moved_folder = new_folder(spark, "moved")
    found = reshard(old, moved_folder, shares).cache()
    if len(shares) == 6:
        assert spark.read.parquet(moved_folder).count() < 0.6 * len(rows)
    assert found.select("document.*").exceptAll(docs).isEmpty() and found.count() == len(rows)

    shards = defaultdict(list)
    for r in found.collect():
        assert r.size == len((r.document.text or "").encode()) + 1
        shards[r.shard].append((r.slot, r.size))
    total = sum(s for v in shards.values() for _, s in v)
    for k, share in enumerate(shares):
        assert sorted(slot for slot, _ in shards[k]) == list(range(len(shards[k])))
        assert abs(sum(s for _, s in shards[k]) - total * share / sum(shares)) < near

    before = old.groupBy("shard").agg(F.sum("size").alias("n")).collect()
    held = {r["shard"]: r["n"] for r in before}
    least = sum(max(0, n - total * (shares[k] if k < len(shares) else 0) / sum(shares)) for k, n in held.items())
    origin = old.select(F.col("shard").alias("was"), F.col("document.pos").alias("key"), "document.doc_id")
    moved = (found.select("shard", "size", F.col("document.pos").alias("key")).join(origin.dropDuplicates(["key"]), "key")
             .where("was <> shard").agg(F.sum("size")).first()[0] or 0)
    assert abs(moved - least) < near


def test_empty_corpus(spark):
    old = deal_out(spark.createDataFrame([], SCHEMA), new_folder(spark, "shards"), 4)
    assert reshard(old, new_folder(spark, "moved"), [1, 1]).count() == 0
