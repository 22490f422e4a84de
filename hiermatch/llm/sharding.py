"""Shards of a corpus, and new sizes for them at the price of the fewest bytes moved.

Documents are dealt out by hash to shards, and within a shard to blocks: files that one task writes. To give the
shards new capacities, a minimum-cost flow over the old and new shards says how many bytes go from where to where.
Staying is free, so every shard keeps what its new capacity holds and gives away the end of its line of documents.
Only blocks that lose documents are written again; all others stay the files they are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored

ROWS_PER_BLOCK = 1 << 16
MOST_BLOCKS = 1 << 17  # bounds the tables of blocks that are broadcast
LONG_SHARE = 32


def deal_out(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` to ``shards`` shards below ``folder``, each row whole in the column ``document``; return the files' rows.

    ``size`` is the text's length in UTF-8 bytes plus one (null texts count as empty), ``pos`` the row's place in
    its block. The hash covers id and text, so an id given to many rows doesn't fill one shard.
    """
    blocks = min(max(8, math.ceil(docs.count() / ROWS_PER_BLOCK / shards)), max(1, MOST_BLOCKS // shards))
    mixed = F.xxhash64(F.col(f"document.{id_col}"), F.col(f"document.{text_col}"))
    order = Window.partitionBy("shard", "block").orderBy("mixed")
    dealt = docs.select(F.struct("*").alias("document")).withColumn("mixed", mixed).withColumns({
        "shard": F.pmod("mixed", F.lit(shards)).cast("int"),
        "block": F.pmod(F.shiftright("mixed", 32), F.lit(blocks)).cast("int"),
        "size": F.coalesce(F.octet_length(f"document.{text_col}"), F.lit(0)).cast("bigint") + 1})
    dealt = dealt.withColumn("pos", F.row_number().over(order) - 1).drop("mixed")
    dealt.write.partitionBy("shard", "block").parquet(folder)
    return docs.sparkSession.read.schema(dealt.schema).parquet(folder)


def cheapest_moves(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one: the minimum-cost flow where only moving costs.

    Each round sends as much as fits along the cheapest way from bytes that are left to room that is left; a way
    may take back part of an earlier decision. The graph has one edge for each pair of shards.
    """
    left, room, sent = dict(sizes), dict(capacities), Counter()
    while any(left.values()):
        price = {("old", i): 0 for i, n in left.items() if n}
        came_from: dict[tuple, tuple] = {}
        shorter = True
        while shorter:
            shorter = False
            for i in sizes:
                for j in capacities:
                    cost, old, new = int(i != j), ("old", i), ("new", j)
                    for start, end, step in ((old, new, cost), (new, old, -cost)):
                        usable = start in price and (start == old or sent[i, j])
                        if usable and price[start] + step < price.get(end, math.inf):
                            price[end], came_from[end], shorter = price[start] + step, start, True
        end = min((("new", j) for j, n in room.items() if n), key=price.__getitem__)
        way = [end]
        while way[-1] in came_from:
            way.append(came_from[way[-1]])
        steps = list(zip(way[1:], way))
        amount = min([left[way[-1][1]], room[end[1]], *(sent[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            sent[(a[1], b[1]) if a[0] == "old" else (b[1], a[1])] += amount if a[0] == "old" else -amount
        left[way[-1][1]] -= amount
        room[end[1]] -= amount
    return {pair: n for pair, n in sent.items() if n}


def _capacities(total: int, shares: Sequence[int]) -> dict[int, int]:
    ends = [total * sum(shares[:k]) // sum(shares) for k in range(len(shares) + 1)]
    return {k: b - a for k, (a, b) in enumerate(zip(ends, ends[1:]))}


def reshard(files: DataFrame, new_folder: str, shares: Sequence[int]) -> DataFrame:
    """Give the shards in ``files`` new sizes in proportion to ``shares``: ``shard, slot, size, document``.

    ``slot`` numbers the documents of a shard from 0 without gaps. Sizes differ from the shares by no more than
    the documents at the cuts; documents longer than 1/32 of a shard stand first in their shard's line, so they
    are cut off last. ``files`` are the rows of a folder that ``deal_out`` wrote. Rewritten blocks go to
    ``new_folder``; the old files stay as they are. An empty corpus gives no rows.
    """
    spark = files.sparkSession
    held = {r.shard: r.bytes for r in files.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    capacities = _capacities(sum(held.values()), shares)
    cuts, at = [], Counter()
    for (old, new), size in sorted(cheapest_moves(held, capacities).items(), key=lambda m: (m[0][0], m[0][0] != m[0][1], m[0][1])):
        cuts.append((old, new, at[old], at[old] + size))
        at[old] += size
    cuts = spark.createDataFrame(cuts, "shard int, goes_to int, cut_from bigint, cut_to bigint")
    long = (F.col("size") > max(capacities.values()) // LONG_SHARE).alias("long")

    lines = files.select("shard", "block", long, "size").groupBy("shard", "long", "block").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("shard").orderBy(F.desc("long"), "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(lines.select("shard", "long", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start")))

    def placed(rows: DataFrame) -> DataFrame:
        """``goes_to`` and ``place`` (among the documents of the block that go there too) for every row."""
        within = Window.partitionBy("shard", "block", "long").orderBy("pos")
        middle = F.col("start") + F.col("end") - F.col("size") / 2
        return (rows.repartition("shard", "block").withColumn("long", long).withColumn("end", F.sum("size").over(within))
                .join(F.broadcast(starts), ["shard", "long", "block"]).withColumn("middle", middle)
                .join(F.broadcast(cuts), "shard").where("middle >= cut_from and middle < cut_to")
                .withColumn("place", F.row_number().over(Window.partitionBy("shard", "block", "goes_to").orderBy("pos")) - 1)
                .select("goes_to", "place", *rows.columns))

    pieces = placed(files.select("shard", "block", "pos", "size")).groupBy("shard", "block", "goes_to").count()
    line = Window.partitionBy("goes_to").orderBy(F.col("shard") != F.col("goes_to"), "shard", "block")
    moves = F.max(F.col("shard") != F.col("goes_to")).over(Window.partitionBy("shard", "block"))
    pieces = stored(pieces.select("shard", "block", "goes_to", (F.sum("count").over(line) - F.col("count")).alias("first_slot"),
                                  moves.alias("rewritten")))
    rewritten = pieces.where("rewritten")
    touched = files.join(F.broadcast(rewritten.select("shard", "block").distinct()), ["shard", "block"])
    moved = placed(touched).join(F.broadcast(rewritten), ["shard", "block", "goes_to"]).select(
        F.col("goes_to").alias("shard"), (F.col("first_slot") + F.col("place")).alias("slot"), "size", "document")
    moved.write.partitionBy("shard").parquet(new_folder)

    stay = files.join(F.broadcast(pieces.where("not rewritten")), ["shard", "block"]).select(
        "shard", (F.col("first_slot") + F.col("pos")).alias("slot"), "size", "document")
    return stay.unionByName(spark.read.schema(moved.schema).parquet(new_folder))
