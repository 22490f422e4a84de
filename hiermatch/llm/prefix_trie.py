"""The prefix tree of a set of conversations: which beginnings they share, and what sharing them saves.

Totals over subtrees come from an Euler tour. Every node has an arc that enters it and one that leaves it, and each
arc knows the next. Ranking that list gives every arc its place in the tour; a subtree is then the stretch between
its node's two arcs, and its totals are differences of running totals, however deep or wide the tree is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.running import PART, numbered, running_totals
from hiermatch.llm.tables import stored

ARCS_PER_TASK = 1 << 14


def _stretches(links: pa.Table) -> pa.Table:
    """Follow the links that stay within this table: each arc's distance from the first arc of its stretch."""
    links = links.sort_by("arc")
    arc, following = links["arc"].to_numpy(), links["next"].to_numpy()
    place = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
    inside = arc[place] == following
    first = np.arange(len(arc))
    first[place[inside]] = np.flatnonzero(inside)
    distance = (first != np.arange(len(arc))).astype(np.int64)
    while (first != first[first]).any():
        distance, first = distance + distance[first], first[first]
    return pa.table({"arc": arc, "first": arc[first], "distance": distance, "next": pa.array(following, mask=inside)})


def list_positions(links: DataFrame, total: int) -> DataFrame:
    """``arc, at``: places from 0 in the list that ``links`` (arc, next; -1 after the last) make up.

    Arcs with near numbers are followed within one task first. The stretches that remain double the length of
    their links in every round, so the number of rounds is the logarithm of the number of stretches.
    """
    bucket = F.floor(F.col("arc") / ARCS_PER_TASK)
    schema = "arc bigint, first bigint, distance bigint, next bigint"
    arcs = stored(links.groupBy(bucket).applyInArrow(_stretches, schema))
    # to_end: arcs from the first one of a stretch to the arc before "next"
    jumps = stored(arcs.where("next is not null").select("first", "next", (F.col("distance") + 1).alias("to_end")))
    while not (unfinished := jumps.where("next >= 0")).isEmpty():
        ahead = jumps.select(F.col("first").alias("next"), F.col("next").alias("then"), F.col("to_end").alias("further"))
        jumps = stored(unfinished.join(ahead, "next").select(
            "first", F.col("then").alias("next"), (F.col("to_end") + F.col("further")).alias("to_end"))
            .unionByName(jumps.where("next < 0")))
    return arcs.join(jumps.select("first", "to_end"), "first").select("arc", (total - F.col("to_end") + F.col("distance")).alias("at"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, depth``: every turn with its position from 1; null roles and texts are empty."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *said)
    # the text breaks ties by a short beginning and a digest, as sort keys are sampled
    order = [F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.sha2("text", 256)]
    return numbered(rows, ["conv_id"], order, "depth")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations end where.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by number (null first), then role and text; a null
    role or text is empty. ``conversations`` may name more ids, of conversations without turns. Rows without an id are
    left out; repeated rows are repeated turns.

    A node stands for a distinct sequence of first turns and is named by ``depth`` (0: the root) and ``conv_id``, the
    smallest conversation that begins with it. Further columns: ``parent_conv_id``; ``n_convs``, the conversations that
    begin with it; ``n_children``; ``n_leaves`` below it, or itself; and ``saved``, the characters that need not be
    processed again when all conversations share the turns of this subtree. The second table has ``conv_id, depth`` of a
    node and ``member``, a conversation that ends there. Without conversations both are empty.
    """
    own = numbered_turns(turns).withColumn("chars", F.char_length("text"))
    # a beginning is known by two sums of hashes of its turns, each hashed with its depth
    mark = lambda k: F.xxhash64(F.lit(k), "depth", "role", "text").cast("decimal(38,0)").alias(f"own_{k}")
    own = own.select("conv_id", "depth", "chars", PART, mark(1), mark(2))
    own = stored(running_totals(own, ["conv_id"], ["depth"], {"key_1": F.col("own_1"), "key_2": F.col("own_2")}))

    ids = own.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))).distinct()
    ids = stored(ids)
    root, n_all = ids.agg(F.min("conv_id"), F.count("*")).first()
    key = ["depth", "key_1", "key_2"]
    nodes = own.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
                                  *[F.first(F.col(f"key_{k}") - F.col(f"own_{k}")).alias(f"above_{k}") for k in (1, 2)])
    top = ids.where(F.col("conv_id") == root).select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(n_all).alias("n_convs"))
    # numbers follow the smallest member, so the turns of one conversation, and of similar ones, lie close together
    nodes = numbered(nodes.unionByName(top, allowMissingColumns=True), [], ["conv_id", "depth"], "number")
    nodes = stored(nodes.withColumn("number", F.col("number") - 1).drop(PART))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("above_1"), F.col("key_2").alias("above_2"),
                           F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 1").join(parents, ["depth", "above_1", "above_2"]).select("number", "parent", "parent_conv_id")
    first_turns = nodes.where("depth = 1").select("number", F.lit(0).alias("parent"), F.lit(root).cast("bigint").alias("parent_conv_id"))
    edges = stored(numbered(below.unionByName(first_turns), [], ["parent", "number"]))
    sibling = edges.select((F.col("position") - 1).alias("position"), F.col("parent").alias("same"), F.col("number").alias("sibling"))
    edges = edges.join(sibling, "position", "left").select(
        "number", "parent", "parent_conv_id", F.when(F.col("same") == F.col("parent"), F.col("sibling")).alias("sibling"))
    children = edges.groupBy(F.col("parent").alias("number")).agg(F.min("number").alias("child"), F.count("*").alias("n_children"))
    nodes = stored(nodes.join(edges, "number", "left").join(children, "number", "left").select(
        "number", "conv_id", "depth", *key[1:], "parent", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "child", "sibling", F.coalesce((F.col("n_convs") - 1) * F.col("chars"), F.lit(0)).alias("own_saved")))

    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    links = nodes.select(F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next")))).alias("link"))
    places = list_positions(links.select("link.*"), 2 * nodes.count())
    weights = nodes.select(enter.alias("arc"), (F.col("n_children") == 0).cast("bigint").alias("leaf"), "own_saved")
    tour = numbered(places.join(weights, "arc", "left").na.fill(0, ["leaf", "own_saved"]), [], ["at"])
    tour = running_totals(tour, [], ["at"], {"leaves": F.col("leaf"), "saved": F.col("own_saved")})
    # from before the node is entered to when it is left
    stretch = lambda total, own: F.max(total) - F.min(F.col(total) - F.col(own))
    below = tour.groupBy(F.floor(F.col("arc") / 2).alias("number")).agg(
        stretch("leaves", "leaf").alias("n_leaves"), stretch("saved", "own_saved").alias("saved"))

    last = own.groupBy("conv_id").agg(F.max_by(F.struct(*key), "depth").alias("end"))
    members = last.select(F.col("conv_id").alias("member"), "end.*").join(nodes.select("conv_id", *key), key)
    silent = ids.join(last, "conv_id", "left_anti").select(F.lit(root).cast("bigint").alias("conv_id"), F.lit(0).alias("depth"), F.col("conv_id").alias("member"))
    return (nodes.join(below, "number").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"),
            members.select("conv_id", "depth", "member").unionByName(silent))
