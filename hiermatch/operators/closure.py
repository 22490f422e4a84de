"""Graph work over parent-child hierarchies: depths, leaves, reachability, cycles.

Hierarchies are edge lists (member -> parent) grouped by side and dimension. Every algorithm
here is a loop of equi-joins whose number of rounds grows with the depth of the hierarchy (or
its logarithm), never with its size, and every loop is cycle-safe. Each round's state is cut
from its lineage with a reliable checkpoint so long loops keep short plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.session import RoundState, cut_lineage

def first_parents(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per member: the parent_name of its first row by (file_name, row_ord) whose parent is not null."""
    group = list(group)
    return (rows.where(F.col("parent_name").isNotNull())
            .groupBy(*group, "member_name")
            .agg(F.min_by("parent_name", F.struct("file_name", "row_ord")).alias("first_parent")))


def _depth_state(firsts: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, m, dist, done) of every member in ``firsts`` (group, member_name, first_parent).

    ``dist`` is the depth where ``done``; members on or under a cycle of two or more members are never done. Computed by
    pointer jumping: each round every unresolved member replaces its pointer by its pointer's pointer, so a chain of
    length d resolves in about log2(d) rounds. A round that resolves nobody means the rest sit on cycles.
    """
    group = list(group)
    top = F.col("first_parent").isNull() | (F.col("first_parent") == F.col("member_name"))
    state = cut_lineage(firsts.select(*group, F.col("member_name").alias("m"), F.when(~top, F.col("first_parent")).alias("ptr"),
                                      F.when(top, F.lit(0)).otherwise(F.lit(1)).alias("dist"), top.alias("done")))
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        other = state.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("m").alias("_m"),
                             F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        open_rows = state.where(~F.col("done"))
        cond = [F.col(g) == F.col(f"_{g}") for g in group] + [F.col("ptr") == F.col("_m")]
        stepped = open_rows.join(other, on=cond, how="left").select(
            *group, "m",
            F.when(F.col("_m").isNull() | F.col("_done"), F.lit(None).cast("string")).otherwise(F.col("_ptr")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("_dist"), F.lit(0))).alias("dist"),
            (F.col("_m").isNull() | F.coalesce(F.col("_done"), F.lit(False))).alias("done"))
        state = cut_lineage(state.where(F.col("done")).unionByName(stepped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state


def member_depths(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """depth(m) for every member m whose chain of first parents ends.

    depth(x) = 0 when x has no first parent or is its own first parent; otherwise
    depth(first parent) + 1, where a parent that is no member has depth 0. Members on or under a
    cycle of two or more members get no row.
    """
    group = list(group)
    members = rows.select(*group, "member_name").distinct()
    state = _depth_state(members.join(first_parents(rows, group), on=group + ["member_name"], how="left"), group)
    return state.where(F.col("done")).select(*group, F.col("m").alias("member_name"), F.col("dist").alias("depth"))


def derive_levels(rows: DataFrame, group: Sequence[str] = ("side", "dimension"), whole: DataFrame | None = None) -> DataFrame:
    """Add ``derived_level`` to canonical rows (member_name, parent_name, file_name, row_ord).

    0 when the row's parent is null or the member itself; else depth(parent) + 1 (a parent that is
    no member has depth 0); 0 when the parent's chain of first parents runs into a cycle.
    ``whole`` holds all rows of the hierarchies when ``rows`` are only some of them.

    Only members with children are followed up their chains: no other depth is asked for, and leaves are most of a hierarchy.
    """
    group = list(group)
    whole = rows if whole is None else whole
    parents = child_counts(whole, group).select(*group, "member_name")
    inner = whole.select(*group, "member_name", "parent_name", "file_name", "row_ord").join(parents, group + ["member_name"], "left_semi")
    given = F.when(F.col("parent_name").isNotNull(), F.struct("file_name", "row_ord"))
    state = _depth_state(inner.groupBy(*group, "member_name").agg(F.min_by("parent_name", given).alias("first_parent")), group)
    d = state.select(*[F.col(g).alias(f"_d{g}") for g in group], F.col("m").alias("_dm"), F.col("dist").alias("_dist"),
                     F.col("done").alias("_done"))
    joined = rows.join(d, on=[F.col(g) == F.col(f"_d{g}") for g in group] + [F.col("parent_name") == F.col("_dm")], how="left")
    level = (F.when(F.col("parent_name").isNull() | (F.col("parent_name") == F.col("member_name")), F.lit(0))
             .when(F.col("_dm").isNull(), F.lit(1))
             .when(F.col("_done"), F.col("_dist") + 1)
             .otherwise(F.lit(0)))
    return joined.select(*rows.columns, level.cast("int").alias("derived_level"))


def child_counts(rows: DataFrame, group: Sequence[str] = ("side", "dimension")) -> DataFrame:
    """Per (group, parent_name): number of rows naming it as parent, repeats counted."""
    group = list(group)
    return (rows.where(F.col("parent_name").isNotNull())
            .groupBy(*group, F.col("parent_name").alias("member_name"))
            .agg(F.count(F.lit(1)).alias("child_count")))


def derive_leaf_flags(rows: DataFrame, group: Sequence[str] = ("side", "dimension"), whole: DataFrame | None = None) -> DataFrame:
    """Add ``derived_leaf`` (member is nobody's parent) and ``child_count`` to each row.

    ``whole`` holds all rows of the hierarchies when ``rows`` are only some of them.
    """
    group = list(group)
    counts = child_counts(rows if whole is None else whole, group).select(*[F.col(g).alias(f"_c{g}") for g in group],
                                              F.col("member_name").alias("_cm"), "child_count")
    joined = rows.join(counts, on=[F.col(g) == F.col(f"_c{g}") for g in group] + [F.col("member_name") == F.col("_cm")],
                       how="left")
    return joined.select(*rows.columns, F.col("child_count").isNull().alias("derived_leaf"),
                         F.coalesce(F.col("child_count"), F.lit(0)).cast("long").alias("child_count"))


def edges_of(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Distinct (group, parent, child) edges of rows with a parent."""
    group = list(group)
    return (rows.where(F.col("parent_name").isNotNull())
            .select(*group, F.col("parent_name").alias("parent"), F.col("member_name").alias("child"))
            .distinct())


def reach(start: DataFrame, edges: DataFrame, group: Sequence[str], direction: str) -> DataFrame:
    """Reachability with shortest distances, in about log2 of the longest distance rounds.

    ``start`` holds (group, origin, node, depth). After k rounds all pairs up to 2^k - 1 edges away
    are known (``direction`` 'down' = parent to child, 'up' = child to parent); the next round
    extends each by a jump of exactly 2^k edges, and joins the jumps with themselves. A round that
    finds no new pair ends the loop, on cycles too.
    """
    group = list(group)
    src, dst = ("parent", "child") if direction == "down" else ("child", "parent")
    keys = group + ["origin", "node"]

    def shortest(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.groupBy(*keys).agg(F.min("depth").alias("depth")))

    found = shortest(start.select(*keys, F.col("depth").cast("int").alias("depth")))
    jumps = cut_lineage(edges.select(*group, F.col(src).alias("node"), F.col(dst).alias("to")).distinct())
    size, length = found.count(), 1
    while True:
        further = found.join(jumps, on=group + ["node"]).select(
            *group, "origin", F.col("to").alias("node"), (F.col("depth") + length).alias("depth"))
        found = shortest(found.unionByName(further))
        grown = found.count()
        if grown == size:
            return found
        following = jumps.select(*group, F.col("node").alias("to"), F.col("to").alias("end"))
        jumps = cut_lineage(jumps.join(following, on=group + ["to"])
                            .select(*group, "node", F.col("end").alias("to")).distinct())
        size, length = grown, length * 2


def leaf_descendants(rows: DataFrame, group: Sequence[str] = ("side", "dimension")) -> DataFrame:
    """Every member (member or parent name) with each leaf below it, or itself when it has no children.

    Walks upward from the leaves, so the loop only ever carries (leaf, ancestor) pairs that are
    part of the answer.
    """
    group = list(group)
    edges = edges_of(rows, group)
    nodes = (rows.select(*group, F.col("member_name").alias("node"))
             .unionByName(rows.where(F.col("parent_name").isNotNull()).select(*group, F.col("parent_name").alias("node")))
             .distinct())
    parents = edges.select(*group, F.col("parent").alias("node")).distinct()
    leaves = nodes.join(parents, on=group + ["node"], how="left_anti")
    start = leaves.select(*group, F.col("node").alias("origin"), "node", F.lit(0).alias("depth"))
    found = reach(start, edges, group, "up")
    return found.select(*group, F.col("node").alias("ancestor"), F.col("origin").alias("leaf"),
                        F.col("depth").alias("depth_min"))


def cycle_members(rows: DataFrame, group: Sequence[str] = ("side", "dimension")) -> DataFrame:
    """Members on a directed member -> parent cycle, with the size of their smallest cycle.

    Members that cannot be on a cycle are first peeled off (a node with no outgoing or no incoming
    edge is on no cycle; repeat until stable), then a breadth-first walk from each remaining
    node finds its shortest way back to itself.
    """
    group = list(group)
    edges = edges_of(rows, group).select(*group, F.col("child").alias("src"), F.col("parent").alias("dst"))
    rs = RoundState()
    core = rs.keep(edges)
    size = core.count()
    while True:
        has_out = core.select(*group, F.col("src").alias("n")).distinct()
        has_in = core.select(*group, F.col("dst").alias("n")).distinct()
        keep = has_out.join(has_in, on=group + ["n"], how="inner")
        pruned = (core.join(keep.withColumnRenamed("n", "src"), on=group + ["src"], how="left_semi")
                  .join(keep.withColumnRenamed("n", "dst"), on=group + ["dst"], how="left_semi"))
        pruned = rs.keep(pruned)
        new_size = pruned.count()
        core = pruned
        rs.release()
        if new_size == size:
            break
        size = new_size
    core_edges = core.select(*group, F.col("dst").alias("parent"), F.col("src").alias("child"))
    start = core.select(*group, F.col("src").alias("origin"), F.col("src").alias("node"), F.lit(0).alias("depth")).distinct()
    # walk up one edge first so a node's return to itself is a new pair
    first = (start.join(core_edges.select(*[F.col(g).alias(f"_e{g}") for g in group],
                                          F.col("child").alias("_c"), F.col("parent").alias("_p")),
                        on=[F.col(g) == F.col(f"_e{g}") for g in group] + [F.col("node") == F.col("_c")])
             .select(*group, "origin", F.col("_p").alias("node"), F.lit(1).alias("depth")).distinct())
    found = reach(first, core_edges, group, "up")
    return (found.where(F.col("origin") == F.col("node"))
            .select(*group, F.col("origin").alias("member_name"), F.col("depth").cast("int").alias("cycle_size")))


def _canonical_sql(body: str) -> str:
    from hiermatch.operators.canonical_sql import CANONICAL_HIERARCHY_CTES
    return "WITH " + CANONICAL_HIERARCHY_CTES + ", " + body


# Reference SQL (DuckDB): leaf closure and cycles by path-guarded recursive walks.
LEAF_DESCENDANTS_SQL = _canonical_sql("""
e AS (SELECT DISTINCT side, dimension, parent_name AS parent, member_name AS child FROM canonical
      WHERE parent_name IS NOT NULL),
n AS (SELECT DISTINCT side, dimension, member_name AS node FROM canonical
      UNION SELECT DISTINCT side, dimension, parent_name FROM canonical WHERE parent_name IS NOT NULL),
walk AS (
  WITH RECURSIVE w(side, dimension, ancestor, node, depth, path) AS (
    SELECT side, dimension, node, node, 0, [node] FROM n
    UNION ALL
    SELECT w.side, w.dimension, w.ancestor, e.child, w.depth + 1, list_append(w.path, e.child)
    FROM w JOIN e ON e.side = w.side AND e.dimension = w.dimension AND e.parent = w.node
    WHERE NOT list_contains(w.path, e.child))
  SELECT * FROM w)
SELECT side, dimension, ancestor, node AS leaf, CAST(min(depth) AS INTEGER) AS depth_min
FROM walk
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.side = walk.side AND e.dimension = walk.dimension AND e.parent = walk.node)
GROUP BY side, dimension, ancestor, node""")

HIERARCHY_CYCLES_SQL = _canonical_sql("""
e AS (SELECT DISTINCT side, dimension, member_name AS src, parent_name AS dst FROM canonical
      WHERE parent_name IS NOT NULL),
walk AS (
  WITH RECURSIVE w(side, dimension, start, node, steps, path) AS (
    SELECT side, dimension, src, dst, 1, [src, dst] FROM e
    UNION ALL
    SELECT w.side, w.dimension, w.start, e.dst, w.steps + 1, list_append(w.path, e.dst)
    FROM w JOIN e ON e.side = w.side AND e.dimension = w.dimension AND e.src = w.node
    WHERE w.node <> w.start AND (e.dst = w.start OR NOT list_contains(w.path, e.dst)))
  SELECT * FROM w)
SELECT side, dimension, start AS member_name, CAST(min(steps) AS INTEGER) AS cycle_size
FROM walk WHERE node = start GROUP BY side, dimension, start""")
