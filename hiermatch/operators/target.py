"""What the target hierarchy should hold: the source carried through its mappings, the changes that repair the target,
and the part of the target that can be published.

Within a side and dimension, a member's first row by file and line stands for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.operators.canonical_sql import CANONICAL_HIERARCHY_CTES
from hiermatch.operators.checks import ROOT_MARKER, _as_root
from hiermatch.operators.closure import member_depths
from hiermatch.operators.normalize import NORMALIZE_MAPPING_SQL, active_mappings

PLACE = ("file_name", "row_ord")
FACTS = ("parent_name", "level", "leaf_flag")


def target_repairs(canonical: DataFrame) -> DataFrame:
    """``dimension, action, file_name, row_ord, member_name, parent_name, level, leaf_flag`` of every needed change.

    'add' names a source member that the target lacks, 'remove' a target row that is no source member's or not its
    member's first, 'update' a first row that differs from the source's. Once all changes are made, none are left.
    """
    first = lambda side: F.min_by(F.struct(*PLACE, *FACTS), F.when(F.col("side") == side, F.struct(*PLACE))).alias(side)
    members = canonical.groupBy("dimension", "member_name").agg(first("source"), first("target"))
    same = F.lit(True)
    for c in FACTS:
        s, t = F.col(f"source.{c}"), F.col(f"target.{c}")
        same = same & (_as_root("source.parent_name").eqNullSafe(_as_root("target.parent_name")) if c == "parent_name" else s.eqNullSafe(t))
    action = F.when(F.col("target").isNull(), F.lit("add")).when(~same, F.lit("update"))
    changed = members.where(F.col("source").isNotNull()).withColumn("action", action).where("action is not null").select(
        "dimension", "action", *[F.col(f"target.{c}").alias(c) for c in PLACE], "member_name", *[F.col(f"source.{c}").alias(c) for c in FACTS])
    kept = members.where("source is not null and target is not null").select("dimension", "member_name", *[F.col(f"target.{c}").alias(c) for c in PLACE])
    surplus = canonical.where(F.col("side") == "target").join(kept, ["dimension", "member_name", *PLACE], "left_anti").select(
        "dimension", F.lit("remove").alias("action"), *PLACE, "member_name", *[F.lit(None).cast(dict(canonical.dtypes)[c]).alias(c) for c in FACTS])
    return changed.unionByName(surplus)


def translated_hierarchy(canonical: DataFrame, mapping: DataFrame) -> DataFrame:
    """The source's member-parent pairs under their mapped names: renamed, merged and split as the active mappings say.

    A member without an active mapping keeps its name; one with several new names stands under each. ``source_members``
    counts the source members behind a pair.
    """
    names = (active_mappings(mapping).where("dimension is not null and target_member_name <> ''")
             .select("dimension", F.col("source_member_name").alias("old"), F.col("target_member_name").alias("new")).distinct())
    pairs = canonical.where(F.col("side") == "source").select("dimension", F.col("member_name").alias("source_member"), "parent_name").distinct()

    def renamed(rows: DataFrame, column: str, to: str) -> DataFrame:
        return rows.join(names.withColumnRenamed("old", column), ["dimension", column], "left").withColumn(
            to, F.coalesce("new", column)).drop("new")

    both = renamed(renamed(pairs, "source_member", "member_name"), "parent_name", "new_parent")
    out = both.groupBy("dimension", "member_name", F.col("new_parent").alias("parent_name")).agg(
        F.count_distinct("source_member").alias("source_members"))
    parents = out.where("parent_name is not null").select("dimension", F.col("parent_name").alias("member_name"), F.lit(False).alias("leaf")).distinct()
    return out.join(parents, ["dimension", "member_name"], "left").select(
        "dimension", "member_name", "parent_name", F.coalesce("leaf", F.lit(True)).alias("leaf_flag"), "source_members")


def curated_target(canonical: DataFrame) -> DataFrame:
    """Every target row with its ``status``: 'published', 'repeated' (a later row of its member) or 'detached'.

    A member is published when its parents lead to a root; it is detached when they lead to a name that is no member, or
    round in a loop. Levels and leaf flags of published rows are worked out anew, those of others are null.
    """
    rows = canonical.where(F.col("side") == "target").select("dimension", *PLACE, "member_name", "parent_name")
    place = F.struct(*PLACE)
    firsts = rows.groupBy("dimension", "member_name").agg(F.min_by("parent_name", place).alias("parent_name"), F.min(place).alias("place"))
    root = F.col("parent_name").isNull() | (F.col("parent_name") == ROOT_MARKER) | (F.col("parent_name") == F.col("member_name"))
    tree = firsts.select("dimension", "place.*", "member_name", F.when(~root, F.col("parent_name")).alias("parent_name"))
    # a parent that is no member gets a loop of its own, so that nothing below it reaches a root
    lost = tree.where("parent_name is not null").select("dimension", F.col("parent_name").alias("member_name")).distinct().join(
        tree, ["dimension", "member_name"], "left_anti")
    twin = F.concat("member_name", F.lit("\0"))
    loops = lost.select("dimension", F.explode(F.array(
        F.struct(F.col("member_name"), twin.alias("parent_name")), F.struct(twin.alias("member_name"), F.col("member_name").alias("parent_name")))).alias("x"))
    depths = member_depths(tree.unionByName(loops.select("dimension", "x.*"), allowMissingColumns=True), ["dimension"])
    published = tree.join(depths, ["dimension", "member_name"])
    parents = published.select("dimension", F.col("parent_name").alias("member_name"), F.lit(False).alias("leaf")).distinct()
    published = published.join(parents, ["dimension", "member_name"], "left").select(
        "dimension", *PLACE, F.col("parent_name").alias("root_or_parent"), F.col("depth").cast("int").alias("level"),
        F.coalesce("leaf", F.lit(True)).alias("leaf_flag"))
    first_places = firsts.select("dimension", "place.*", F.lit(True).alias("is_first"))
    found = F.col("level").isNotNull()
    status = F.when(found, F.lit("published")).when(F.col("is_first"), F.lit("detached")).otherwise(F.lit("repeated"))
    return rows.join(first_places, ["dimension", *PLACE], "left").join(published, ["dimension", *PLACE], "left").select(
        "dimension", *PLACE, "member_name", F.when(found, F.col("root_or_parent")).otherwise(F.col("parent_name")).alias("parent_name"),
        status.alias("status"), "level", "leaf_flag")


_FIRSTS = """
firsts AS (SELECT * FROM canonical QUALIFY row_number() OVER (PARTITION BY side, dimension, member_name ORDER BY file_name, row_ord) = 1),
s AS (SELECT * FROM firsts WHERE side = 'source'), t AS (SELECT * FROM firsts WHERE side = 'target')"""

# Reference SQL (DuckDB).
TARGET_REPAIRS_SQL = "WITH " + CANONICAL_HIERARCHY_CTES + "," + _FIRSTS + """
SELECT s.dimension, CASE WHEN t.member_name IS NULL THEN 'add' ELSE 'update' END AS action, t.file_name, t.row_ord,
       s.member_name, s.parent_name, s.level, s.leaf_flag
FROM s LEFT JOIN t ON t.dimension = s.dimension AND t.member_name = s.member_name
WHERE t.member_name IS NULL OR nullif(s.parent_name, '__ROOT__') IS DISTINCT FROM nullif(t.parent_name, '__ROOT__')
   OR s.level IS DISTINCT FROM t.level OR s.leaf_flag IS DISTINCT FROM t.leaf_flag
UNION ALL
SELECT c.dimension, 'remove', c.file_name, c.row_ord, c.member_name, NULL, NULL, NULL FROM canonical c
WHERE c.side = 'target' AND (
  NOT EXISTS (SELECT 1 FROM s WHERE s.dimension = c.dimension AND s.member_name = c.member_name)
  OR EXISTS (SELECT 1 FROM t WHERE t.dimension = c.dimension AND t.member_name = c.member_name
             AND (t.file_name, t.row_ord) <> (c.file_name, c.row_ord)))"""

TRANSLATED_HIERARCHY_SQL = "WITH " + CANONICAL_HIERARCHY_CTES + f""",
names AS (SELECT DISTINCT dimension, source_member_name AS old, target_member_name AS new FROM ({NORMALIZE_MAPPING_SQL})
          WHERE lower(mapping_status) = 'active' AND target_member_name <> ''),
pairs AS (
  SELECT c.dimension, coalesce(m.new, c.member_name) AS member_name, coalesce(p.new, c.parent_name) AS parent_name,
         count(DISTINCT c.member_name) AS source_members
  FROM canonical c LEFT JOIN names m ON m.dimension = c.dimension AND m.old = c.member_name
  LEFT JOIN names p ON p.dimension = c.dimension AND p.old = c.parent_name
  WHERE c.side = 'source' GROUP BY ALL)
SELECT dimension, member_name, parent_name,
       NOT EXISTS (SELECT 1 FROM pairs q WHERE q.dimension = pairs.dimension AND q.parent_name = pairs.member_name) AS leaf_flag,
       source_members
FROM pairs"""

CURATED_TARGET_SQL = "WITH RECURSIVE " + CANONICAL_HIERARCHY_CTES + "," + _FIRSTS + """,
tree AS (SELECT dimension, file_name, row_ord, member_name,
                CASE WHEN parent_name <> '__ROOT__' AND parent_name <> member_name THEN parent_name END AS parent_name FROM t),
down AS (
  SELECT *, 0 AS depth FROM tree WHERE parent_name IS NULL
  UNION ALL
  SELECT c.*, d.depth + 1 FROM tree c JOIN down d ON d.dimension = c.dimension AND d.member_name = c.parent_name)
SELECT c.dimension, c.file_name, c.row_ord, c.member_name,
       CASE WHEN d.member_name IS NULL THEN c.parent_name ELSE d.parent_name END AS parent_name,
       CASE WHEN d.member_name IS NOT NULL THEN 'published' WHEN t.member_name IS NOT NULL THEN 'detached' ELSE 'repeated' END AS status,
       d.depth AS level, CASE WHEN d.member_name IS NOT NULL THEN
         NOT EXISTS (SELECT 1 FROM down x WHERE x.dimension = c.dimension AND x.parent_name = c.member_name) END AS leaf_flag
FROM canonical c LEFT JOIN down d ON (d.dimension, d.file_name, d.row_ord) = (c.dimension, c.file_name, c.row_ord)
LEFT JOIN t ON (t.dimension, t.file_name, t.row_ord) = (c.dimension, c.file_name, c.row_ord)
WHERE c.side = 'target'"""
