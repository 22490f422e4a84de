"""The hierarchy checks, each a DataFrame plan over canonical rows of both sides.

Input everywhere is the output of ``normalize_hierarchy`` (both sides, all dimensions), so one
plan serves every dimension: ``dimension`` is a join / grouping key, never a Python loop.

Join shapes: anti joins for membership (missing members, parent existence, mapping coverage),
one keep-first aggregate per side plus one inner join shared by the parent / leaf / level checks,
one grouped aggregate for duplicates and for the exact row comparison (instead of two EXCEPTs),
and a breadth-first walk for roll-up leaf sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.operators.closure import reach
from hiermatch.operators.normalize import active_mappings

# Issue texts of the failure rows, one per check type.
ISSUES = {
    "missing_members_in_target": "Source member missing from target hierarchy",
    "parent_existence": "Target parent does not exist",
    "parent_mismatch": "Source parent differs from target parent",
    "duplicate_members": "Duplicate member found in target hierarchy",
    "leaf_flag_consistency": "Leaf flag differs between source and target",
    "level_consistency": "Hierarchy level differs between source and target",
    "mapping_completeness": "Source member has no active mapping record",
    "rollup_preservation": "Leaf descendants under the total changed after migration",
}

# A parent literally named like this means "root" when parents are compared across sides.
ROOT_MARKER = "__ROOT__"
# Account members whose name starts with this prefix are the totals whose leaf sets must survive.
TOTAL_PREFIX = "Total_"


def _side(canonical: DataFrame, side: str) -> DataFrame:
    return canonical.where(F.col("side") == F.lit(side))


def target_members(canonical: DataFrame) -> DataFrame:
    return _side(canonical, "target").select("dimension", "member_name").distinct()


def missing_members(canonical: DataFrame) -> DataFrame:
    """Source rows whose member is no target member of the same dimension."""
    src = _side(canonical, "source")
    return (src.join(target_members(canonical), on=["dimension", "member_name"], how="left_anti")
            .select("dimension", "file_name", "row_ord", "member_name",
                    F.lit(ISSUES["missing_members_in_target"]).alias("issue")))


def parent_existence(canonical: DataFrame) -> DataFrame:
    """Target rows whose non-null parent is no target member of the same dimension."""
    tgt = _side(canonical, "target")
    members = target_members(canonical).withColumnRenamed("member_name", "parent_name")
    return (tgt.where(F.col("parent_name").isNotNull())
            .join(members, on=["dimension", "parent_name"], how="left_anti")
            .select("dimension", "file_name", "row_ord", "member_name", "parent_name",
                    F.lit(ISSUES["parent_existence"]).alias("issue")))


def first_rows(canonical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each member's first row per side and dimension, by (file_name, row_ord)."""
    return (canonical.groupBy("side", *by, "dimension", "member_name")
            .agg(F.min_by(F.struct("parent_name", "level", "leaf_flag"), F.struct("file_name", "row_ord")).alias("f"))
            .select("side", *by, "dimension", "member_name", "f.parent_name", "f.level", "f.leaf_flag"))


def member_pairs(canonical: DataFrame) -> DataFrame:
    """Members kept on both sides with their first-row parent, level and leaf flag per side.

    One aggregate per (dimension, member): ``min_by`` ignores rows whose ordering key is null, so
    a side-conditional ordering key picks each side's first row in the same pass. Built once and
    shared by the parent, leaf flag and level checks.
    """
    order = F.struct("file_name", "row_ord")
    value = F.struct("parent_name", "level", "leaf_flag")

    def first_of(side: str):
        return F.min_by(value, F.when(F.col("side") == side, order))

    firsts = (canonical.groupBy("dimension", "member_name")
              .agg(first_of("source").alias("s"), first_of("target").alias("t"),
                   F.max(F.col("side") == "source").alias("in_source"),
                   F.max(F.col("side") == "target").alias("in_target")))
    return firsts.where(F.col("in_source") & F.col("in_target")).select(
        "dimension", "member_name", F.col("s.parent_name").alias("source_parent"),
        F.col("s.level").alias("source_level"), F.col("s.leaf_flag").alias("source_leaf"),
        F.col("t.parent_name").alias("target_parent"), F.col("t.level").alias("target_level"),
        F.col("t.leaf_flag").alias("target_leaf"))


def _as_root(c: str):
    return F.when(F.col(c) == F.lit(ROOT_MARKER), F.lit(None).cast("string")).otherwise(F.col(c))


def parent_mismatch(canonical: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    pairs = member_pairs(canonical) if pairs is None else pairs
    return (pairs.where(~_as_root("source_parent").eqNullSafe(_as_root("target_parent")))
            .select("dimension", "member_name", "source_parent", "target_parent",
                    F.lit(ISSUES["parent_mismatch"]).alias("issue")))


def leaf_flag_mismatch(canonical: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    pairs = member_pairs(canonical) if pairs is None else pairs
    return (pairs.where(~F.col("source_leaf").eqNullSafe(F.col("target_leaf")))
            .select("dimension", "member_name", "source_leaf", "target_leaf",
                    F.lit(ISSUES["leaf_flag_consistency"]).alias("issue")))


def level_mismatch(canonical: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    pairs = member_pairs(canonical) if pairs is None else pairs
    return (pairs.where(~F.col("source_level").eqNullSafe(F.col("target_level")))
            .select("dimension", "member_name", "source_level", "target_level",
                    F.lit(ISSUES["level_consistency"]).alias("issue")))


def target_groups(canonical: DataFrame) -> DataFrame:
    """Target rows counted per (dimension, member, parent, level); null parent is a group value."""
    return (_side(canonical, "target").groupBy("dimension", "member_name", "parent_name", "level")
            .agg(F.count(F.lit(1)).alias("duplicate_count")))


def duplicate_members(canonical: DataFrame) -> DataFrame:
    return (target_groups(canonical).where(F.col("duplicate_count") > 1)
            .select("dimension", "member_name", "parent_name", "level", "duplicate_count",
                    F.lit(ISSUES["duplicate_members"]).alias("issue")))


def mapping_gaps(canonical: DataFrame, mapping: DataFrame) -> DataFrame:
    """Source rows whose member has no active mapping of its dimension."""
    covered = (active_mappings(mapping).where(F.col("dimension").isNotNull())
               .select("dimension", F.col("source_member_name").alias("member_name")).distinct())
    return (_side(canonical, "source").join(covered, on=["dimension", "member_name"], how="left_anti")
            .select("dimension", "file_name", "row_ord", "member_name",
                    F.lit(ISSUES["mapping_completeness"]).alias("issue")))


def row_tuples(canonical: DataFrame) -> DataFrame:
    """Distinct (member, parent, level, leaf) tuples with the sides holding them, in one aggregate."""
    return (canonical.groupBy("dimension", "member_name", "parent_name", "level", "leaf_flag")
            .agg(F.max(F.col("side") == "source").alias("in_source"),
                 F.max(F.col("side") == "target").alias("in_target")))


def row_level_differences(canonical: DataFrame) -> DataFrame:
    """Tuples on one side only: 'missing_in_target' (source only) and 'extra_in_target' (target only)."""
    tuples = row_tuples(canonical).where(F.col("in_source") != F.col("in_target"))
    kind = F.when(F.col("in_source"), F.lit("missing_in_target")).otherwise(F.lit("extra_in_target"))
    signature = F.concat(F.lit("parent="), F.coalesce(F.col("parent_name"), F.lit("ROOT")),
                         F.lit(", level="), F.col("level").cast("string"),
                         F.lit(", leaf_flag="), F.when(F.col("leaf_flag"), F.lit("True")).otherwise(F.lit("False")))
    return tuples.select("dimension", kind.alias("kind"), "member_name", "parent_name", "level", "leaf_flag",
                         signature.alias("signature"))


def rollup_roots(canonical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct source account members named like a total."""
    return (canonical.where((F.col("side") == "source") & (F.col("dimension") == "account")
                            & F.col("member_name").startswith(TOTAL_PREFIX))
            .select(*by, F.col("member_name").alias("root")).distinct())


def rollup_leaf_sets(canonical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(side, root, leaf): leaves under each total in the source tree (all rows) and target tree (first rows)."""
    account = canonical.where(F.col("dimension") == "account")
    src_edges = (account.where((F.col("side") == "source") & F.col("parent_name").isNotNull())
                 .select("side", *by, F.col("parent_name").alias("parent"), F.col("member_name").alias("child")))
    tgt_edges = (first_rows(account.where(F.col("side") == "target"), by)
                 .where(F.col("parent_name").isNotNull())
                 .select("side", *by, F.col("parent_name").alias("parent"), F.col("member_name").alias("child")))
    edges = src_edges.unionByName(tgt_edges).distinct()
    roots = rollup_roots(canonical, by)
    start = roots.select(F.explode(F.array(F.lit("source"), F.lit("target"))).alias("side"), *by,
                         F.col("root").alias("origin"), F.col("root").alias("node"), F.lit(0).alias("depth"))
    reached = reach(start, edges, ["side", *by], "down")
    has_children = edges.select("side", *by, F.col("parent").alias("node")).distinct()
    leaves = reached.join(has_children, on=["side", *by, "node"], how="left_anti")
    return leaves.select("side", *by, F.col("origin").alias("root"), F.col("node").alias("leaf"))


def rollup_differences(canonical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per total: leaves lost ('missing_descendant') or gained ('extra_descendant') in the target tree.

    ``by`` names columns of ``canonical`` that keep several hierarchies apart, each with its own totals.
    """
    sets = rollup_leaf_sets(canonical, by)
    both = (sets.groupBy(*by, "root", "leaf")
            .agg(F.max(F.col("side") == "source").alias("in_source"),
                 F.max(F.col("side") == "target").alias("in_target"))
            .where(F.col("in_source") != F.col("in_target")))
    kind = F.when(F.col("in_source"), F.lit("missing_descendant")).otherwise(F.lit("extra_descendant"))
    return both.select(*by, "root", kind.alias("kind"), F.col("leaf").alias("member_name"))


def _ws() -> str:
    from hiermatch.operators.normalize import _sql_ws
    return _sql_ws()


def _canonical_sql(body: str) -> str:
    from hiermatch.operators.normalize import CANONICAL_HIERARCHY_CTES
    return "WITH " + CANONICAL_HIERARCHY_CTES + ", " + body


# Reference SQL (DuckDB) for each check, over views named after the raw tables.
MISSING_MEMBERS_SQL = _canonical_sql("""
tm AS (SELECT DISTINCT dimension, member_name FROM canonical WHERE side = 'target')
SELECT c.dimension, c.file_name, c.row_ord, c.member_name, 'Source member missing from target hierarchy' AS issue
FROM canonical c WHERE c.side = 'source'
  AND NOT EXISTS (SELECT 1 FROM tm WHERE tm.dimension = c.dimension AND tm.member_name = c.member_name)
""")

PARENT_EXISTENCE_SQL = _canonical_sql("""
tm AS (SELECT DISTINCT dimension, member_name FROM canonical WHERE side = 'target')
SELECT c.dimension, c.file_name, c.row_ord, c.member_name, c.parent_name, 'Target parent does not exist' AS issue
FROM canonical c WHERE c.side = 'target' AND c.parent_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tm WHERE tm.dimension = c.dimension AND tm.member_name = c.parent_name)
""")

_FIRST_ROWS_SQL = """
firsts AS (
  SELECT side, dimension, member_name,
         first(parent_name ORDER BY file_name, row_ord) AS parent_name,
         first(level ORDER BY file_name, row_ord) AS level,
         first(leaf_flag ORDER BY file_name, row_ord) AS leaf_flag
  FROM canonical GROUP BY ALL),
pairs AS (
  SELECT s.dimension, s.member_name, s.parent_name AS source_parent, t.parent_name AS target_parent,
         s.level AS source_level, t.level AS target_level, s.leaf_flag AS source_leaf, t.leaf_flag AS target_leaf
  FROM firsts s JOIN firsts t ON s.dimension = t.dimension AND s.member_name = t.member_name
  WHERE s.side = 'source' AND t.side = 'target')
"""

PARENT_MISMATCH_SQL = _canonical_sql(_FIRST_ROWS_SQL + """
SELECT dimension, member_name, source_parent, target_parent, 'Source parent differs from target parent' AS issue
FROM pairs
WHERE nullif(source_parent, '__ROOT__') IS DISTINCT FROM nullif(target_parent, '__ROOT__')
""")

LEAF_FLAG_SQL = _canonical_sql(_FIRST_ROWS_SQL + """
SELECT dimension, member_name, source_leaf, target_leaf, 'Leaf flag differs between source and target' AS issue
FROM pairs WHERE source_leaf IS DISTINCT FROM target_leaf
""")

LEVEL_SQL = _canonical_sql(_FIRST_ROWS_SQL + """
SELECT dimension, member_name, source_level, target_level, 'Hierarchy level differs between source and target' AS issue
FROM pairs WHERE source_level IS DISTINCT FROM target_level
""")

DUPLICATE_MEMBERS_SQL = _canonical_sql("""
g AS (SELECT dimension, member_name, parent_name, level, count(*) AS duplicate_count
      FROM canonical WHERE side = 'target' GROUP BY ALL)
SELECT dimension, member_name, parent_name, level, duplicate_count,
       'Duplicate member found in target hierarchy' AS issue
FROM g WHERE duplicate_count > 1
""")

MAPPING_COMPLETENESS_SQL = _canonical_sql(f"""
m AS (SELECT lower(trim(dimension, '{_ws()}')) AS dimension, trim(source_member_name, '{_ws()}') AS source_member_name,
             coalesce(mapping_status, 'active') AS mapping_status
      FROM member_mappings),
am AS (SELECT DISTINCT dimension, source_member_name FROM m
       WHERE lower(mapping_status) = 'active' AND dimension IS NOT NULL)
SELECT c.dimension, c.file_name, c.row_ord, c.member_name, 'Source member has no active mapping record' AS issue
FROM canonical c WHERE c.side = 'source'
  AND NOT EXISTS (SELECT 1 FROM am WHERE am.dimension = c.dimension AND am.source_member_name = c.member_name)
""")

ROW_LEVEL_SQL = _canonical_sql("""
s AS (SELECT DISTINCT dimension, member_name, parent_name, level, leaf_flag FROM canonical WHERE side = 'source'),
t AS (SELECT DISTINCT dimension, member_name, parent_name, level, leaf_flag FROM canonical WHERE side = 'target'),
d AS (
  SELECT *, 'missing_in_target' AS kind FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
  UNION ALL
  SELECT *, 'extra_in_target' AS kind FROM (SELECT * FROM t EXCEPT SELECT * FROM s))
SELECT dimension, kind, member_name, parent_name, level, leaf_flag,
       'parent=' || coalesce(parent_name, 'ROOT') || ', level=' || CAST(level AS VARCHAR)
       || ', leaf_flag=' || CASE WHEN leaf_flag THEN 'True' ELSE 'False' END AS signature
FROM d
""")

ROLLUP_PRESERVATION_SQL = _canonical_sql("""
acc AS (SELECT * FROM canonical WHERE dimension = 'account'),
roots AS (SELECT DISTINCT member_name AS root FROM acc WHERE side = 'source' AND starts_with(member_name, 'Total_')),
tfirst AS (SELECT member_name, first(parent_name ORDER BY file_name, row_ord) AS parent_name
           FROM acc WHERE side = 'target' GROUP BY ALL),
edges AS (
  SELECT DISTINCT 'source' AS side, parent_name AS parent, member_name AS child
  FROM acc WHERE side = 'source' AND parent_name IS NOT NULL
  UNION
  SELECT DISTINCT 'target', parent_name, member_name FROM tfirst WHERE parent_name IS NOT NULL),
walk AS (
  WITH RECURSIVE w(side, root, node) AS (
    SELECT s.side, r.root, r.root FROM roots r, (VALUES ('source'), ('target')) s(side)
    UNION
    SELECT w.side, w.root, e.child FROM w JOIN edges e ON e.side = w.side AND e.parent = w.node)
  SELECT * FROM w),
leaves AS (
  SELECT DISTINCT side, root, node FROM walk
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.side = walk.side AND e.parent = walk.node)),
ls AS (SELECT root, node FROM leaves WHERE side = 'source'),
lt AS (SELECT root, node FROM leaves WHERE side = 'target')
SELECT root, 'missing_descendant' AS kind, node AS member_name FROM (SELECT * FROM ls EXCEPT SELECT * FROM lt)
UNION ALL
SELECT root, 'extra_descendant', node FROM (SELECT * FROM lt EXCEPT SELECT * FROM ls)
""")


def mapped_missing_members(canonical: DataFrame, mapping: DataFrame) -> DataFrame:
    """Missing members after applying active mappings.

    A source row still counts as missing when its member is no target member and none of its
    active mappings (same dimension) names a target member. Mappings are reduced to one row per
    (dimension, source member) first, so the join with source rows is one-to-one.
    """
    tm = target_members(canonical)
    active = (active_mappings(mapping).where(F.col("dimension").isNotNull())
              .select("dimension", "source_member_name", "target_member_name"))
    hits = (active.join(tm.select("dimension", F.col("member_name").alias("target_member_name"),
                                  F.lit(True).alias("_hit")),
                        on=["dimension", "target_member_name"], how="left"))
    per_member = (hits.groupBy("dimension", F.col("source_member_name").alias("member_name"))
                  .agg(F.max(F.coalesce(F.col("_hit"), F.lit(False))).alias("any_hit"),
                       F.array_join(F.array_sort(F.collect_set("target_member_name")), ", ").alias("mapped_to")))
    missing = missing_members(canonical)
    joined = missing.join(per_member, on=["dimension", "member_name"], how="left")
    return (joined.where(~F.coalesce(F.col("any_hit"), F.lit(False)))
            .select("dimension", "file_name", "row_ord", "member_name",
                    F.coalesce(F.col("mapped_to"), F.lit("")).alias("mapped_to")))


def explain_numeric_failures(numeric_rows: DataFrame, hierarchy_failures: DataFrame) -> DataFrame:
    """Numeric difference rows whose key values name members with hierarchy failures.

    Each numeric row is exploded into its ``key_values`` and equi-joined with the distinct failing
    (member, check type) pairs.
    """
    keys = ["dimension", "dataset_name", "row_identifier", "kind", "measure_column"]
    values = numeric_rows.select(*keys, F.explode("key_values").alias("member_name"))
    failing = hierarchy_failures.select("member_name", "check_type").distinct()
    matched = values.join(failing, on="member_name", how="inner")
    return (matched.groupBy(*keys)
            .agg(F.array_join(F.array_sort(F.collect_set("check_type")), ", ").alias("hierarchy_checks")))


MAPPED_MISSING_MEMBERS_SQL = _canonical_sql(f"""
tm AS (SELECT DISTINCT dimension, member_name FROM canonical WHERE side = 'target'),
m AS (SELECT lower(trim(dimension, '{_ws()}')) AS dimension, trim(source_member_name, '{_ws()}') AS src,
             trim(target_member_name, '{_ws()}') AS tgt, coalesce(mapping_status, 'active') AS status
      FROM member_mappings
      WHERE trim(source_member_name, '{_ws()}') IS NOT NULL AND trim(source_member_name, '{_ws()}') <> ''),
am AS (SELECT * FROM m WHERE lower(status) = 'active' AND dimension IS NOT NULL),
miss AS (SELECT c.dimension, c.file_name, c.row_ord, c.member_name FROM canonical c
         WHERE c.side = 'source'
           AND NOT EXISTS (SELECT 1 FROM tm WHERE tm.dimension = c.dimension AND tm.member_name = c.member_name))
SELECT miss.dimension, miss.file_name, miss.row_ord, miss.member_name,
       coalesce((SELECT array_to_string(list_sort(list_distinct(list(am.tgt))), ', ') FROM am
                 WHERE am.dimension = miss.dimension AND am.src = miss.member_name), '') AS mapped_to
FROM miss
WHERE NOT EXISTS (SELECT 1 FROM am JOIN tm ON tm.dimension = am.dimension AND tm.member_name = am.tgt
                  WHERE am.dimension = miss.dimension AND am.src = miss.member_name)
""")
