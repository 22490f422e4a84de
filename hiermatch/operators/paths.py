"""Path-style org sheets: melt root-to-leaf paths into parent-child nodes and compare sides.

A path row becomes an array of its level cells; blank cells are filtered out (closing the
gap), and ``posexplode`` turns the array into nodes whose parent is the previous element.
All of it is per-row array work inside code generation, followed by one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.functions.text import strip_ws
from hiermatch.operators.positions import ordered_position

PATH_LEVEL_COLUMNS = ("level_1_entity", "level_2_business_unit", "level_3_department", "level_4_cost_center")
PATH_DIMENSION = "entity"


def path_nodes(path_rows: DataFrame, level_columns=PATH_LEVEL_COLUMNS) -> DataFrame:
    """Distinct (side, member, parent, level) nodes with first-seen sort order and leaf flags."""
    cells = F.filter(F.array(*[strip_ws(c) for c in level_columns]), lambda x: x.isNotNull() & (x != F.lit("")))
    exploded = (path_rows.select("side", "sheet_name", "row_ord", cells.alias("cells"))
                .select("side", "sheet_name", "row_ord", "cells", F.posexplode("cells").alias("pos", "member_name"))
                .select("side", "sheet_name", "row_ord", "pos", "member_name",
                        F.when(F.col("pos") > 0, F.element_at("cells", F.col("pos"))).alias("parent_name")))
    nodes = (exploded.groupBy("side", "member_name", "parent_name", F.col("pos").cast("int").alias("level"))
             .agg(F.min(F.struct("sheet_name", "row_ord", "pos")).alias("first"))
             .select("side", "member_name", "parent_name", "level", "first.sheet_name", "first.row_ord",
                     F.col("first.pos").alias("first_pos")))
    positioned = ordered_position(nodes, ["side"], ["sheet_name"], "row_ord", fine=["first_pos"], name="sort_order")
    parents = (nodes.where(F.col("parent_name").isNotNull())
               .select(F.col("side").alias("_ps"), F.col("parent_name").alias("_p")).distinct())
    flagged = positioned.join(parents, on=[F.col("side") == F.col("_ps"), F.col("member_name") == F.col("_p")],
                              how="left")
    return flagged.select("side", F.lit(PATH_DIMENSION).alias("dimension"), "member_name", "parent_name", "level",
                          F.col("_p").isNull().alias("leaf_flag"), F.col("sort_order").cast("int").alias("sort_order"))


def path_node_differences(nodes: DataFrame) -> DataFrame:
    """Node tuples (member, parent, level, leaf) present on one side only."""
    tuples = (nodes.groupBy("member_name", "parent_name", "level", "leaf_flag")
              .agg(F.max(F.col("side") == "source").alias("in_source"),
                   F.max(F.col("side") == "target").alias("in_target"))
              .where(F.col("in_source") != F.col("in_target")))
    return tuples.select(F.when(F.col("in_source"), F.lit("missing_in_target")).otherwise(F.lit("extra_in_target"))
                         .alias("kind"), "member_name", "parent_name", "level", "leaf_flag")


def path_conflicts(nodes: DataFrame) -> DataFrame:
    """Members placed under two or more distinct (parent, level) pairs on one side."""
    placements = nodes.select("side", "member_name", "parent_name", "level").distinct()
    return (placements.groupBy("side", "member_name")
            .agg(F.count(F.lit(1)).alias("placements"),
                 F.array_join(F.array_sort(F.collect_set("parent_name")), ", ").alias("parents"))
            .where(F.col("placements") >= 2))


def _sql_ws() -> str:
    from hiermatch.functions.text import WHITESPACE
    return WHITESPACE.replace("'", "''")


# Reference SQL (DuckDB) for the path melt and the queries built on it.
PATH_NODES_CTES = f"""
pr AS (SELECT side, sheet_name, row_ord,
         list_filter([trim(level_1_entity, '{_sql_ws()}'), trim(level_2_business_unit, '{_sql_ws()}'),
                      trim(level_3_department, '{_sql_ws()}'), trim(level_4_cost_center, '{_sql_ws()}')],
                     lambda x: x IS NOT NULL AND x <> '') AS cells
       FROM path_rows),
px AS (SELECT side, sheet_name, row_ord, cells, unnest(range(0, len(cells))) AS pos FROM pr),
pn AS (SELECT side, sheet_name, row_ord, pos, cells[pos + 1] AS member_name,
              CASE WHEN pos > 0 THEN cells[pos] END AS parent_name FROM px),
pf AS (SELECT side, member_name, parent_name, pos AS level,
              min((sheet_name, row_ord, pos)) AS first FROM pn GROUP BY side, member_name, parent_name, pos),
path_nodes AS (
  SELECT f.side, 'entity' AS dimension, f.member_name, f.parent_name, CAST(f.level AS INTEGER) AS level,
         NOT EXISTS (SELECT 1 FROM pf g WHERE g.side = f.side AND g.parent_name = f.member_name) AS leaf_flag,
         CAST(row_number() OVER (PARTITION BY f.side ORDER BY f.first) AS INTEGER) AS sort_order
  FROM pf f)"""

PATH_TO_HIERARCHY_SQL = "WITH " + PATH_NODES_CTES + " SELECT * FROM path_nodes"

PATH_HIERARCHY_DIFF_SQL = "WITH " + PATH_NODES_CTES + """,
s AS (SELECT DISTINCT member_name, parent_name, level, leaf_flag FROM path_nodes WHERE side = 'source'),
t AS (SELECT DISTINCT member_name, parent_name, level, leaf_flag FROM path_nodes WHERE side = 'target')
SELECT 'missing_in_target' AS kind, * FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT 'extra_in_target', * FROM (SELECT * FROM t EXCEPT SELECT * FROM s)"""

PATH_CONFLICTS_SQL = "WITH " + PATH_NODES_CTES + """,
pl AS (SELECT DISTINCT side, member_name, parent_name, level FROM path_nodes)
SELECT side, member_name, count(*) AS placements,
       coalesce(array_to_string(list_sort(list_distinct(list(parent_name))), ', '), '') AS parents
FROM pl GROUP BY side, member_name HAVING count(*) >= 2"""
