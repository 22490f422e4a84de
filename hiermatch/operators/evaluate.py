"""Evaluation of validation runs against expected outcomes, and planted-defect targets.

Sets of expected and reported items are compared with one grouped aggregate per
(case, kind, item) instead of per-case Python sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.operators.positions import ordered_position

SET_KINDS = ("rule", "member")
# Section headings a usable explanation must contain.
TESTED_HEADING = "What Was Tested"
PASSED_HEADING = "Passed"
FAILED_HEADINGS = ("What Failed", "Likely Cause", "Recommended Action")
# Points of the rubric (out of ten).
STATUS_POINTS, RULE_POINTS, MEMBER_POINTS, EXPLANATION_POINTS = 4.0, 3.0, 2.0, 1.0


def f1_scores(items: DataFrame) -> DataFrame:
    """F1 of expected versus reported items per case and kind ('rule', 'member')."""
    sets = (items.where(F.col("item_kind").isin(*SET_KINDS) & F.col("item").isNotNull())
            .groupBy("case_id", "item_kind", "item")
            .agg(F.max(F.col("origin") == "expected").alias("e"), F.max(F.col("origin") == "actual").alias("a")))
    counts = sets.groupBy("case_id", "item_kind").agg(
        F.sum(F.col("e").cast("int")).alias("ne"), F.sum(F.col("a").cast("int")).alias("na"),
        F.sum((F.col("e") & F.col("a")).cast("int")).alias("both"))
    cases = items.select("case_id").distinct().select(
        "case_id", F.explode(F.array(*[F.lit(k) for k in SET_KINDS])).alias("item_kind"))
    joined = cases.join(counts, on=["case_id", "item_kind"], how="left")
    ne, na, both = (F.coalesce(F.col(c), F.lit(0)) for c in ("ne", "na", "both"))
    precision = both / na
    recall = both / ne
    f1 = (F.when((ne == 0) & (na == 0), F.lit(1.0))
          .when((ne == 0) | (na == 0) | (both == 0), F.lit(0.0))
          .otherwise(2 * precision * recall / (precision + recall)))
    return joined.select("case_id", "item_kind", f1.cast("double").alias("f1"))


def case_scores(items: DataFrame) -> DataFrame:
    """Rubric score out of ten per case: status, rule F1, member F1, explanation usability."""
    status = (items.where(F.col("item_kind") == "status").groupBy("case_id")
              .agg(F.max((F.col("origin") == "expected") & (F.col("item") == "FAILED")).alias("ef"),
                   F.max((F.col("origin") == "actual") & (F.col("item") == "FAILED")).alias("af")))
    expl = (items.where((F.col("item_kind") == "explanation") & (F.col("origin") == "actual"))
            .select("case_id", F.col("item").alias("text")))
    f1 = f1_scores(items).groupBy("case_id").agg(
        F.max(F.when(F.col("item_kind") == "rule", F.col("f1"))).alias("f1_rule"),
        F.max(F.when(F.col("item_kind") == "member", F.col("f1"))).alias("f1_member"))
    cases = items.select("case_id").distinct()
    joined = (cases.join(status, "case_id", "left").join(f1, "case_id", "left"))
    expected_status = F.when(F.coalesce(F.col("ef"), F.lit(False)), F.lit("FAILED")).otherwise(F.lit("PASSED"))
    actual_status = F.when(F.coalesce(F.col("af"), F.lit(False)), F.lit("FAILED")).otherwise(F.lit("PASSED"))
    with_status = joined.select("case_id", expected_status.alias("expected_status"),
                                actual_status.alias("actual_status"), "f1_rule", "f1_member")
    text = F.col("text")
    failed_ok = F.lit(True)
    for h in FAILED_HEADINGS:
        failed_ok = failed_ok & text.contains(h)
    usable = (text.isNotNull() & (F.trim(text) != "") & text.contains(TESTED_HEADING)
              & F.when(F.col("expected_status") == "PASSED", text.contains(PASSED_HEADING)).otherwise(failed_ok))
    expl_ok = (with_status.select("case_id", "expected_status").join(expl, "case_id", "inner")
               .groupBy("case_id").agg(F.max(usable).alias("usable")))
    scored = with_status.join(expl_ok, "case_id", "left").select(
        "case_id",
        F.when(F.col("expected_status") == F.col("actual_status"), F.lit(STATUS_POINTS)).otherwise(F.lit(0.0))
        .alias("status_points"),
        F.round(F.lit(RULE_POINTS) * F.coalesce(F.col("f1_rule"), F.lit(0.0)), 2).alias("rule_points"),
        F.round(F.lit(MEMBER_POINTS) * F.coalesce(F.col("f1_member"), F.lit(0.0)), 2).alias("member_points"),
        F.when(F.coalesce(F.col("usable"), F.lit(False)), F.lit(EXPLANATION_POINTS)).otherwise(F.lit(0.0))
        .alias("explanation_points"))
    total = F.col("status_points") + F.col("rule_points") + F.col("member_points") + F.col("explanation_points")
    return scored.select("*", F.round(total, 2).cast("double").alias("score"))


def aggregate_scores(scores: DataFrame) -> DataFrame:
    """One row: cases, total and maximum score, accuracy percentage."""
    agg = scores.agg(F.count(F.lit(1)).cast("long").alias("cases_run"),
                     F.coalesce(F.sum("score"), F.lit(0.0)).cast("double").alias("total_score"))
    max_score = (F.col("cases_run") * 10).cast("double")
    return agg.select("cases_run", "total_score", max_score.alias("max_score"),
                      F.when(F.col("cases_run") > 0, F.round(F.col("total_score") / max_score * 100, 2))
                      .otherwise(F.lit(0.0)).cast("double").alias("accuracy_percentage"))


# Planted defects by position r (1-based per dimension, ordered by file and line), k = r mod 50.
DEFECT_PERIOD = 50
DROP_AT, REPARENT_AT, GHOST_AT, LEVEL_SHIFT_AT, LEAF_FLIP_AT, DUPLICATE_AT = 7, 11, 13, 17, 19, 23
GHOST_PREFIX = "GHOST_"


def inject_defects(deduped: DataFrame, keep_codes: bool = False) -> DataFrame:
    """A stand-in target hierarchy built from the source rows with defects planted at fixed positions.

    With ``keep_codes`` each row also carries ``defect`` = its position code k (r mod 50), so an
    evaluation can derive what the checks are expected to find.
    """
    src = deduped.where(F.col("side") == "source")
    numbered = ordered_position(src, ["dimension"], ["file_name"], "row_ord", name="r")
    following = numbered.select(F.col("dimension").alias("_nd"), (F.col("r") - 1).alias("_nr"),
                                F.col("parent_name").alias("_next_parent"))
    joined = numbered.join(following, on=[F.col("dimension") == F.col("_nd"), F.col("r") == F.col("_nr")], how="left")
    k = F.col("r") % DEFECT_PERIOD
    parent = (F.when(k == REPARENT_AT, F.col("_next_parent"))
              .when(k == GHOST_AT, F.concat(F.lit(GHOST_PREFIX), F.col("member_name")))
              .otherwise(F.col("parent_name")))
    rows = joined.where(k != DROP_AT).select(
        F.lit("target").alias("side"), "dimension", "file_name", "row_ord", "member_name", parent.alias("parent_name"),
        F.when(k == LEVEL_SHIFT_AT, F.col("level") + 1).otherwise(F.col("level")).cast("int").alias("level"),
        F.when(k == LEAF_FLIP_AT, ~F.col("leaf_flag")).otherwise(F.col("leaf_flag")).alias("leaf_flag"),
        "sort_order", k.cast("int").alias("defect"),
        F.when(k == DUPLICATE_AT, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))).alias("_copies"))
    cols = ["side", "dimension", "file_name", "row_ord", "member_name", "parent_name", "level", "leaf_flag",
            "sort_order"] + (["defect"] if keep_codes else [])
    return rows.select(*cols, F.explode("_copies").alias("_copy")).drop("_copy")


# Reference SQL (DuckDB) for the evaluation scores.
EVAL_F1_SQL = """
WITH cases AS (SELECT DISTINCT case_id FROM eval_items),
kinds AS (SELECT * FROM (VALUES ('rule'), ('member')) k(item_kind)),
e AS (SELECT DISTINCT case_id, item_kind, item FROM eval_items
      WHERE origin = 'expected' AND item IS NOT NULL AND item_kind IN ('rule', 'member')),
a AS (SELECT DISTINCT case_id, item_kind, item FROM eval_items
      WHERE origin = 'actual' AND item IS NOT NULL AND item_kind IN ('rule', 'member')),
c AS (
  SELECT c.case_id, k.item_kind,
    (SELECT count(*) FROM e WHERE e.case_id = c.case_id AND e.item_kind = k.item_kind) AS ne,
    (SELECT count(*) FROM a WHERE a.case_id = c.case_id AND a.item_kind = k.item_kind) AS na,
    (SELECT count(*) FROM e JOIN a USING (case_id, item_kind, item)
     WHERE e.case_id = c.case_id AND e.item_kind = k.item_kind) AS nb
  FROM cases c, kinds k)
SELECT case_id, item_kind,
  CASE WHEN ne = 0 AND na = 0 THEN 1.0 WHEN ne = 0 OR na = 0 OR nb = 0 THEN 0.0
       ELSE 2.0 * (nb / na) * (nb / ne) / ((nb / na) + (nb / ne)) END AS f1
FROM c"""

EVAL_SCORES_SQL = f"""
WITH f AS ({EVAL_F1_SQL}),
st AS (
  SELECT case_id,
    CASE WHEN bool_or(origin = 'expected' AND item_kind = 'status' AND item = 'FAILED') THEN 'FAILED' ELSE 'PASSED' END
      AS es,
    CASE WHEN bool_or(origin = 'actual' AND item_kind = 'status' AND item = 'FAILED') THEN 'FAILED' ELSE 'PASSED' END
      AS acs
  FROM eval_items GROUP BY case_id),
ex AS (
  SELECT s.case_id, bool_or(i.item IS NOT NULL AND trim(i.item) <> '' AND contains(i.item, 'What Was Tested') AND
    CASE WHEN s.es = 'PASSED' THEN contains(i.item, 'Passed')
         ELSE contains(i.item, 'What Failed') AND contains(i.item, 'Likely Cause')
              AND contains(i.item, 'Recommended Action') END) AS ok
  FROM st s JOIN eval_items i ON i.case_id = s.case_id AND i.origin = 'actual' AND i.item_kind = 'explanation'
  GROUP BY s.case_id),
p AS (
  SELECT s.case_id, CASE WHEN s.es = s.acs THEN 4.0 ELSE 0.0 END AS status_points,
    round(3.0 * (SELECT f1 FROM f WHERE f.case_id = s.case_id AND f.item_kind = 'rule'), 2) AS rule_points,
    round(2.0 * (SELECT f1 FROM f WHERE f.case_id = s.case_id AND f.item_kind = 'member'), 2) AS member_points,
    CASE WHEN coalesce(ex.ok, false) THEN 1.0 ELSE 0.0 END AS explanation_points
  FROM st s LEFT JOIN ex USING (case_id))
SELECT case_id, status_points, rule_points, member_points, explanation_points,
       round(status_points + rule_points + member_points + explanation_points, 2) AS score
FROM p"""

EVAL_AGGREGATE_SQL = f"""
WITH s AS ({EVAL_SCORES_SQL})
SELECT count(*) AS cases_run, CAST(coalesce(sum(score), 0) AS DOUBLE) AS total_score,
       CAST(10 * count(*) AS DOUBLE) AS max_score,
       CASE WHEN count(*) > 0 THEN round(sum(score) / (10 * count(*)) * 100, 2) ELSE 0.0 END AS accuracy_percentage
FROM s"""


def defect_positions(deduped: DataFrame) -> DataFrame:
    """(dimension, member_name, defect code) of every source row, numbered as ``inject_defects`` numbers them."""
    src = deduped.where(F.col("side") == "source")
    numbered = ordered_position(src, ["dimension"], ["file_name"], "row_ord", name="r")
    return numbered.select("dimension", "member_name", (F.col("r") % DEFECT_PERIOD).cast("int").alias("defect"))


def _inject_sql() -> str:
    from hiermatch.operators.normalize import DEDUPE_HIERARCHY_CTES
    return "WITH " + DEDUPE_HIERARCHY_CTES + f""",
src AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY file_name, row_ord) AS r
        FROM deduped WHERE side = 'source'),
nx AS (SELECT s.*, n.parent_name AS next_parent, s.r % {DEFECT_PERIOD} AS k
       FROM src s LEFT JOIN src n ON n.dimension = s.dimension AND n.r = s.r + 1),
planted AS (
  SELECT 'target' AS side, dimension, file_name, row_ord, member_name,
    CASE WHEN k = {REPARENT_AT} THEN next_parent WHEN k = {GHOST_AT} THEN '{GHOST_PREFIX}' || member_name
         ELSE parent_name END AS parent_name,
    CAST(CASE WHEN k = {LEVEL_SHIFT_AT} THEN level + 1 ELSE level END AS INTEGER) AS level,
    CASE WHEN k = {LEAF_FLIP_AT} THEN NOT leaf_flag ELSE leaf_flag END AS leaf_flag, sort_order, k
  FROM nx WHERE k <> {DROP_AT})
SELECT side, dimension, file_name, row_ord, member_name, parent_name, level, leaf_flag, sort_order FROM planted
UNION ALL
SELECT side, dimension, file_name, row_ord, member_name, parent_name, level, leaf_flag, sort_order FROM planted
WHERE k = {DUPLICATE_AT}"""


# Reference SQL (DuckDB) for the planted-defect target.
INJECT_DEFECTS_SQL = _inject_sql()
