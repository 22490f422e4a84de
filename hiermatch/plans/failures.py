"""The failures of a run in detail: the values that disagree, their likely causes, and what they mean for earlier requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.operators import checks as C
from hiermatch.operators import history as H
from hiermatch.operators import numeric as NU
from hiermatch.plans import rules as R
from hiermatch.plans import run as RUN
from hiermatch.plans.texts import ROW_LEVEL_ISSUES, lookup


def failure_details(hierarchy: DataFrame, sums: DataFrame, mapping: DataFrame, rollups: DataFrame | None = None) -> DataFrame:
    """Every failure of every check with the source and target values that disagree; a roll-up failure is one leaf.

    ``sums`` are the sums of measures by key, at least those that disagree. ``rollups`` may pass in the roll-up differences
    that a run has found already.
    """
    pairs = C.member_pairs(hierarchy)
    flag = lambda c: F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
    missing, extra = F.col("kind").startswith("missing"), F.col("kind").startswith("extra")

    def rows(found: DataFrame, check: str, source=None, target=None, member="member_name", issue=None, **numbers) -> DataFrame:
        column = lambda c, kind: (F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c).cast(kind)
        dimension = F.col("dimension") if "dimension" in found.columns else F.lit("account")
        return found.select(
            dimension.alias("dimension"), F.lit(check).alias("check_type"), F.col(member).alias("member_name"),
            (F.col("issue") if issue is None else issue).alias("issue"), column(source, "string").alias("source_value"),
            column(target, "string").alias("target_value"), column(numbers.get("measure"), "string").alias("measure_column"),
            column(numbers.get("source_number"), "double").alias("source_number"),
            column(numbers.get("target_number"), "double").alias("target_number"))

    one_side = lambda value: {"source": F.when(missing, F.col(value)), "target": F.when(extra, F.col(value))}
    return reduce(DataFrame.unionByName, [
        rows(C.missing_members(hierarchy), "missing_members_in_target", "member_name"),
        rows(C.mapping_gaps(hierarchy, mapping), "mapping_completeness", "member_name"),
        rows(C.parent_existence(hierarchy), "parent_existence", None, "parent_name"),
        rows(C.parent_mismatch(hierarchy, pairs), "parent_mismatch", "source_parent", "target_parent"),
        rows(C.level_mismatch(hierarchy, pairs), "level_consistency", "source_level", "target_level"),
        rows(C.leaf_flag_mismatch(hierarchy, pairs), "leaf_flag_consistency", flag("source_leaf"), flag("target_leaf")),
        rows(C.duplicate_members(hierarchy), "duplicate_members", None, "duplicate_count"),
        rows(C.row_level_differences(hierarchy), "row_level_match", issue=lookup(ROW_LEVEL_ISSUES, F.col("kind")), **one_side("signature")),
        rows(C.rollup_differences(hierarchy) if rollups is None else rollups, "rollup_preservation", member="root", issue=F.lit(C.ISSUES["rollup_preservation"]),
             **one_side("member_name")),
        rows(NU.numeric_differences(None, sums), "numeric_value_match", member="row_identifier", issue=F.col("kind"),
             measure="measure_column", source_number="source_value", target_number="target_value", **one_side("row_identifier"))])


def failure_report(selected: DataFrame, details: DataFrame) -> DataFrame:
    """The details of the failures of each selected rule; a rule selected twice gives its rows twice."""
    return details.join(F.broadcast(selected), ["dimension", "check_type"]).select(
        "rule_id", "rule_name", "dimension", "check_type", "severity", "member_name", "issue", "source_value", "target_value",
        "measure_column", "source_number", "target_number", "rule_seq")


def revalidated_requests(latest: DataFrame, requested: DataFrame, results: DataFrame) -> DataFrame:
    """Each registered request answered by the current results of the dimensions it names, beside its stored status."""
    per_dimension = results.groupBy("dimension").agg(
        F.count("*").alias("checks"), F.count_if(F.col("failed_count") > 0).alias("failed"), F.sum("failed_count").alias("records"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    answers = requested.join(per_dimension, "dimension", "left").groupBy("run_id").agg(
        F.array_join(F.array_sort(F.collect_set("dimension")), ",").alias("dimensions"), total("checks").alias("total_checks"),
        total("failed").alias("failed_checks"), total("records").alias("failed_records"))
    current = F.when(F.col("failed_checks") > 0, F.lit("FAILED")).otherwise(F.lit("PASSED"))
    return answers.join(latest.select("run_id", F.col("overall_status").alias("stored_status")), "run_id").select(
        "run_id", "dimensions", "total_checks", "failed_checks", "failed_records", "stored_status", current.alias("current_status"),
        (F.col("stored_status") != current).alias("changed"))


def diagnosed_failures(current: DataFrame, prior: DataFrame, run_date: str) -> DataFrame:
    """The root cause most often logged before ``run_date`` for each failing member or, failing that, for its rule.

    Of equally frequent causes the one logged last wins, then the smallest text.
    """
    rule, member = ["dimension", "rule_name"], ["dimension", "rule_name", "member_name"]
    history = prior.where((F.col("run_date") < F.lit(run_date).cast("date")) & (F.trim("root_cause") != ""))

    def usual(keys: list[str], basis: str) -> DataFrame:
        causes = history.groupBy(*keys, "root_cause").agg(F.count("*").alias("n"), F.max("run_date").alias("latest"))
        best = F.min(F.struct(-F.col("n"), -F.unix_date("latest"), F.col("root_cause"), F.col("n").alias("matching")))
        return causes.groupBy(*keys).agg(F.struct(best.alias("best"), F.sum("n").alias("cases"), F.lit(basis).alias("basis")).alias(basis))

    found = current.select(*member).distinct().join(usual(member, "member"), member, "left").join(usual(rule, "rule"), rule, "left")
    return found.withColumn("c", F.coalesce("member", "rule")).select(
        *member, F.col("c.best.root_cause").alias("root_cause"), F.col("c.basis").alias("basis"),
        F.coalesce("c.cases", F.lit(0)).alias("cases"), F.coalesce("c.best.matching", F.lit(0)).alias("matching"))


def _details_sql() -> str:
    flag = lambda c: f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END"
    side = lambda kind, value: f"CASE WHEN starts_with(kind, '{kind}') THEN {value} END"
    issue = "CASE kind " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ROW_LEVEL_ISSUES.items()) + " END"
    parts = [
        ("missing_members_in_target", C.MISSING_MEMBERS_SQL, "member_name", "issue", "member_name", "NULL"),
        ("mapping_completeness", C.MAPPING_COMPLETENESS_SQL, "member_name", "issue", "member_name", "NULL"),
        ("parent_existence", C.PARENT_EXISTENCE_SQL, "member_name", "issue", "NULL", "parent_name"),
        ("parent_mismatch", C.PARENT_MISMATCH_SQL, "member_name", "issue", "source_parent", "target_parent"),
        ("level_consistency", C.LEVEL_SQL, "member_name", "issue", "source_level", "target_level"),
        ("leaf_flag_consistency", C.LEAF_FLAG_SQL, "member_name", "issue", flag("source_leaf"), flag("target_leaf")),
        ("duplicate_members", C.DUPLICATE_MEMBERS_SQL, "member_name", "issue", "NULL", "duplicate_count"),
        ("row_level_match", C.ROW_LEVEL_SQL, "member_name", issue, side("missing", "signature"), side("extra", "signature")),
        ("rollup_preservation", C.ROLLUP_PRESERVATION_SQL, "root", f"'{C.ISSUES['rollup_preservation']}'",
         side("missing", "member_name"), side("extra", "member_name"))]
    union = [f"SELECT {'dimension' if check != 'rollup_preservation' else chr(39) + 'account' + chr(39) + ' AS dimension'}, '{check}' AS check_type, "
             f"{member} AS member_name, {text} AS issue, CAST({s} AS VARCHAR) AS source_value, CAST({t} AS VARCHAR) AS target_value, "
             f"NULL::VARCHAR AS measure_column, NULL::DOUBLE AS source_number, NULL::DOUBLE AS target_number FROM ({sql})"
             for check, sql, member, text, s, t in parts]
    union.append("SELECT dimension, 'numeric_value_match', row_identifier, kind, " + side("missing", "row_identifier") + ", "
                 + side("extra", "row_identifier") + f", measure_column, source_value, target_value FROM ({NU.NUMERIC_DIFFERENCES_SQL})")
    return " UNION ALL ".join(union)


# Reference SQL (DuckDB).
FAILURE_REPORT_SQL = "WITH " + R.SELECTION_CTES + f""", details AS ({_details_sql()})
SELECT s.rule_id, s.rule_name, s.dimension, s.check_type, s.severity, d.member_name, d.issue, d.source_value, d.target_value,
       d.measure_column, d.source_number, d.target_number
FROM selected s JOIN details d ON d.dimension = s.dimension AND d.check_type = s.check_type"""

REVALIDATED_REQUESTS_SQL = f"""
WITH latest AS ({H.REGISTRY_LATEST_SQL}), requested AS ({R.REQUESTED_DIMENSIONS_SQL}), results AS ({RUN.CHECK_RESULTS_SQL}),
answers AS (
  SELECT q.run_id, string_agg(DISTINCT q.dimension, ',' ORDER BY q.dimension) AS dimensions, count(r.rule_id) AS total_checks,
         count(*) FILTER (r.failed_count > 0) AS failed_checks, CAST(coalesce(sum(r.failed_count), 0) AS BIGINT) AS failed_records
  FROM requested q LEFT JOIN results r ON r.dimension = q.dimension GROUP BY q.run_id)
SELECT a.*, l.overall_status AS stored_status, CASE WHEN failed_checks > 0 THEN 'FAILED' ELSE 'PASSED' END AS current_status,
       l.overall_status <> CASE WHEN failed_checks > 0 THEN 'FAILED' ELSE 'PASSED' END AS changed
FROM answers a JOIN latest l ON l.run_id = a.run_id"""

DIAGNOSED_FAILURES_SQL = f"""
WITH current AS (SELECT DISTINCT dimension, rule_name, member_name FROM ({RUN.EXCEPTION_LOG_ROWS_SQL})),
history AS (SELECT * FROM ({H.PRIOR_EXCEPTIONS_SQL}) WHERE run_date < DATE '{RUN.DEFAULT_RUN_DATE}' AND trim(root_cause) <> ''),
cases AS (
  SELECT c.*, 'member' AS basis, h.root_cause AS cause, h.run_date FROM current c JOIN history h
    ON h.dimension = c.dimension AND h.rule_name = c.rule_name AND h.member_name = c.member_name
  UNION ALL
  SELECT c.*, 'rule', h.root_cause, h.run_date FROM current c JOIN history h ON h.dimension = c.dimension AND h.rule_name = c.rule_name),
grouped AS (
  SELECT dimension, rule_name, member_name, basis, cause, count(*) AS matching, max(run_date) AS latest FROM cases
  GROUP BY dimension, rule_name, member_name, basis, cause),
counted AS (SELECT *, sum(matching) OVER (PARTITION BY dimension, rule_name, member_name, basis) AS cases FROM grouped),
best AS (SELECT * FROM counted QUALIFY row_number() OVER (
  PARTITION BY dimension, rule_name, member_name ORDER BY basis, matching DESC, latest DESC, cause) = 1)
SELECT c.dimension, c.rule_name, c.member_name, b.cause AS root_cause, b.basis, CAST(coalesce(b.cases, 0) AS BIGINT) AS cases,
       coalesce(b.matching, 0) AS matching
FROM current c LEFT JOIN best b ON b.dimension = c.dimension AND b.rule_name = c.rule_name AND b.member_name IS NOT DISTINCT FROM c.member_name"""
