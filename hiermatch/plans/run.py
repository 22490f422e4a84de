"""A validation run: selected rules -> one flat failures table -> one result row per rule.

Every check runs once over all dimensions it is needed for; failures of all checks are unioned
into one narrow table (dimension, check_type, member_name, issue) and matched to the selected
rules by an equi-join on (dimension, check_type). The selected rules come from the rule sheet,
a small fixed table, so that join broadcasts a bounded side.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.operators import checks as C
from hiermatch.operators import normalize, numeric
from hiermatch.plans import rules as R
from hiermatch.plans.texts import LIKELY_CAUSES, ROW_LEVEL_ISSUES, lookup
from hiermatch.session import cut_lineage

FAILURE_COLUMNS = ("dimension", "check_type", "member_name", "issue")


@dataclass
class RunInputs:
    """Canonical inputs of a run, shared by every check.

    Of the measures, only sums that disagree are stored. ``key_sums`` are the sums by key; they come from ``measures`` if not given.
    """

    hierarchy: DataFrame
    measures: DataFrame
    mapping: DataFrame
    rules: DataFrame
    key_sums: DataFrame | None = None
    stored: dict = field(default_factory=dict)

    @classmethod
    def prepare(cls, hierarchy: DataFrame, measures: DataFrame, mapping: DataFrame, rules: DataFrame,
                key_sums: DataFrame | None = None) -> "RunInputs":
        return cls(hierarchy, measures, mapping, rules, key_sums)


def selected_rules(inputs: RunInputs, hierarchy_rows: DataFrame, measure_rows: DataFrame) -> DataFrame:
    # repeats don't change which dimensions have measures, so the rows are not searched for them here
    measures = normalize.measure_values(measure_rows)
    availability = R.dimensions_by_side(inputs.hierarchy, measures)
    catalog = R.rule_catalog(R.raw_available_dimensions(hierarchy_rows, measure_rows))
    return R.select_rules(inputs.rules, availability, catalog, inputs.hierarchy, measures, inputs.mapping)


def _tag(df: DataFrame, check_type: str, member: str, issue) -> DataFrame:
    return df.select("dimension", F.lit(check_type).alias("check_type"), F.col(member).alias("member_name"),
                     (F.lit(issue) if isinstance(issue, str) else issue).alias("issue"))


def _key_sums(inputs: RunInputs) -> DataFrame:
    return numeric.measure_key_sums(inputs.measures) if inputs.key_sums is None else inputs.key_sums


def _unequal_sums(inputs: RunInputs, dims: list[str]) -> DataFrame:
    """Sums that disagree in the wanted dimensions, with the number of equal cells, materialised once so the
    numeric failures and the numeric passed counts read the same aggregate."""
    key = tuple(sorted(dims))
    if key not in inputs.stored:
        inputs.stored[key] = cut_lineage(numeric.unequal_sums(_key_sums(inputs).where(F.col("dimension").isin(*dims))))
    return inputs.stored[key]


def _rollup_differences(inputs: RunInputs) -> DataFrame:
    """Leaves lost or gained under each total, materialised once for the failures and the reports on them."""
    if "rollups" not in inputs.stored:
        inputs.stored["rollups"] = cut_lineage(C.rollup_differences(inputs.hierarchy))
    return inputs.stored["rollups"]


def failures_for(inputs: RunInputs, wanted: dict[str, list[str]]) -> DataFrame:
    """Failure rows of every wanted check type, each restricted to the dimensions that need it."""
    canon, parts = inputs.hierarchy, []
    pairs = None
    for check_type, dims in sorted(wanted.items()):
        h = canon.where(F.col("dimension").isin(*dims))
        if check_type in ("parent_mismatch", "leaf_flag_consistency", "level_consistency") and pairs is None:
            pairs = C.member_pairs(canon)
        p = None if pairs is None else pairs.where(F.col("dimension").isin(*dims))
        if check_type == "missing_members_in_target":
            parts.append(_tag(C.missing_members(h), check_type, "member_name", F.col("issue")))
        elif check_type == "parent_existence":
            parts.append(_tag(C.parent_existence(h), check_type, "member_name", F.col("issue")))
        elif check_type == "parent_mismatch":
            parts.append(_tag(C.parent_mismatch(h, p), check_type, "member_name", F.col("issue")))
        elif check_type == "leaf_flag_consistency":
            parts.append(_tag(C.leaf_flag_mismatch(h, p), check_type, "member_name", F.col("issue")))
        elif check_type == "level_consistency":
            parts.append(_tag(C.level_mismatch(h, p), check_type, "member_name", F.col("issue")))
        elif check_type == "duplicate_members":
            parts.append(_tag(C.duplicate_members(h), check_type, "member_name", F.col("issue")))
        elif check_type == "row_level_match":
            parts.append(_tag(C.row_level_differences(h), check_type, "member_name",
                              lookup(ROW_LEVEL_ISSUES, F.col("kind"))))
        elif check_type == "mapping_completeness":
            parts.append(_tag(C.mapping_gaps(h, inputs.mapping), check_type, "member_name", F.col("issue")))
        elif check_type == "numeric_value_match":
            parts.append(_tag(numeric.numeric_differences(None, _unequal_sums(inputs, dims)), check_type, "row_identifier", F.col("kind")))
        elif check_type == "rollup_preservation":
            roots = _rollup_differences(inputs).select("root").distinct().withColumn("dimension", F.lit("account"))
            parts.append(_tag(roots.where(F.col("dimension").isin(*dims)), check_type, "root",
                              C.ISSUES["rollup_preservation"]))
    if not parts:
        spark = canon.sparkSession
        return spark.createDataFrame([], "dimension string, check_type string, member_name string, issue string")
    return reduce(DataFrame.unionByName, parts)


def check_bases(inputs: RunInputs, wanted: dict[str, list[str]]) -> DataFrame:
    """Per (dimension, check_type): the number of compared items a passed count starts from."""
    canon = inputs.hierarchy
    parts = []

    def counted(df: DataFrame, check_type: str) -> DataFrame:
        return df.groupBy("dimension").agg(F.count(F.lit(1)).alias("base")).select(
            "dimension", F.lit(check_type).alias("check_type"), F.col("base").cast("long"))

    for check_type, dims in sorted(wanted.items()):
        h = canon.where(F.col("dimension").isin(*dims))
        if check_type in ("missing_members_in_target", "mapping_completeness"):
            parts.append(counted(h.where(F.col("side") == "source"), check_type))
        elif check_type == "parent_existence":
            parts.append(counted(h.where(F.col("side") == "target"), check_type))
        elif check_type in ("parent_mismatch", "leaf_flag_consistency", "level_consistency"):
            parts.append(counted(C.member_pairs(h), check_type))
        elif check_type == "duplicate_members":
            parts.append(counted(C.target_groups(h), check_type))
        elif check_type == "row_level_match":
            parts.append(counted(C.row_tuples(h).where(F.col("in_source") & F.col("in_target")), check_type))
        elif check_type == "rollup_preservation":
            parts.append(counted(C.rollup_roots(canon).withColumn("dimension", F.lit("account")), check_type))
        elif check_type == "numeric_value_match":
            parts.append(_unequal_sums(inputs, dims).groupBy("dimension")
                         .agg(F.sum("equal_cells").cast("long").alias("base"))
                         .select("dimension", F.lit(check_type).alias("check_type"), "base"))
    if not parts:
        return canon.sparkSession.createDataFrame([], "dimension string, check_type string, base bigint")
    return reduce(DataFrame.unionByName, parts)


def wanted_checks(selected: DataFrame) -> dict[str, list[str]]:
    """check_type -> dimensions, read from the (small) selected rule table."""
    wanted: dict[str, list[str]] = {}
    for row in selected.select("check_type", "dimension").distinct().collect():
        wanted.setdefault(row["check_type"], []).append(row["dimension"])
    return wanted


@dataclass
class RunOutputs:
    selected: DataFrame
    failures: DataFrame      # (dimension, check_type, member_name, issue), one row per failure of a check
    bases: DataFrame
    unequal_sums: DataFrame  # sums of measures that disagree, of every dimension
    rollups: DataFrame | None = None  # leaves lost or gained under totals, if a rule asks for them
    results: DataFrame | None = None  # see ``results``


def execute(inputs: RunInputs, hierarchy_rows: DataFrame, measure_rows: DataFrame) -> RunOutputs:
    selected = selected_rules(inputs, hierarchy_rows, measure_rows)
    selected = selected.withColumn("rule_seq", F.monotonically_increasing_id())
    selected = cut_lineage(selected)
    wanted = wanted_checks(selected)
    failures = cut_lineage(failures_for(inputs, wanted))
    bases = check_bases(inputs, wanted)
    checked = wanted.get("numeric_value_match", [])
    unequal = numeric.unequal_sums(_key_sums(inputs).where(~F.col("dimension").isin(*checked)))
    if checked:
        unequal = _unequal_sums(inputs, checked).unionByName(unequal)
    return RunOutputs(selected, failures, bases, unequal, inputs.stored.get("rollups"))


def all_failures(out: RunOutputs) -> DataFrame:
    """run_all_checks: one row per failure per selected rule (a rule selected twice gives its rows twice)."""
    rules = out.selected.select("rule_id", "dimension", "check_type", "rule_name", "rule_seq")
    return (out.failures.join(F.broadcast(rules), on=["dimension", "check_type"], how="inner")
            .select("rule_id", "dimension", "check_type", "member_name", "issue", "rule_name", "rule_seq"))


def results(out: RunOutputs) -> DataFrame:
    """check_results: one row per selected rule with status and counts; counted once for all reports of a run."""
    if out.results is None:
        out.results = cut_lineage(_counted_results(out))
    return out.results


def _counted_results(out: RunOutputs) -> DataFrame:
    fails = out.failures.groupBy("dimension", "check_type").agg(F.count(F.lit(1)).alias("failed_count"))
    joined = (out.selected.join(fails, on=["dimension", "check_type"], how="left")
              .join(out.bases, on=["dimension", "check_type"], how="left"))
    failed = F.coalesce(F.col("failed_count"), F.lit(0)).cast("long")
    base = F.coalesce(F.col("base"), F.lit(0)).cast("long")
    passed = F.when(F.col("check_type").isin("numeric_value_match", "row_level_match"), base).otherwise(F.greatest(base - failed, F.lit(0)))
    return joined.select("rule_id", "rule_name", "dimension", "check_type", "severity",
                         F.when(failed > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("status"),
                         passed.cast("long").alias("passed_count"), failed.alias("failed_count"), "rule_seq")


def summary(result_rows: DataFrame) -> DataFrame:
    """run_summary: totals over the result rows."""
    agg = result_rows.agg(F.count(F.lit(1)).alias("total_checks"),
                          F.sum(F.when(F.col("failed_count") > 0, 1).otherwise(0)).alias("failed_checks"),
                          F.sum("failed_count").alias("failed_records"))
    failed_checks = F.coalesce(F.col("failed_checks"), F.lit(0)).cast("long")
    return agg.select(F.col("total_checks").cast("long"), (F.col("total_checks") - failed_checks).cast("long")
                      .alias("passed_checks"), failed_checks.alias("failed_checks"),
                      F.coalesce(F.col("failed_records"), F.lit(0)).cast("long").alias("failed_records"),
                      F.when(failed_checks > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("overall_status"))


def exception_log_rows(out: RunOutputs, run_date: str) -> DataFrame:
    """Rows a run appends to the exception log: one per failure row of run_all_checks."""
    return all_failures(out).select(
        F.lit(run_date).alias("run_date"), "dimension", "rule_name", "member_name", "issue",
        lookup(LIKELY_CAUSES, F.col("check_type")).alias("root_cause"))


def prepare_inputs(spark: SparkSession, data_dir: str, hierarchy: DataFrame | None = None,
                   measures: DataFrame | None = None) -> tuple[RunInputs, DataFrame, DataFrame]:
    """Canonical inputs of a run; already materialised canonical tables may be passed in."""
    from hiermatch.sources.tables import read_table
    hierarchy_rows = read_table(spark, data_dir, "hierarchy_rows")
    measure_rows = read_table(spark, data_dir, "measure_rows")
    hierarchy = cut_lineage(normalize.normalize_hierarchy(hierarchy_rows)) if hierarchy is None else hierarchy
    key_sums = numeric.raw_key_sums(measure_rows) if measures is None else None
    measures = normalize.normalize_measures(measure_rows) if measures is None else measures
    inputs = RunInputs.prepare(hierarchy, measures,
                               normalize.normalize_mapping(read_table(spark, data_dir, "member_mappings")),
                               normalize.normalize_rules(read_table(spark, data_dir, "check_rules")), key_sums)
    return inputs, hierarchy_rows, measure_rows


def _texts_case(mapping: dict[str, str], key: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in mapping.items())
    return f"CASE {key} {whens} END"


def _run_sql() -> dict[str, str]:
    """Reference SQL (DuckDB) for the run: failures, results, summary and the report tables."""
    from hiermatch.operators import checks as C
    from hiermatch.operators import numeric as NU
    from hiermatch.operators.history import PRIOR_EXCEPTIONS_SQL
    from hiermatch.plans.rules import SELECTION_CTES
    from hiermatch.plans.texts import RECOMMENDED_ACTIONS

    def sub(sql: str, member: str, check: str, issue: str = "issue") -> str:
        return (f"SELECT dimension, '{check}' AS check_type, {member} AS member_name, {issue} AS issue "
                f"FROM ({sql})")

    row_issue = _texts_case(ROW_LEVEL_ISSUES, "kind")
    failures = " UNION ALL ".join([
        sub(C.MISSING_MEMBERS_SQL, "member_name", "missing_members_in_target"),
        sub(C.PARENT_EXISTENCE_SQL, "member_name", "parent_existence"),
        sub(C.PARENT_MISMATCH_SQL, "member_name", "parent_mismatch"),
        sub(C.DUPLICATE_MEMBERS_SQL, "member_name", "duplicate_members"),
        sub(C.LEAF_FLAG_SQL, "member_name", "leaf_flag_consistency"),
        sub(C.LEVEL_SQL, "member_name", "level_consistency"),
        sub(C.ROW_LEVEL_SQL, "member_name", "row_level_match", row_issue),
        sub(C.MAPPING_COMPLETENESS_SQL, "member_name", "mapping_completeness"),
        sub(NU.NUMERIC_DIFFERENCES_SQL, "row_identifier", "numeric_value_match", "kind"),
        f"SELECT DISTINCT 'account' AS dimension, 'rollup_preservation' AS check_type, root AS member_name, "
        f"'{C.ISSUES['rollup_preservation']}' AS issue FROM ({C.ROLLUP_PRESERVATION_SQL})",
    ])
    bases = f"""
bases AS (
  SELECT dimension, 'missing_members_in_target' AS check_type, count(*) AS base FROM canonical
    WHERE side = 'source' GROUP BY dimension
  UNION ALL SELECT dimension, 'mapping_completeness', count(*) FROM canonical WHERE side = 'source' GROUP BY dimension
  UNION ALL SELECT dimension, 'parent_existence', count(*) FROM canonical WHERE side = 'target' GROUP BY dimension
  UNION ALL SELECT dimension, ct, count(*) FROM (
      SELECT DISTINCT dimension, member_name FROM canonical WHERE side = 'source'
      INTERSECT SELECT DISTINCT dimension, member_name FROM canonical WHERE side = 'target') p,
      (VALUES ('parent_mismatch'), ('leaf_flag_consistency'), ('level_consistency')) v(ct) GROUP BY dimension, ct
  UNION ALL SELECT dimension, 'duplicate_members', count(*) FROM (
      SELECT DISTINCT dimension, member_name, parent_name, level FROM canonical WHERE side = 'target') GROUP BY dimension
  UNION ALL SELECT dimension, 'row_level_match', count(*) FROM (
      SELECT dimension, member_name, parent_name, level, leaf_flag FROM canonical WHERE side = 'source'
      INTERSECT SELECT dimension, member_name, parent_name, level, leaf_flag FROM canonical WHERE side = 'target')
      GROUP BY dimension
  UNION ALL SELECT 'account', 'rollup_preservation', count(DISTINCT member_name) FROM canonical
      WHERE side = 'source' AND dimension = 'account' AND starts_with(member_name, 'Total_')
  UNION ALL SELECT dimension, 'numeric_value_match', sum(equal_cells) FROM ({NU.NUMERIC_CELL_SUMMARY_SQL})
      GROUP BY dimension)"""
    head = "WITH " + SELECTION_CTES + f", fails AS ({failures}), " + bases + """,
flat AS (SELECT s.rule_id, s.dimension, s.check_type, f.member_name, f.issue, s.rule_name
         FROM selected s JOIN fails f ON f.dimension = s.dimension AND f.check_type = s.check_type),
counts AS (SELECT dimension, check_type, count(*) AS n FROM fails GROUP BY ALL),
res AS (
  SELECT s.rule_id, s.rule_name, s.dimension, s.check_type, s.severity,
         CASE WHEN coalesce(c.n, 0) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
         CAST(CASE WHEN s.check_type IN ('numeric_value_match', 'row_level_match') THEN coalesce(b.base, 0)
                   ELSE greatest(coalesce(b.base, 0) - coalesce(c.n, 0), 0) END AS BIGINT) AS passed_count,
         CAST(coalesce(c.n, 0) AS BIGINT) AS failed_count
  FROM selected s LEFT JOIN counts c ON c.dimension = s.dimension AND c.check_type = s.check_type
  LEFT JOIN bases b ON b.dimension = s.dimension AND b.check_type = s.check_type)"""
    cause = _texts_case(LIKELY_CAUSES, "check_type")
    action = _texts_case(RECOMMENDED_ACTIONS, "check_type")
    log_rows = (f"SELECT '{{run_date}}' AS run_date, dimension, rule_name, member_name, issue, {cause} AS root_cause "
                "FROM flat")
    return {
        "run_all_checks": head + " SELECT rule_id, dimension, check_type, member_name FROM flat",
        "check_results": head + " SELECT * FROM res",
        "run_summary": head + """
SELECT count(*) AS total_checks,
       CAST(count(*) - coalesce(sum(CASE WHEN failed_count > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS passed_checks,
       CAST(coalesce(sum(CASE WHEN failed_count > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed_checks,
       CAST(coalesce(sum(failed_count), 0) AS BIGINT) AS failed_records,
       CASE WHEN coalesce(sum(CASE WHEN failed_count > 0 THEN 1 ELSE 0 END), 0) > 0 THEN 'FAILED' ELSE 'PASSED' END
         AS overall_status
FROM res""",
        "root_causes": head + f""",
firsts AS (SELECT check_type, min((dimension, rule_id)) AS first FROM res WHERE status = 'FAILED' GROUP BY check_type)
SELECT CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS rank, check_type, {cause} AS likely_cause,
       {action} AS recommended_action
FROM firsts""",
        "top_failed_checks": head + """
SELECT CAST(row_number() OVER (ORDER BY dimension, rule_id) AS INTEGER) AS rank, rule_id, dimension, check_type,
       failed_count
FROM res WHERE status = 'FAILED' ORDER BY dimension, rule_id LIMIT 4""",
        "sample_failures": head + """,
smp AS (SELECT *, row_number() OVER (PARTITION BY rule_id, dimension ORDER BY member_name NULLS LAST) AS sample_no
        FROM flat)
SELECT rule_id, dimension, CAST(sample_no AS INTEGER) AS sample_no, check_type, member_name FROM smp
WHERE sample_no <= 3""",
        "exception_log_rows": head + " " + log_rows,
        "measure_failures_explained": head + f""",
nums AS ({NU.NUMERIC_DIFFERENCES_SQL}),
vals AS (SELECT dimension, dataset_name, row_identifier, kind, measure_column,
                unnest(string_split(row_identifier, ', ')) AS kv FROM nums),
kvs AS (SELECT *, regexp_extract(kv, '^[^=]*=(.*)$', 1) AS member_name FROM vals WHERE contains(kv, '=')),
hf AS (SELECT DISTINCT member_name, check_type FROM flat WHERE check_type <> 'numeric_value_match')
SELECT k.dimension, k.dataset_name, k.row_identifier, k.kind, k.measure_column,
       array_to_string(list_sort(list_distinct(list(h.check_type))), ', ') AS hierarchy_checks
FROM kvs k JOIN hf h ON h.member_name = k.member_name
GROUP BY k.dimension, k.dataset_name, k.row_identifier, k.kind, k.measure_column""",
        "new_vs_recurring_failures": head + f""",
cur AS ({log_rows}),
prior AS ({PRIOR_EXCEPTIONS_SQL}),
earlier AS (SELECT dimension, rule_name, member_name, count(DISTINCT run_date) AS n FROM prior
            WHERE run_date < DATE '{{run_date}}' GROUP BY ALL)
SELECT c.dimension, c.rule_name, c.member_name,
       CASE WHEN coalesce(e.n, 0) > 0 THEN 'recurring' ELSE 'new' END AS status, CAST(coalesce(e.n, 0) AS BIGINT)
         AS prior_runs
FROM cur c LEFT JOIN earlier e ON e.dimension = c.dimension AND e.rule_name = c.rule_name
  AND e.member_name = c.member_name""",
    }


# Reference SQL (DuckDB) for the run-level queries; ``{run_date}`` marks the run date parameter.
RUN_SQL = _run_sql()
RUN_ALL_CHECKS_SQL = RUN_SQL["run_all_checks"]
CHECK_RESULTS_SQL = RUN_SQL["check_results"]
RUN_SUMMARY_SQL = RUN_SQL["run_summary"]
ROOT_CAUSES_SQL = RUN_SQL["root_causes"]
TOP_FAILED_CHECKS_SQL = RUN_SQL["top_failed_checks"]
SAMPLE_FAILURES_SQL = RUN_SQL["sample_failures"]
MEASURE_FAILURES_EXPLAINED_SQL = RUN_SQL["measure_failures_explained"]


def stored_results_sql(run_id: str) -> str:
    """The result rows of a run as stored by the validation job and its JSON report."""
    head, _, _ = RUN_SQL["check_results"].rpartition(" SELECT * FROM res")
    return head + f" SELECT '{run_id}' AS run_id, * FROM res"


def exception_log_rows_sql(run_date: str) -> str:
    return RUN_SQL["exception_log_rows"].replace("{run_date}", run_date)


def new_vs_recurring_sql(run_date: str) -> str:
    return RUN_SQL["new_vs_recurring_failures"].replace("{run_date}", run_date)


# Run date used when a job is called without one.
DEFAULT_RUN_DATE = "2026-01-01"
DEFAULT_RUN_ID = "run-0001"
STORED_RESULTS_SQL = stored_results_sql(DEFAULT_RUN_ID)
EXCEPTION_LOG_ROWS_SQL = exception_log_rows_sql(DEFAULT_RUN_DATE)
NEW_VS_RECURRING_SQL = new_vs_recurring_sql(DEFAULT_RUN_DATE)
