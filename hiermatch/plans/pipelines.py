"""Whole jobs with side effects: ingest, validation run, JSON report round trip.

Each job writes its outputs idempotently (see ``sources.sinks``) and returns a DataFrame read
back from what it wrote, so the caller sees exactly the stored result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.operators import normalize as N
from hiermatch.operators import paths as P
from hiermatch.plans import report as REP
from hiermatch.plans import run as RUN
from hiermatch.sources import sinks
from hiermatch.sources.tables import read_table


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize the five raw inputs, write the canonical tables, return the manifest of what was written."""
    root = os.path.join(sinks.output_root(spark, out_dir), "canonical")
    hierarchy_rows = read_table(spark, data_dir, "hierarchy_rows")
    mappings = read_table(spark, data_dir, "member_mappings")
    N.require_columns(hierarchy_rows, ("member_name",), "hierarchy input")
    N.require_columns(mappings, ("source_member_name",), "mapping input")
    tables = {
        "hierarchy": N.dedupe_hierarchy(N.normalize_hierarchy(hierarchy_rows)),
        "path_hierarchy": P.path_nodes(read_table(spark, data_dir, "path_rows")),
        "measure": N.normalize_measures(read_table(spark, data_dir, "measure_rows")),
        "mapping": N.normalize_mapping(mappings),
        "rules": N.normalize_rules(read_table(spark, data_dir, "check_rules")),
    }
    counts = []
    for kind, df in tables.items():
        path = os.path.join(root, kind)
        sinks.write_table(df, path)
        written = spark.read.parquet(path)
        side = F.col("side") if "side" in written.columns else F.lit("both")
        dimension = F.col("dimension") if kind != "rules" else F.lit(None).cast("string")
        dataset = F.col("dataset_name") if kind == "measure" else F.lit(None).cast("string")
        counts.append(written.groupBy(side.alias("side"), F.lit(kind).alias("dataset_type"),
                                      dimension.alias("dimension"), dataset.alias("dataset_name"))
                      .agg(F.count(F.lit(1)).cast("long").alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def validate(spark: SparkSession, data_dir: str, run_id: str, run_date: str, out_dir: str | None = None,
             request_text: str = "Validate the account and entity hierarchies",
             hierarchy: DataFrame | None = None, measures: DataFrame | None = None) -> DataFrame:
    """Run every selected check and store failures, results, reports, exception-log rows and the run record.

    All writes replace the run's own partition, so rerunning a run id after a stop or failure
    leaves exactly one copy of each output.
    """
    root = sinks.output_root(spark, out_dir)
    inputs, hierarchy_rows, measure_rows = RUN.prepare_inputs(spark, data_dir, hierarchy, measures)
    out = RUN.execute(inputs, hierarchy_rows, measure_rows)
    results = RUN.results(out)
    failures = RUN.all_failures(out)

    sinks.write_run(failures.select("rule_id", "dimension", "check_type", "member_name", "issue"),
                    os.path.join(root, "failures"), run_id)
    sinks.write_run(results.select(*[c for c in sinks.RESULT_SCHEMA.fieldNames() if c != "run_id"]),
                    os.path.join(root, "results"), run_id)
    stored = (spark.read.schema(sinks.RESULT_SCHEMA).parquet(os.path.join(root, "results")).where(F.col("run_id") == run_id)
              .select(*sinks.RESULT_SCHEMA.fieldNames()))
    stored_failures = (spark.read.schema(sinks.FAILURE_SCHEMA).parquet(os.path.join(root, "failures")).where(F.col("run_id") == run_id)
                       .select(*sinks.FAILURE_SCHEMA.fieldNames()))

    report_dir = os.path.join(root, "reports", f"run_id={run_id}")
    sinks.write_json_report(stored, stored_failures, report_dir)
    summary = RUN.summary(results)
    causes = REP.root_causes(results)
    narrative = REP.narrative(results, summary, causes)
    lines = REP.markdown_lines(run_id, results, summary, failures, causes, narrative)
    md_path = os.path.join(report_dir, "markdown")
    lines.orderBy("block", "rule_seq", "item", "line").select("line").write.mode("overwrite").text(md_path)

    log_rows = RUN.exception_log_rows(out, run_date)
    sinks.write_run(log_rows, os.path.join(root, "exception_log"), run_id)

    record = REP.run_record(results, run_id, request_text, os.path.join(report_dir, "results"), md_path)
    sinks.write_partitioned(record, os.path.join(root, "run_registry"), ["run_id"])
    return stored


def json_roundtrip(spark: SparkSession, data_dir: str, run_id: str, folder: str | None = None,
                   hierarchy: DataFrame | None = None, measures: DataFrame | None = None) -> DataFrame:
    """Write a run's results and failures as a JSON report and read the results back with their schema."""
    target = folder or os.path.join(sinks.output_root(spark), "json_reports", f"run_id={run_id}")
    inputs, hierarchy_rows, measure_rows = RUN.prepare_inputs(spark, data_dir, hierarchy, measures)
    out = RUN.execute(inputs, hierarchy_rows, measure_rows)
    results = RUN.results(out).withColumn("run_id", F.lit(run_id))
    failures = RUN.all_failures(out).withColumn("run_id", F.lit(run_id))
    sinks.write_json_report(results, failures, target)
    return sinks.read_json_results(spark, target)


def _manifest_sql() -> str:
    from hiermatch.operators.normalize import DEDUPE_HIERARCHY_SQL, NORMALIZE_MAPPING_SQL, NORMALIZE_RULES_SQL
    from hiermatch.operators.numeric import NORMALIZE_MEASURES_SQL
    from hiermatch.operators.paths import PATH_TO_HIERARCHY_SQL
    return f"""
SELECT side, 'hierarchy' AS dataset_type, dimension, NULL::VARCHAR AS dataset_name, count(*) AS rows
FROM ({DEDUPE_HIERARCHY_SQL}) GROUP BY side, dimension
UNION ALL
SELECT side, 'path_hierarchy', dimension, NULL, count(*) FROM ({PATH_TO_HIERARCHY_SQL}) GROUP BY side, dimension
UNION ALL
SELECT side, 'measure', dimension, dataset_name, count(*) FROM ({NORMALIZE_MEASURES_SQL})
GROUP BY side, dimension, dataset_name
UNION ALL
SELECT 'both', 'mapping', dimension, NULL, count(*) FROM ({NORMALIZE_MAPPING_SQL}) GROUP BY dimension
UNION ALL
SELECT 'both', 'rules', NULL, NULL, count(*) FROM ({NORMALIZE_RULES_SQL}) HAVING count(*) > 0"""


# Reference SQL (DuckDB) for the ingest manifest.
INGEST_MANIFEST_SQL = _manifest_sql()
