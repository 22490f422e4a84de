"""Whole jobs on a delivery folder: ingest its workbooks, and validate what they hold.

Every job replaces its own tables below ``<output>/delivery`` and returns what it stored there. Files of a known name
that could not be read are listed in the table ``unread_files``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.operators import delivery as D
from hiermatch.operators import normalize as N
from hiermatch.plans import run as RUN
from hiermatch.plans.rules import dimensions_by_side
from hiermatch.session import cut_lineage
from hiermatch.sources import sinks
from hiermatch.sources.files import delivered_lines
from hiermatch.sources.tables import empty_frame


def _store(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    path = os.path.join(sinks.output_root(spark, out_dir), "delivery", name)
    sinks.write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def hierarchy_of(delivered: DataFrame) -> DataFrame:
    """The canonical hierarchy of a delivery, computed once. Fails when no delivered file holds a hierarchy."""
    found = cut_lineage(D.delivered_hierarchy(delivered_lines(delivered)))
    if found.isEmpty():
        raise ValueError("no delivered file holds a hierarchy")
    return found


def ingest_hierarchy(delivered: DataFrame, hierarchy: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Store the canonical hierarchy of a delivery, and the list of files that gave no rows."""
    _store(D.files_without_rows(delivered_lines(delivered)), out_dir, "unread_files")
    return _store(hierarchy, out_dir, "hierarchy").select(
        "side", "dimension", F.col("file_name").alias("file_path"), F.col("row_ord").alias("row_idx"), "member_name", "parent_name",
        "level", "leaf_flag")


def ingest_mappings(delivered: DataFrame, hierarchy: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Store the canonical mappings of a delivery, and the list of files that gave no rows."""
    lines = delivered_lines(delivered)
    _store(D.files_without_rows(lines), out_dir, "unread_files")
    return _store(D.delivered_mappings(lines, hierarchy), out_dir, "mapping")


def validate(delivered: DataFrame, hierarchy: DataFrame, run_id: str, out_dir: str | None = None) -> DataFrame:
    """Check the delivered target against the delivered source; failures and results are stored by ``run_id``.

    Rules come from the delivered rule workbooks, else from the default catalogue. Fails when no dimension is delivered
    on both sides, or when an enabled rule has an unknown check type.
    """
    lines, spark = delivered_lines(delivered), delivered.sparkSession
    ingest_hierarchy(delivered, hierarchy, out_dir)
    mapping = ingest_mappings(delivered, hierarchy, out_dir)
    rules = _store(D.delivered_rules(lines), out_dir, "rules")
    no_measures = empty_frame(spark, "measure_rows")
    measures = N.normalize_measures(no_measures)
    if dimensions_by_side(hierarchy, measures).where("available").isEmpty():
        raise ValueError("no dimension is delivered on both sides")
    out = RUN.execute(RUN.RunInputs.prepare(hierarchy, measures, mapping, rules), hierarchy, no_measures)
    root = os.path.join(sinks.output_root(spark, out_dir), "delivery")
    sinks.write_run(RUN.all_failures(out).select("rule_id", "dimension", "check_type", "member_name", "issue"),
                    os.path.join(root, "failures"), run_id)
    results = os.path.join(root, "results")
    sinks.write_run(RUN.results(out).drop("rule_seq"), results, run_id)
    return (spark.read.schema(sinks.RESULT_SCHEMA).parquet(results).where(F.col("run_id") == run_id)
            .select(*sinks.RESULT_SCHEMA.fieldNames()))
