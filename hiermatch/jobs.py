"""One function per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the raw tables (``<name>.parquet``). Each job reads what it
needs with declared schemas and returns a lazy DataFrame; nothing is collected here except
tiny planning facts (which dimensions and rules exist).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.operators import checks as C
from hiermatch.operators import closure, normalize, numeric, paths
from hiermatch.operators import context as CTX
from hiermatch.operators import evaluate as EV
from hiermatch.operators import history as H
from hiermatch.operators import layout as LAYOUT
from hiermatch.operators import path_columns as PATHS
from hiermatch.operators import search as SEARCH
from hiermatch.operators import target as TARGET
from hiermatch.operators import vector_index as INDEX
from hiermatch.plans import delivery as DELIVERY
from hiermatch.plans import failures as FAIL
from hiermatch.plans import narration as NARR
from hiermatch.plans import pipelines as PIPE
from hiermatch.plans import report as REP
from hiermatch.plans import rules as RULES
from hiermatch.plans import run as RUN
from hiermatch.plans import scenarios as SCEN
from hiermatch.session import cut_lineage
from hiermatch.sources import sinks
from hiermatch.sources.files import delivered_lines
from hiermatch.sources.tables import read_table, table_path
from hiermatch.streaming import appended as STREAM


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


_CANONICAL: dict[tuple, DataFrame] = {}


def _signature(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Identity of a raw table's files (path, size, modification time) so cached tables follow changes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return (str(path),)
    return (str(path), tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime())
                                    for f in store.listStatus(path))))


def _canonical(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A canonical table materialised once per session and input version, then shared by every job.

    This mirrors a load-once, check-many workflow: normalization (with its level loop) runs once
    per delivery, and each check reads the stored canonical rows.
    """
    key = (spark.sparkContext.applicationId, name, _signature(spark, data_dir, name))
    if key not in _CANONICAL:
        _CANONICAL[key] = cut_lineage(build(_raw(spark, data_dir, name)))
    return _CANONICAL[key]


def canonical_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _canonical(spark, data_dir, "hierarchy_rows", normalize.normalize_hierarchy)


def canonical_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _canonical(spark, data_dir, "measure_rows", normalize.normalize_measures)


def canonical_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_mapping(_raw(spark, data_dir, "member_mappings"))


def canonical_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_rules(_raw(spark, data_dir, "check_rules"))


# ---------------------------------------------------------------- normalization

def normalize_hierarchy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical hierarchy table of this data folder and return its rows; a rerun replaces the table."""
    rows = canonical_hierarchy(spark, data_dir)
    sinks.write_table(rows, sinks.folder_for(spark, data_dir, "normalized_hierarchy", out_dir))
    return rows


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.clean_strings(_raw(spark, data_dir, "hierarchy_rows"))


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.coerce_flags(_raw(spark, data_dir, "check_rules"))


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.union_sheets(_raw(spark, data_dir, "hierarchy_rows"))


def derive_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.cleaned_hierarchy_rows(_raw(spark, data_dir, "hierarchy_rows"))
    return closure.derive_levels(rows).select("side", "dimension", "file_name", "row_ord", "member_name",
                                              "parent_name", "derived_level")


def derive_leaf_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = normalize.cleaned_hierarchy_rows(_raw(spark, data_dir, "hierarchy_rows"))
    return closure.derive_leaf_flags(rows).select("side", "dimension", "file_name", "row_ord", "member_name",
                                                  "derived_leaf", "child_count")


def dedupe_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.dedupe_hierarchy(canonical_hierarchy(spark, data_dir))


def normalize_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_mapping(spark, data_dir)


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_rules(spark, data_dir)


def normalize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_measures(spark, data_dir)


# ---------------------------------------------------------------- hierarchy graph

def leaf_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return closure.leaf_descendants(canonical_hierarchy(spark, data_dir))


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return closure.cycle_members(canonical_hierarchy(spark, data_dir))


# ---------------------------------------------------------------- checks

def check_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_members(canonical_hierarchy(spark, data_dir))


def check_parent_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parent_existence(canonical_hierarchy(spark, data_dir))


def check_parent_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parent_mismatch(canonical_hierarchy(spark, data_dir))


def check_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_members(canonical_hierarchy(spark, data_dir))


def check_leaf_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.leaf_flag_mismatch(canonical_hierarchy(spark, data_dir))


def check_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.level_mismatch(canonical_hierarchy(spark, data_dir))


def check_mapping_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.mapping_gaps(canonical_hierarchy(spark, data_dir), canonical_mapping(spark, data_dir))


def check_row_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.row_level_differences(canonical_hierarchy(spark, data_dir))


def check_rollup_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rollup_differences(canonical_hierarchy(spark, data_dir))


def _keyed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.keyed_measures(_raw(spark, data_dir, "measure_rows"))


def _key_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.raw_key_sums(_raw(spark, data_dir, "measure_rows"))


def check_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.numeric_differences(None, _key_sums(spark, data_dir))


def numeric_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.cell_summary(None, _key_sums(spark, data_dir))


# ---------------------------------------------------------------- path sheets

def path_to_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_nodes(_raw(spark, data_dir, "path_rows"))


def path_hierarchy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_node_differences(path_to_hierarchy(spark, data_dir))


def path_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.path_conflicts(path_to_hierarchy(spark, data_dir))


def path_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.path_differences(_raw(spark, data_dir, "path_rows"))


# ---------------------------------------------------------------- rule planning and the run


DEFAULT_RUN_ID = RUN.DEFAULT_RUN_ID
DEFAULT_RUN_DATE = RUN.DEFAULT_RUN_DATE

_RUNS: dict[tuple[str, str], "RUN.RunOutputs"] = {}


def validation_run(spark: SparkSession, data_dir: str) -> "RUN.RunOutputs":
    """Select rules and run every check once; the materialised outputs are reused within a session."""
    key = (spark.sparkContext.applicationId,
           tuple(_signature(spark, data_dir, t) for t in ("hierarchy_rows", "measure_rows", "member_mappings", "check_rules")))
    if key not in _RUNS:
        inputs, hierarchy_rows, measure_rows = RUN.prepare_inputs(spark, data_dir, canonical_hierarchy(spark, data_dir))
        _RUNS[key] = RUN.execute(inputs, hierarchy_rows, measure_rows)
    return _RUNS[key]


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = RULES.raw_available_dimensions(_raw(spark, data_dir, "hierarchy_rows"), _raw(spark, data_dir, "measure_rows"))
    return RULES.rule_catalog(dims).select("rule_id", "dimension", "check_type", "severity", "enabled", "optional")


def available_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RULES.dimensions_by_side(canonical_hierarchy(spark, data_dir), normalize.measure_values(_raw(spark, data_dir, "measure_rows")))


def rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_run(spark, data_dir).selected.select("rule_id", "dimension", "rule_name", "check_type", "severity")


def run_all_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return RUN.all_failures(validation_run(spark, data_dir)).select("rule_id", "dimension", "check_type", "member_name")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return RUN.results(validation_run(spark, data_dir))


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results(spark, data_dir).drop("rule_seq")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RUN.summary(_results(spark, data_dir))


def exception_log_rows(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE, run_id: str = DEFAULT_RUN_ID,
                       out_dir: str | None = None) -> DataFrame:
    """Append the run's failures to the exception log and return them; a rerun replaces the rows of its run id."""
    rows = RUN.exception_log_rows(validation_run(spark, data_dir), run_date)
    if not rows.isEmpty():
        sinks.write_run(rows, os.path.join(sinks.output_root(spark, out_dir), "exception_log"), run_id)
    return rows


def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.root_causes(_results(spark, data_dir))


def top_failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.top_failed_checks(_results(spark, data_dir))


def sample_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.sample_failures(RUN.all_failures(validation_run(spark, data_dir)))


def check_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.check_descriptions(_results(spark, data_dir))


def narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _results(spark, data_dir)
    return REP.narrative(res, RUN.summary(res), REP.root_causes(res))


def markdown_lines(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    out = validation_run(spark, data_dir)
    res = RUN.results(out)
    summ = RUN.summary(res)
    causes = REP.root_causes(res)
    # values that differ in a measure are numbers of their own
    shown = {f"{side}_value": F.coalesce(f"{side}_value", F.col(f"{side}_number").cast("string")) for side in ("source", "target")}
    return REP.markdown_lines(run_id, res, summ, _failure_report(spark, data_dir).withColumns(shown), causes, REP.narrative(res, summ, causes))


def _failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = validation_run(spark, data_dir)
    details = FAIL.failure_details(canonical_hierarchy(spark, data_dir), out.unequal_sums, canonical_mapping(spark, data_dir), out.rollups)
    return FAIL.failure_report(out.selected, details)


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failure of the run with its rule, its issue and the values that disagree."""
    return _failure_report(spark, data_dir).drop("rule_seq")


def revalidate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered request answered again on the current data."""
    return FAIL.revalidated_requests(_latest_runs(spark, data_dir), requested_dimensions(spark, data_dir), _results(spark, data_dir))


def diagnose_failures(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The likely root cause of each failure, from the causes logged for it before ``run_date``."""
    current = RUN.exception_log_rows(validation_run(spark, data_dir), run_date)
    return FAIL.diagnosed_failures(current, prior_exceptions(spark, data_dir), run_date)


def hierarchy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.hierarchy_stats(dedupe_hierarchy(spark, data_dir))


def tree_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.tree_preview(dedupe_hierarchy(spark, data_dir))


# ---------------------------------------------------------------- measures, mappings, ledger

def measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.measure_columns(_raw(spark, data_dir, "measure_rows"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.dataset_manifest(_raw(spark, data_dir, "measure_rows"))


def mapped_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.mapped_missing_members(canonical_hierarchy(spark, data_dir), canonical_mapping(spark, data_dir))


def measure_rollup_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric.ledger_rollup_differences(canonical_hierarchy(spark, data_dir), canonical_measures(spark, data_dir))


def measure_failures_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    out = validation_run(spark, data_dir)
    numeric_rows = numeric.numeric_differences(None, out.unequal_sums, key_values=True)
    hierarchy_failures = RUN.all_failures(out).where(F.col("check_type") != "numeric_value_match")
    return C.explain_numeric_failures(numeric_rows, hierarchy_failures)


# ---------------------------------------------------------------- exception log and registry

def prior_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.prior_exceptions(_raw(spark, data_dir, "exception_log"))


def recurring_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.recurring_exceptions(prior_exceptions(spark, data_dir))


def exception_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.exception_trend(prior_exceptions(spark, data_dir))


def new_vs_recurring_failures(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    current = RUN.exception_log_rows(validation_run(spark, data_dir), run_date)
    return H.new_vs_recurring(current, prior_exceptions(spark, data_dir), run_date)


def _latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.registry_latest(_raw(spark, data_dir, "run_registry"))


def run_registry_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every saved run record into the registry of this data folder, the latest save of each run id, and return it."""
    path = sinks.folder_for(spark, data_dir, "registry", out_dir)
    return sinks.merge_into(_latest_runs(spark, data_dir), path, H.registry_latest)


def run_registry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.registry_count(_latest_runs(spark, data_dir))


def run_report_lookup(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Report paths of ``run_id``; without one, of the registry's smallest run_id."""
    latest = _latest_runs(spark, data_dir)
    if run_id is None:
        first = latest.agg(F.min("run_id").alias("_rid"))
        return (latest.join(first, latest["run_id"] == first["_rid"], "inner")
                .select("run_id", "json_report_path", "markdown_report_path"))
    return H.report_lookup(latest, run_id)


def requested_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RULES.requested_dimensions(_latest_runs(spark, data_dir), available_dimensions(spark, data_dir))


# ---------------------------------------------------------------- evaluation

def eval_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.f1_scores(_raw(spark, data_dir, "eval_items"))


def eval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.case_scores(_raw(spark, data_dir, "eval_items"))


def eval_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.aggregate_scores(eval_scores(spark, data_dir))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.inject_defects(dedupe_hierarchy(spark, data_dir))


# ---------------------------------------------------------------- notes and sheet layout

def note_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.note_sections(_raw(spark, data_dir, "note_files"))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.drop_empty_rows(_raw(spark, data_dir, "sheet_cells"))


def data_like_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.data_like_cells(_raw(spark, data_dir, "sheet_cells"))


def primary_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.primary_header_rows(_raw(spark, data_dir, "sheet_cells"))


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.snake_case_headers(_raw(spark, data_dir, "sheet_cells"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.column_profile(_raw(spark, data_dir, "sheet_cells"))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.column_profile(_raw(spark, data_dir, "sheet_cells"), approximate=True)


# ---------------------------------------------------------------- context search

def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEARCH.topk(_raw(spark, data_dir, "context_docs"), _raw(spark, data_dir, "retrieval_requests"))


def vector_topk_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEARCH.topk_filtered(_raw(spark, data_dir, "context_docs"), _raw(spark, data_dir, "retrieval_requests"))


def vector_topk_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEARCH.topk_prefiltered(_raw(spark, data_dir, "context_docs"), _raw(spark, data_dir, "retrieval_requests"))


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _raw(spark, data_dir, "context_docs")
    requests = _raw(spark, data_dir, "retrieval_requests")
    return SEARCH.run_context(SEARCH.topk_filtered(docs, requests), docs, requests)


# ---------------------------------------------------------------- jobs with stored outputs

def validate_migration(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                       run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    return PIPE.validate(spark, data_dir, run_id, run_date, out_dir, hierarchy=canonical_hierarchy(spark, data_dir))


def report_json_roundtrip(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                          folder: str | None = None) -> DataFrame:
    return PIPE.json_roundtrip(spark, data_dir, run_id, folder, hierarchy=canonical_hierarchy(spark, data_dir))


def ingest_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return PIPE.ingest(spark, data_dir, out_dir)


def exception_stream_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return STREAM.exception_counts(spark, data_dir, out_dir)


def measure_stream_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return STREAM.measure_totals(spark, data_dir, out_dir)


# ---------------------------------------------------------------- context collection

def context_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return CTX.context_documents(dedupe_hierarchy(spark, data_dir), canonical_mapping(spark, data_dir),
                                 canonical_rules(spark, data_dir), note_sections(spark, data_dir),
                                 prior_exceptions(spark, data_dir))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents embedded as passages and questions embedded as queries, one vector each."""
    docs = CTX.embed(_raw(spark, data_dir, "context_docs").select(
        F.lit("document").alias("kind"), F.col("document_id").alias("item_id"), F.col("content").alias("text")),
        "text", CTX.DOCUMENT_PREFIX)
    questions = CTX.embed(_raw(spark, data_dir, "retrieval_requests").select(
        F.lit("question").alias("kind"), F.col("request_id").cast("string").alias("item_id"),
        F.col("query_text").alias("text")), "text", CTX.QUERY_PREFIX)
    return docs.unionByName(questions).select("kind", "item_id", "embedding")


def index_context(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, embed and store the context collection in one overwrite; return the stored collection."""
    path = os.path.join(sinks.output_root(spark, out_dir), "context_collection")
    docs = CTX.embed(context_documents(spark, data_dir), "content", CTX.DOCUMENT_PREFIX)
    sinks.write_table(docs, path)
    return spark.read.parquet(path)


def header_row_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.header_rows(_raw(spark, data_dir, "sheet_cells"))


def classify_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.classify_sheets(_raw(spark, data_dir, "sheet_cells"))


def dimension_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.dimension_votes(_raw(spark, data_dir, "sheet_cells"))


def unrecognised_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.unrecognised_files(_raw(spark, data_dir, "sheet_cells"))


def ingest_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return LAYOUT.workbook_datasets(_raw(spark, data_dir, "sheet_cells"))


# ---------------------------------------------------------------- evaluation runs and model fallbacks

def evaluate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return SCEN.evaluate(dedupe_hierarchy(spark, data_dir), _keyed_measures(spark, data_dir))


def scenario_outcomes(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, out_dir: str | None = None) -> DataFrame:
    """What was planted in each scenario and what the checks reported, kept by run id."""
    return SCEN.store_outcomes(dedupe_hierarchy(spark, data_dir), _keyed_measures(spark, data_dir), run_id, out_dir)


def judge_scores(spark: SparkSession, data_dir: str, judge=None) -> DataFrame:
    items = _raw(spark, data_dir, "eval_items")
    return NARR.judge_scores(items, EV.case_scores(items), judge)


def llm_narrative(spark: SparkSession, data_dir: str, narrator=None) -> DataFrame:
    res = _results(spark, data_dir)
    return NARR.narrate(res, RUN.summary(res), REP.root_causes(res), narrator)


def vector_topk_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nearest documents from the stored index of the collection; it is built when the collection has none or has changed."""
    version = hashlib.sha1(repr(_signature(spark, data_dir, "context_docs")).encode()).hexdigest()[:12]
    folder = os.path.join(sinks.folder_for(spark, data_dir, "vector_index", out_dir), version)
    if not sinks.is_complete(spark, os.path.join(folder, "centres")):
        INDEX.build_index(_raw(spark, data_dir, "context_docs"), folder)
    return INDEX.search_index(spark, folder, _raw(spark, data_dir, "retrieval_requests"))


# ---------------------------------------------------------------- delivery folders

def _delivered_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _canonical(spark, data_dir, "delivered_rows", DELIVERY.hierarchy_of)


def scan_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every delivered workbook, routed to a dataset type by its file name."""
    return delivered_lines(_raw(spark, data_dir, "delivered_rows"))


def ingest_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical hierarchies of all delivered workbooks, stored and read back."""
    return DELIVERY.ingest_hierarchy(_raw(spark, data_dir, "delivered_rows"), _delivered_hierarchy(spark, data_dir), out_dir)


def ingest_mappings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical mappings of all delivered workbooks, stored and read back."""
    return DELIVERY.ingest_mappings(_raw(spark, data_dir, "delivered_rows"), _delivered_hierarchy(spark, data_dir), out_dir)


def validate_delivery(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, out_dir: str | None = None) -> DataFrame:
    """Ingest a delivery and report the result of each rule on it."""
    return DELIVERY.validate(_raw(spark, data_dir, "delivered_rows"), _delivered_hierarchy(spark, data_dir), run_id, out_dir)


# ---------------------------------------------------------------- the hierarchy that the target should hold

def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes that bring the target hierarchy back in line with the source."""
    return TARGET.target_repairs(canonical_hierarchy(spark, data_dir))


def translate_hierarchy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The source hierarchy under its mapped names, stored and read back."""
    path = os.path.join(sinks.output_root(spark, out_dir), "translated_hierarchy")
    sinks.write_table(TARGET.translated_hierarchy(canonical_hierarchy(spark, data_dir), canonical_mapping(spark, data_dir)), path)
    return spark.read.parquet(path)


def curate_target(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the sound part of the target, one folder per dimension, and set all other rows aside in a quarantine table."""
    root = os.path.join(sinks.output_root(spark, out_dir), "curated")
    rows = cut_lineage(TARGET.curated_target(canonical_hierarchy(spark, data_dir)))
    rows.where("status = 'published'").drop("status").write.mode("overwrite").partitionBy("dimension").parquet(os.path.join(root, "hierarchy"))
    sinks.write_table(rows.where("status <> 'published'"), os.path.join(root, "quarantine"))
    return rows


def discover_path_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of sheets with unknown headers whose values each belong to one value further left."""
    return PATHS.discovered_path_columns(_raw(spark, data_dir, "sheet_cells"))
