"""Physical-plan properties that matter at scale: no all-pairs joins, measures summed before they shuffle."""

import pytest

from hiermatch import jobs
from hiermatch.operators import normalize as N
from hiermatch.operators import numeric as NU
from hiermatch.plans import run as RUN
from hiermatch.session import cut_lineage
from hiermatch.sources.tables import read_table
from helpers import assert_same_rows

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", [
    "check_missing_members", "check_parent_existence", "check_parent_mismatch", "check_duplicate_members",
    "check_leaf_flag", "check_level", "check_mapping_completeness", "check_row_level", "check_numeric_values",
    "check_rollup_preservation", "run_all_checks", "check_results", "narrative", "vector_topk", "run_context",
])
def test_no_all_pairs_join(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in plan for p in ALL_PAIRS), plan


def test_measures_are_spread_by_whole_rows_and_summed_before_the_shuffle(spark, small_dir):
    sums = NU.measure_key_sums(N.normalize_measures(read_table(spark, small_dir, "measure_rows")))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan, plan
    assert plan.count("Exchange") == 2 and "partial_sum" in plan, plan


def test_a_run_stores_no_measure_rows(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(RUN, "cut_lineage", lambda df: stored.append(df.columns) or cut_lineage(df))
    inputs, hierarchy_rows, measure_rows = RUN.prepare_inputs(spark, small_dir)
    out = RUN.execute(inputs, hierarchy_rows, measure_rows)
    assert out.failures.where("check_type = 'numeric_value_match'").count() > 0
    assert any("s_amount" in columns for columns in stored) and not any("amount" in columns for columns in stored)


def test_available_dimensions_store_no_measure_rows(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "_CANONICAL", {})
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: stored.append(df.columns) or cut_lineage(df))
    assert jobs.available_dimensions(spark, small_dir).where("available").count() == 2
    assert stored and not any("amount" in columns for columns in stored)


def test_repeats_and_sums_of_measures_share_one_shuffle(spark, small_dir):
    given = read_table(spark, small_dir, "measure_rows")
    row = dict(side="source", dataset_name="gl_balances", dimension="account", entity="E", account_member="A", amount=5.0)
    # only the first two are repeats; the others differ in a raw value that their canonical form does not show
    made = [row, row, row | {"dimension": None}, row | {"dimension": " Account"}, row | {"entity": "E "}, row | {"department": "D"},
            row | {"fte": float("nan")}, row | {"cost_center": "nan"}, row | {"cost_center": ""}]
    for raw, amount in ((given, None), (spark.createDataFrame([tuple(map(r.get, given.columns)) for r in made], given.schema), 40)):
        sums = NU.raw_key_sums(raw)
        plan = sums._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan
        assert_same_rows(sums.toPandas(), NU.measure_key_sums(N.normalize_measures(raw)).toPandas())
        assert amount is None or [r.s_amount for r in sums.collect()] == [amount]


def test_a_run_stores_only_sums_that_disagree(spark, small_dir):
    sums = NU.raw_key_sums(read_table(spark, small_dir, "measure_rows"))
    kept = NU.unequal_sums(sums)
    found = NU.numeric_differences(None, sums).toPandas()
    assert_same_rows(NU.numeric_differences(None, kept, key_values=True).drop("key_values").toPandas(), found)
    assert len(found) > 0 and kept.where("in_source is not null").count() <= len(found)
    assert kept.agg({"equal_cells": "sum"}).first()[0] == NU.cell_summary(None, sums).agg({"equal_cells": "sum"}).first()[0]


def test_repeats_and_positions_of_hierarchy_rows_share_one_shuffle(spark, small_dir):
    rows = N.numbered_hierarchy_rows(read_table(spark, small_dir, "hierarchy_rows"))
    rows.write.format("noop").mode("overwrite").save()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


def test_result_rows_are_counted_once(spark, small_dir, monkeypatch):
    out = jobs.validation_run(spark, small_dir)
    out.results = None
    stored = []
    monkeypatch.setattr(RUN, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    first = RUN.results(out)
    assert RUN.summary(first).first().total_checks == first.count() > 0
    assert RUN.results(out) is first and len(stored) == 1


def test_failure_report_walks_no_totals_again(spark, small_dir, monkeypatch):
    jobs.validation_run(spark, small_dir)
    monkeypatch.setattr(RUN.C, "rollup_differences", lambda *a: pytest.fail("the run has these rows already"))
    assert jobs.failure_report(spark, small_dir).where("check_type = 'rollup_preservation'").count() > 0
