"""Evaluation scoring, planted defects, and the model fallbacks."""

import time

from pyspark.sql import functions as F

from hiermatch import jobs
from hiermatch.operators import checks as C
from hiermatch.operators import evaluate as EV
from hiermatch.operators import normalize as N
from hiermatch.plans import narration


def _items(spark, rows):
    return spark.createDataFrame(rows, "case_id string, origin string, item_kind string, item string")


def test_f1_edge_cases(spark):
    items = _items(spark, [
        ("a", "expected", "status", "PASSED"), ("a", "actual", "status", "PASSED"),
        ("b", "expected", "rule", "x"), ("b", "expected", "rule", "y"), ("b", "actual", "rule", "x"),
        ("b", "actual", "rule", "x"), ("b", "actual", "member", "m"),
        ("c", "actual", "rule", "z"), ("c", "expected", "member", " M1"), ("c", "actual", "member", "m1"),
    ])
    got = {(r["case_id"], r["item_kind"]): r["f1"] for r in EV.f1_scores(items).collect()}
    assert got[("a", "rule")] == 1.0 and got[("a", "member")] == 1.0
    assert abs(got[("b", "rule")] - 2 * 1.0 * 0.5 / 1.5) < 1e-12
    assert got[("b", "member")] == 0.0
    assert got[("c", "rule")] == 0.0 and got[("c", "member")] == 0.0


def test_rubric_explanation_points(spark):
    # made-up explanations for the test
    items = _items(spark, [
        ("p", "expected", "status", "PASSED"), ("p", "actual", "status", "PASSED"),
        ("p", "actual", "explanation", "### What Was Tested\n- x\n### Passed\n- y"),
        ("f", "expected", "status", "FAILED"), ("f", "actual", "status", "FAILED"),
        ("f", "actual", "explanation", "What Was Tested. What Failed. Likely Cause. no action"),
    ])
    got = {r["case_id"]: r for r in EV.case_scores(items).collect()}
    assert got["p"]["explanation_points"] == 1.0 and got["p"]["score"] == 10.0
    assert got["f"]["explanation_points"] == 0.0 and got["f"]["score"] == 9.0


def test_planted_ghost_parents_are_found(spark, small_dir):
    deduped = jobs.dedupe_hierarchy(spark, small_dir)
    planted = EV.inject_defects(deduped)
    src = deduped.where(F.col("side") == "source")
    both = src.unionByName(planted, allowMissingColumns=True)
    canon = both.select(*[F.col(c) if c in both.columns else F.lit(None).alias(c) for c in N.CANONICAL_HIERARCHY_COLUMNS])
    found = {(r["dimension"], r["member_name"]) for r in C.parent_existence(canon).collect()}
    ghosts = {(r["dimension"], r["member_name"]) for r in
              EV.defect_positions(deduped).where(F.col("defect") == EV.GHOST_AT).collect()}
    assert ghosts and ghosts <= found


def test_judge_falls_back_to_rubric(spark, small_dir):
    def slow_judge(payload):
        time.sleep(2)
        return 10.0

    items = jobs._raw(spark, small_dir, "eval_items")
    rubric = EV.case_scores(items)
    judged = narration.judge_scores(items, rubric, slow_judge, timeout=0.2).toPandas()
    assert set(judged["judge_method"]) == {"rubric"}
    expected = rubric.select("case_id", "score").toPandas().set_index("case_id")["score"].to_dict()
    assert all(abs(expected[c] - s) < 1e-9 for c, s in zip(judged["case_id"], judged["score"]))


def test_narrative_uses_model_text_when_it_answers(spark, small_dir):
    template = jobs.llm_narrative(spark, small_dir).first()
    assert template["method"] == "template" and "What Was Tested" in template["narrative"]
    modelled = jobs.llm_narrative(spark, small_dir, narrator=lambda prompt: "made-up model text").first()
    assert modelled["method"] == "model" and modelled["narrative"] == "made-up model text"


def test_key_values_with_commas_are_matched_whole(spark):
    from hiermatch.operators import checks, numeric

    # made up for the test: an account name that contains the separator of row identifiers
    measures = spark.sql("""
        select side, 'account' dimension, 'gl_balances' dataset_name, 'E1' entity, null business_unit, null department,
               'C1' cost_center, null employee_id, 'Rent, net' account_member, date'2025-01-31' period_end,
               0L headcount, 0D fte, 0D salary, 0D bonus_target, amount
        from values ('source', 5D), ('target', 6D) as t(side, amount)""")
    failures = spark.createDataFrame([("Rent, net", "parent_mismatch"), ("net", "leaf_flag_consistency")],
                                     "member_name string, check_type string")
    found = checks.explain_numeric_failures(numeric.numeric_differences(measures, key_values=True), failures).collect()
    assert [(r.measure_column, r.hierarchy_checks) for r in found] == [("amount", "parent_mismatch")]
