"""Model-written narration and model-judged evaluation, each with its deterministic fallback.

A language model is an optional, pluggable callable: ``narrator(prompt) -> text`` or
``judge(case_payload) -> score``. The call happens with a timeout; on timeout, error or when no
model is configured, the run keeps the template narrative and the evaluation keeps the rubric
score. Nothing here opens a connection by itself.
"""

from __future__ import annotations

import concurrent.futures
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiermatch.plans import report as REP

NARRATION_TIMEOUT_SEC = 10.0
JUDGE_TIMEOUT_SEC = 20.0

PROMPT_HEADER = (
    "Below are the results of comparing a finance hierarchy before and after its migration, as JSON.\n"
    "Summarise them for the hierarchy's owner in markdown, under four headings: What Was Tested, What Failed "
    "(or Passed), Likely Cause, Recommended Action. Use only what the results say.\n"
)


def _call_with_timeout(fn: Callable, arg, timeout: float):
    pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
    try:
        return pool.submit(fn, arg).result(timeout=timeout)
    finally:
        pool.shutdown(wait=False, cancel_futures=True)


def narrate(result_rows: DataFrame, summary_row: DataFrame, causes: DataFrame,
            narrator: Callable[[str], str] | None = None, timeout: float = NARRATION_TIMEOUT_SEC) -> DataFrame:
    """One row: (overall_status, narrative, method). The model text when it answers in time, else the template."""
    template = REP.narrative(result_rows, summary_row, causes)
    if narrator is None:
        return template.withColumn("method", F.lit("template"))
    # the prompt is built from bounded tables: one row per executed rule
    failed = (result_rows.where(F.col("failed_count") > 0).orderBy("dimension", "rule_id")
              .select("dimension", "rule_name", "failed_count").collect())
    summary = summary_row.first()
    payload = {"summary": summary.asDict() if summary else {}, "failures": [r.asDict() for r in failed]}
    prompt = PROMPT_HEADER + json.dumps(payload, default=str)
    try:
        text = _call_with_timeout(narrator, prompt, timeout)
    except Exception:
        text = None
    if not text:
        return template.withColumn("method", F.lit("template"))
    return template.select("overall_status", F.lit(text).alias("narrative"), F.lit("model").alias("method"))


JUDGE_SCHEMA = T.StructType([
    T.StructField("case_id", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("judge_method", T.StringType()),
])


def judge_scores(items: DataFrame, rubric: DataFrame, judge: Callable[[dict], float] | None = None,
                 timeout: float = JUDGE_TIMEOUT_SEC) -> DataFrame:
    """Per case: the judge's score out of ten, or the rubric score when the judge is absent or fails.

    Each case is judged inside its own task (``applyInPandas`` per case), so cases are scored in
    parallel and a slow judge only delays its own case.
    """
    base = rubric.select("case_id", "score")
    if judge is None:
        return base.select("case_id", F.col("score").cast("double"), F.lit("rubric").alias("judge_method"))
    joined = items.join(base, "case_id", "inner")

    def score_case(pdf: pd.DataFrame) -> pd.DataFrame:
        case_id = pdf["case_id"].iloc[0]
        fallback = float(pdf["score"].iloc[0])
        payload = {"case_id": case_id, "items": pdf[["origin", "item_kind", "item"]].to_dict(orient="records")}
        try:
            value = float(_call_with_timeout(judge, payload, timeout))
            method = "model"
        except Exception:
            value, method = fallback, "rubric"
        return pd.DataFrame({"case_id": [case_id], "score": [value], "judge_method": [method]})

    return joined.groupBy("case_id").applyInPandas(score_case, JUDGE_SCHEMA)
