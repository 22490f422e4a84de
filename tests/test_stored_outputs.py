"""Jobs that write: reruns replace their own output, streams equal the batch answer."""

import os
import tempfile

from pyspark.sql import functions as F

from hiermatch import jobs
from hiermatch.sources.tables import read_table

from helpers import assert_same_rows


def test_validation_rerun_is_idempotent(spark, small_dir):
    out = tempfile.mkdtemp(prefix="validate-")
    first = jobs.validate_migration(spark, small_dir, run_id="r1", run_date="2026-01-02", out_dir=out).toPandas()
    second = jobs.validate_migration(spark, small_dir, run_id="r1", run_date="2026-01-02", out_dir=out).toPandas()
    assert_same_rows(first, second)
    registry = spark.read.parquet(os.path.join(out, "run_registry"))
    assert registry.where(F.col("run_id") == "r1").count() == 1
    log = spark.read.parquet(os.path.join(out, "exception_log")).where(F.col("run_id") == "r1")
    assert log.count() == int(first["failed_count"].sum())
    results = jobs.check_results(spark, small_dir).toPandas()
    assert len(results) == len(first)


def test_json_report_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="report-")
    back = jobs.report_json_roundtrip(spark, small_dir, run_id="r9", folder=folder).toPandas()
    again = jobs.report_json_roundtrip(spark, small_dir, run_id="r9", folder=folder).toPandas()
    expected = jobs.check_results(spark, small_dir).withColumn("run_id", F.lit("r9")).select(*back.columns).toPandas()
    assert_same_rows(back, expected)
    assert_same_rows(again, expected)


def test_exception_stream_matches_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = jobs.exception_stream_counts(spark, small_dir, out_dir=out).toPandas()
    # a restart from the saved progress must not count anything twice
    restarted = jobs.exception_stream_counts(spark, small_dir, out_dir=out).toPandas()
    log = read_table(spark, small_dir, "exception_log")
    batch = (log.groupBy("dimension", "rule_name")
             .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("member_name").alias("members"))
             .toPandas())
    assert_same_rows(streamed, batch)
    assert_same_rows(restarted, batch)


def test_measure_stream_matches_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = jobs.measure_stream_totals(spark, small_dir, out_dir=out).toPandas()
    rows = read_table(spark, small_dir, "measure_rows")
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    for m in ("salary", "bonus_target", "headcount", "fte", "amount"):
        v = F.col(m) if m == "headcount" else F.when(~F.isnan(m), F.col(m))
        aggs.append(F.sum(v).alias(m))
    batch = rows.groupBy("side", "dataset_name", "period_end").agg(*aggs).toPandas()
    assert_same_rows(streamed, batch)
