"""Streams that stop in the middle and go on with later files."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hiermatch.sources.tables import RAW_SCHEMAS
from hiermatch.streaming import appended


def _log(spark, folder, members):
    # made-up log rows
    rows = [("2025-01-01", "account", "Level", m, "x", None) for m in members]
    spark.createDataFrame(rows, RAW_SCHEMAS["exception_log"]).coalesce(1).write.mode("append").parquet(f"{folder}/exception_log.parquet")


def test_counts_go_on_after_a_stop(spark, monkeypatch):
    folder, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    counts = lambda: [tuple(r) for r in appended.exception_counts(spark, folder, out).collect()]
    _log(spark, folder, ["a", "a", "b"])
    assert counts() == [("account", "Level", 3, 2)] == counts()
    _log(spark, folder, ["b", "c"])
    _log(spark, folder, ["d"])

    # the store step of the second batch fails once
    path_join = os.path.join

    def failing(*parts):
        if parts[-1] == "v3":
            raise OSError("stopped")
        return path_join(*parts)

    with monkeypatch.context() as stopped:
        stopped.setattr(appended.os.path, "join", failing)
        with pytest.raises(Exception, match="stopped"):
            counts()
    assert counts() == [("account", "Level", 6, 4)]


def test_batches_read_no_earlier_rows(spark):
    folder, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    row = {"side": "source", "dataset_name": "gl_balances", "amount": 0.1, "salary": float("nan"), "headcount": 2}
    for k in range(3):
        fields = [F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["measure_rows"]]
        spark.range(2).select(*fields).coalesce(1).write.mode("append").parquet(f"{folder}/measure_rows.parquet")
        found = appended.measure_totals(spark, folder, out).first()
        assert (found.rows, found.amount, found.salary, found.headcount) == (2 * k + 2, pytest.approx(0.2 * (k + 1)), None, 4 * k + 4)


def test_many_files_make_few_batches(spark):
    folder, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    # made-up log rows
    rows = spark.range(36).select(F.lit("account").alias("dimension"), F.lit("Level").alias("rule_name"), F.col("id").cast("string").alias("member_name"))
    full = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMAS["exception_log"]])
    full.repartition(12).write.parquet(f"{folder}/exception_log.parquet")
    assert [tuple(r) for r in appended.exception_counts(spark, folder, out).collect()] == [("account", "Level", 36, 36)]
    for stored in glob.glob(f"{out}/**/current", recursive=True):
        assert len(os.listdir(stored)) <= appended.BATCHES


def test_measure_files_make_few_batches(spark):
    folder, out = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-out-")
    # made-up measure rows
    row = {"side": F.lit("source"), "dataset_name": F.lit("gl_balances"), "amount": F.col("id")}
    fields = [row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["measure_rows"]]
    spark.range(24).select(*fields).repartition(12).write.parquet(f"{folder}/measure_rows.parquet")
    found = appended.measure_totals(spark, folder, out).first()
    assert (found.rows, found.amount) == (24, 276.0)
    assert all(len(os.listdir(stored)) <= appended.BATCHES for stored in glob.glob(f"{out}/**/current", recursive=True))
