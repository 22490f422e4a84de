"""Structured Streaming over append-only tables: exception-log counts and running measure totals.

Both jobs read the table as a file stream and keep their groups in Spark's state store, so a batch costs what its own
rows cost, however many came before. The stream's checkpoint records which files were consumed, together with the
state: after a restart no row is skipped or counted twice. There is no watermark, so late rows count like others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.sources import sinks
from hiermatch.sources.tables import RAW_SCHEMAS, table_path

SUM_TYPE = "decimal(38,12)"
# A table is read in at most so many batches, however many files it has: a batch has fixed costs, and a stop loses one batch.
BATCHES = 4


def _stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None) -> DataFrame:
    path = table_path(data_dir, name)
    if files_per_batch is None:
        files = len(spark.read.schema(RAW_SCHEMAS[name]).parquet(path).inputFiles())
        files_per_batch = max(1, -(-files // BATCHES))
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # a single-file table: stream its folder, restricted to that file name
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _totals(groups: DataFrame, state: str) -> DataFrame:
    """Run a streaming aggregate over all files that have arrived, and return its groups as last stored.

    Each batch stores all groups as a version of its own, named by the batch, so a batch that is repeated after a stop
    replaces what it left behind and readers never see a half-written table.
    """
    current = os.path.join(state, "current")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(current, f"v{batch_id + 1}"))

    query = (groups.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return sinks.read_current(groups.sparkSession, current, groups.schema)


def exception_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Failure rows and distinct members per (dimension, rule_name) over the log read as a stream.

    Rows and members are two streams: the second lets only the first row of each member through.
    """
    state = sinks.folder_for(spark, data_dir, "streams/exception_log", out_dir)
    keys = ["dimension", "rule_name"]
    log = _stream(spark, data_dir, "exception_log", files_per_batch)
    rows = _totals(log.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), f"{state}/rows")
    firsts = log.where("member_name is not null").dropDuplicates([*keys, "member_name"])
    members = _totals(firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")), f"{state}/members")
    counted = members.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(counted[f"_{k}"]) for k in keys]
    return rows.join(counted, same, "left").select(*keys, "rows", F.coalesce("members", F.lit(0)).alias("members"))


MEASURES = ("salary", "bonus_target", "headcount", "fte", "amount")


def measure_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Running totals per (side, dataset_name, period_end) over measure rows read as a stream."""
    state = sinks.folder_for(spark, data_dir, "streams/measure_rows", out_dir)
    value = lambda m: F.col(m) if m == "headcount" else F.when(~F.isnan(m), F.col(m)).cast(SUM_TYPE)
    sums = _stream(spark, data_dir, "measure_rows", files_per_batch).groupBy("side", "dataset_name", "period_end").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(value(m)).alias(m) for m in MEASURES])
    return _totals(sums, state).withColumns({m: F.col(m).cast("double") for m in MEASURES if m != "headcount"})


# Reference SQL (DuckDB) for the final state of both streams (every row arrived).
EXCEPTION_STREAM_COUNTS_SQL = """
SELECT dimension, rule_name, count(*) AS rows, count(DISTINCT member_name) AS members
FROM exception_log GROUP BY dimension, rule_name"""

MEASURE_STREAM_TOTALS_SQL = """
SELECT side, dataset_name, period_end, count(*) AS rows,
       sum(CASE WHEN NOT isnan(salary) THEN salary END) AS salary,
       sum(CASE WHEN NOT isnan(bonus_target) THEN bonus_target END) AS bonus_target,
       CAST(sum(headcount) AS BIGINT) AS headcount,
       sum(CASE WHEN NOT isnan(fte) THEN fte END) AS fte,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS amount
FROM measure_rows GROUP BY side, dataset_name, period_end"""
