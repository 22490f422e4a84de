"""Idempotent sinks: canonical tables, run outputs, JSON reports, the exception log and the registry.

Every write of a run goes to a partition keyed by its run id (or to a folder owned by the job)
with overwrite semantics, so a rerun after a stop replaces partial output instead of adding rows
twice. Partition overwrite is dynamic: only the partitions present in the written rows are
replaced, other runs stay untouched.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "hiermatch.output.dir"


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Where job outputs go: ``explicit``, else the session setting, else under the checkpoint
    folder, else under the SQL warehouse folder (both shared folders on a cluster)."""
    if explicit:
        return explicit
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    shared = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
              or spark.conf.get("spark.sql.warehouse.dir", None))
    if not shared:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs")
    return os.path.join(shared.replace("file:", ""), "hiermatch-output")


def folder_for(spark: SparkSession, data_dir: str, purpose: str, out_dir: str | None = None) -> str:
    """A folder below the outputs that belongs to ``data_dir``, for tables that are carried on from run to run."""
    key = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark, out_dir), purpose, key)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def write_run(df: DataFrame, path: str, run_id: str) -> None:
    """Replace everything stored for ``run_id`` below ``path``, also when ``df`` has no rows."""
    df.drop("run_id").write.mode("overwrite").parquet(os.path.join(path, f"run_id={quote(run_id, safe='')}"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the table at ``path``: it adds the file ``_SUCCESS`` last."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _versions(spark: SparkSession, path: str) -> tuple[int, int]:
    """The newest complete version below ``path`` and the newest of all; 0 when there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath() for f in store.listStatus(folder)] if store.exists(folder) else []
    numbers = {int(n.getName()[1:]): n for n in names if n.getName()[:1] == "v" and n.getName()[1:].isdigit()}
    complete = [k for k, n in numbers.items() if is_complete(spark, n.toString())]
    return max(complete, default=0), max(numbers, default=0)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of the table at ``path``; empty when there is none."""
    current, _ = _versions(spark, path)
    return spark.read.schema(schema).parquet(os.path.join(path, f"v{current}")) if current else spark.createDataFrame([], schema)


def merge_into(rows: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` and return the new table.

    ``merge`` says which of the old and new rows together stay, such as the latest of each key; merging the same rows
    again then changes nothing. Each merge writes a version of its own, which counts once it is complete: readers see
    the old table until then, also after a stop midway. Older versions are left for the owner of the folder to remove.
    """
    spark = rows.sparkSession
    _, newest = _versions(spark, path)
    merge(read_current(spark, path, rows.schema).unionByName(rows)).write.parquet(os.path.join(path, f"v{newest + 1}"))
    return read_current(spark, path, rows.schema)


RESULT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("rule_id", T.StringType()),
    T.StructField("rule_name", T.StringType()), T.StructField("dimension", T.StringType()),
    T.StructField("check_type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("passed_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
])

FAILURE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("rule_id", T.StringType()),
    T.StructField("dimension", T.StringType()), T.StructField("check_type", T.StringType()),
    T.StructField("member_name", T.StringType()), T.StructField("issue", T.StringType()),
])


def write_json_report(results: DataFrame, failures: DataFrame, folder: str) -> None:
    """Results and failures of a run as JSON lines under ``folder`` (replaced on rewrite)."""
    write_table(results.select(*RESULT_SCHEMA.fieldNames()), os.path.join(folder, "results"), fmt="json")
    write_table(failures.select(*FAILURE_SCHEMA.fieldNames()), os.path.join(folder, "failures"), fmt="json")


def read_json_results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).json(os.path.join(folder, "results"))
