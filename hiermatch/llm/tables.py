"""Table reads, lineage cuts and row selection shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.session import ensure_checkpoint_dir


TEXTS_PER_BATCH = 1_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can read: the session's checkpoint folder.

    Where none is configured (local runs) one is made below the SQL warehouse folder.
    """
    own = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    return ensure_checkpoint_dir(spark, own)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a folder in the shared folder that no other job uses."""
    return os.path.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that later steps survive lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``text`` of ``docs``; null texts become empty.

    Long texts make large Arrow batches, so the session is told to hand them over in smaller ones.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_digest(text_col: str = "text"):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def rows_to_keep(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``keep`` (doc_id, text_sha256) names, each once, with all their columns.

    A row is known by its id and its text, so that an id given to two different texts stands for two
    documents; rows that agree in both are copies of which one stays.
    """
    names = docs.columns
    marks = keep.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
    marked = docs.withColumn("__text_sha", text_digest())
    hit = marked.join(marks, marked["doc_id"].eqNullSafe(marks["__id"]) & (marked["__text_sha"] == marks["__sha"]),
                      "left_semi")
    return hit.dropDuplicates(["doc_id", "__text_sha"]).select(*names)
