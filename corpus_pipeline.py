"""Corpus clean-up for training: each stage reads what the one before it kept.

Toxic documents, exact copies, near copies and documents that hold benchmark passages go; the rest is
encoded. A stage takes ``(spark, docs, data_dir)`` and returns the rows that stay, with all their columns;
the last returns token counts and digests. A row is known by its id and its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.llm.decontamination import without_items
from hiermatch.llm.exact_dedup import exact_duplicates
from hiermatch.llm.queries import byte_tokens
from hiermatch.llm.simhash import simhash_groups
from hiermatch.llm.tables import new_folder, rows_to_keep, table
from hiermatch.llm.toxicity import mark_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    return mark_toxic(docs, table(spark, data_dir, "labels"), "__toxic").where("not __toxic").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id."""
    return rows_to_keep(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash_groups(docs, shingle_words=3, max_distance=3)
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_sha256")).alias("first"))
    return rows_to_keep(docs, first.select("first.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_items(docs, table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return byte_tokens(docs)


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("decontamination", drop_leaks), ("byte_bpe", encode_tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage keeps is written before the next one reads it."""
    docs, folder = table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
