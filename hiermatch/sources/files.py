"""Delivered files: multi-file scans tagged by file, and optional CSV side tables with fixed schemas.

A delivery is a folder of files of one format. Every file becomes rows tagged with its own
name (``_metadata.file_name``), so one scan reads all files in parallel and downstream jobs can
group by the file or route it by name; nothing is read file by file on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiermatch.sources.tables import RAW_SCHEMAS

# Dataset type of files whose lower-case name is fixed by convention, per role.
FIXED_FILE_TYPES = {
    "source": {
        "account_hierarchy_source.xlsx": "account_source",
        "entity_hierarchy_source.xlsx": "entity_source",
        "hierarchy_mapping.xlsx": "mapping",
        "validation_rules.xlsx": "rules",
    },
    "target": {
        "account_hierarchy_target.xlsx": "account_target",
        "entity_hierarchy_target.xlsx": "entity_target",
        "dim_account_hierarchy.xlsx": "account_target",
        "dim_entity_hierarchy.xlsx": "entity_target",
    },
}


def scan_files(spark: SparkSession, paths: list[str] | str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """All files under ``paths`` in one scan, each row tagged with ``file_name`` (sorted file order
    is not needed: the name travels with the row)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(paths)
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def fixed_type(role: str, file_col: str) -> Column:
    """The dataset type that a file's lower-case name fixes on the side ``role``, null for other names.

    The routing table has a handful of fixed names, so it is a CASE expression, not a join.
    """
    typed = F.lit(None).cast("string")
    for name, kind in FIXED_FILE_TYPES.get(role, {}).items():
        typed = F.when(F.lower(file_col) == name, F.lit(kind)).otherwise(typed)
    return typed


def route_files(files: DataFrame, role: str, file_col: str = "file_name") -> DataFrame:
    """Add ``dataset_type`` for files whose lower-case name fixes their type (null otherwise)."""
    return files.withColumn("dataset_type", fixed_type(role, file_col))


def delivered_lines(delivered: DataFrame) -> DataFrame:
    """The lines of all delivered workbooks of both sides: ``side, file_path, file_name, dataset_type, sheet_idx, row_idx, cells``.

    A name fixes the type of a file only on the side it belongs to, in any letter case. Of a file of known type the
    first sheet counts, of others every sheet. Lines without a filled cell are dropped. Fails when a side has no file.
    """
    present = {r["side"] for r in delivered.select("side").distinct().collect()}
    if absent := sorted(set(FIXED_FILE_TYPES) - present):
        raise ValueError(f"no delivered file on side: {', '.join(absent)}")
    named = delivered.withColumn("file_name", F.substring_index("file_path", "/", -1))
    typed = F.lit(None).cast("string")
    for side in FIXED_FILE_TYPES:
        typed = F.when(F.col("side") == side, fixed_type(side, "file_name")).otherwise(typed)
    first = delivered.groupBy("file_path").agg(F.min("sheet_idx").alias("first_sheet"))
    return (named.withColumn("dataset_type", typed).join(first, "file_path")
            .where((F.col("dataset_type").isNull() | (F.col("sheet_idx") == F.col("first_sheet")))
                   & F.exists("cells", lambda c: c.isNotNull()))
            .select("side", "file_path", "file_name", "dataset_type", "sheet_idx", "row_idx", "cells"))


def read_optional_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV side table (header row) read with the declared schema of ``table``; an empty typed
    table when the file does not exist, so jobs that use it still plan."""
    schema = RAW_SCHEMAS[table]
    if "://" not in path and not os.path.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).csv(path)


def _type_sql(side: str) -> str:
    names = FIXED_FILE_TYPES[side].items()
    return f"WHEN side = '{side}' THEN CASE lower(file_name) " + " ".join(f"WHEN '{n}' THEN '{k}'" for n, k in names) + " END"


# Reference SQL (DuckDB) for the lines of a delivery.
DELIVERED_LINES_SQL = f"""
SELECT side, file_path, file_name, dataset_type, sheet_idx, row_idx, cells FROM (
  SELECT *, CASE {' '.join(map(_type_sql, FIXED_FILE_TYPES))} END AS dataset_type,
         min(sheet_idx) OVER (PARTITION BY file_path) AS first_sheet
  FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM delivered_rows))
WHERE (dataset_type IS NULL OR sheet_idx = first_sheet) AND len(list_filter(cells, lambda c: c IS NOT NULL)) > 0"""
