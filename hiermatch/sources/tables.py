"""Declared schemas of the raw input tables, and a reader that enforces them.

Raw sheets arrive as Parquet (one folder or file per table). Reading with a declared
schema, never by inference, keeps each column's role fixed: a code column that happens to
hold digits stays text, and a missing optional column fails early instead of changing the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # parent-child sheet lines of both sides, every cell as delivered text
    "hierarchy_rows": _schema(
        ("side", S), ("file_name", S), ("sheet_name", S), ("row_ord", L), ("dimension", S),
        ("member_code", S), ("member_name", S), ("parent_name", S), ("level", S), ("leaf_flag", S),
        ("sort_order", S), ("member_description", S), ("source_system", S), ("loaded_at", TS)),
    # path-style org sheets: one root-to-leaf path per line, plus measures
    "path_rows": _schema(
        ("side", S), ("sheet_name", S), ("row_ord", L), ("level_1_entity", S),
        ("level_2_business_unit", S), ("level_3_department", S), ("level_4_cost_center", S),
        ("headcount", L), ("total_salary", D), ("loaded_at", TS)),
    # measure sheets of both sides (payroll_detail, headcount_summary, gl_balances)
    "measure_rows": _schema(
        ("side", S), ("dataset_name", S), ("dimension", S), ("entity", S), ("business_unit", S),
        ("department", S), ("cost_center", S), ("employee_id", S), ("account_member", S),
        ("period_end", DT), ("headcount", L), ("fte", D), ("salary", D), ("bonus_target", D),
        ("amount", D), ("loaded_at", TS)),
    "member_mappings": _schema(
        ("mapping_id", L), ("dimension", S), ("source_member_name", S), ("target_member_name", S),
        ("mapping_status", S), ("mapping_rule", S), ("notes", S), ("loaded_at", TS)),
    "check_rules": _schema(
        ("rule_id", S), ("dimension", S), ("rule_name", S), ("check_type", S), ("severity", S),
        ("enabled", S), ("optional", S), ("description", S), ("business_rationale", S)),
    "exception_log": _schema(
        ("run_date", S), ("dimension", S), ("rule_name", S), ("member_name", S), ("issue", S),
        ("root_cause", S)),
    "run_registry": _schema(
        ("run_id", S), ("created_at", TS), ("request_text", S), ("overall_status", S),
        ("dimensions", S), ("json_report_path", S), ("markdown_report_path", S),
        ("summary_json", S), ("agent_explanation", S)),
    "note_files": _schema(("note_id", L), ("file_name", S), ("text", S), ("loaded_at", TS)),
    "sheet_cells": _schema(
        ("sheet_id", L), ("file_name", S), ("sheet_name", S), ("row_idx", I), ("col_idx", I),
        ("text", S)),
    "context_docs": _schema(
        ("document_id", S), ("doc_type", S), ("dimension", S), ("content", S),
        ("embedding", T.ArrayType(T.FloatType()))),
    "retrieval_requests": _schema(
        ("request_id", L), ("run_id", S), ("dimension", S), ("query_text", S), ("n_results", I),
        ("embedding", T.ArrayType(T.FloatType()))),
    "eval_items": _schema(("case_id", S), ("origin", S), ("item_kind", S), ("item", S)),
    # every line of every delivered workbook, cells from left to right
    "delivered_rows": _schema(
        ("side", S), ("file_path", S), ("sheet_idx", I), ("sheet_name", S), ("row_idx", L),
        ("cells", T.ArrayType(S)), ("delivered_at", TS)),
}


# Without these a table cannot be used; a declared schema alone would fill them with nulls.
KEY_COLUMNS = {"hierarchy_rows": "member_name", "member_mappings": "source_member_name"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<name>.parquet`` (file or folder) or ``<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    needed = KEY_COLUMNS.get(name)
    if needed and needed not in spark.read.parquet(table_path(data_dir, name)).columns:
        raise ValueError(f"table {name} has no column {needed}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def empty_frame(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], RAW_SCHEMAS[name])
