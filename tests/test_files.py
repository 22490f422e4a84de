"""Multi-file scans tagged by file name, routing by fixed names, optional CSV side tables."""

import os
import tempfile

import pandas as pd

from hiermatch.sources import files


def test_scan_tags_rows_with_their_file(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    # made-up sheet rows for the test
    pd.DataFrame({"member_name": ["A", "B"]}).to_parquet(os.path.join(folder, "Account_Hierarchy_Source.xlsx.parquet"))
    pd.DataFrame({"member_name": ["C"]}).to_parquet(os.path.join(folder, "other.parquet"))
    df = files.scan_files(spark, folder)
    got = sorted((r["file_name"], r["member_name"]) for r in df.collect())
    assert got == [("Account_Hierarchy_Source.xlsx.parquet", "A"), ("Account_Hierarchy_Source.xlsx.parquet", "B"),
                   ("other.parquet", "C")]
    routed = files.route_files(spark.createDataFrame([("Account_Hierarchy_Source.xlsx",), ("x.xlsx",)], "file_name string"),
                               "source")
    assert {r["file_name"]: r["dataset_type"] for r in routed.collect()} == {
        "Account_Hierarchy_Source.xlsx": "account_source", "x.xlsx": None}


def test_optional_csv(spark):
    missing = files.read_optional_csv(spark, "/nonexistent/prior_exception_log.csv", "exception_log")
    assert missing.count() == 0 and missing.columns[0] == "run_date"
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "log.csv")
    # made-up exception-log rows for the test
    pd.DataFrame([{"run_date": "2025-01-02", "dimension": "account", "rule_name": "Level consistency",
                   "member_name": "M1", "issue": "x", "root_cause": None}]).to_csv(path, index=False)
    rows = files.read_optional_csv(spark, path, "exception_log").collect()
    assert len(rows) == 1 and rows[0]["member_name"] == "M1" and rows[0]["root_cause"] is None
