"""Seeded source/target hierarchies with one planted defect per check."""

import datetime

import pytest
from pyspark.sql import functions as F

from hiermatch.operators import checks as C
from hiermatch.operators import normalize as N
from hiermatch.sources.tables import RAW_SCHEMAS

ACCOUNT_SOURCE = [
    ("Total_Revenue", None, "0", "false"), ("Product_Revenue", "Total_Revenue", "1", "false"),
    ("Service_Revenue", "Total_Revenue", "1", "true"), ("Subscription_Rev", "Product_Revenue", "2", "true"),
    ("License_Rev", "Product_Revenue", "2", "true"), ("Total_Expense", None, "0", "false"),
    ("Operating_Expense", "Total_Expense", "1", "false"), ("Salary_Expense", "Operating_Expense", "2", "true"),
    ("Rent_Expense", "Operating_Expense", "2", "true"),
]
# target: Subscription_Rev dropped, License_Rev re-parented, Total_Expense flagged leaf,
# Salary_Expense listed twice, Rent_Expense one level up
ACCOUNT_TARGET = [
    ("Total_Revenue", None, "0", "false"), ("Product_Revenue", "Total_Revenue", "1", "false"),
    ("Service_Revenue", "Total_Revenue", "1", "true"), ("License_Rev", "Total_Revenue", "2", "true"),
    ("Total_Expense", None, "0", "true"), ("Operating_Expense", "Total_Expense", "1", "false"),
    ("Salary_Expense", "Operating_Expense", "2", "true"), ("Salary_Expense", "Operating_Expense", "2", "true"),
    ("Rent_Expense", "Operating_Expense", "1", "true"),
]
ENTITY_SOURCE = [
    ("Global_Corp", None, "0", "false"), ("North_America", "Global_Corp", "1", "false"),
    ("Europe", "Global_Corp", "1", "false"), ("US_Business", "North_America", "2", "false"),
    ("California_BU", "US_Business", "3", "true"), ("Texas_BU", "US_Business", "3", "true"),
    ("Germany_BU", "Europe", "2", "true"),
]
ENTITY_TARGET = [r if r[0] != "California_BU" else ("California_BU", "West_Region", "3", "true")
                 for r in ENTITY_SOURCE]


def _raw_rows(side, dimension, rows):
    stamp = datetime.datetime(2025, 1, 1)
    return [(side, f"{side}_{dimension}.xlsx", "Sheet1", i, dimension, None, m, p, lvl, leaf, None, None, None, stamp)
            for i, (m, p, lvl, leaf) in enumerate(rows)]


@pytest.fixture(scope="module")
def canonical(spark):
    data = (_raw_rows("source", "account", ACCOUNT_SOURCE) + _raw_rows("target", "account", ACCOUNT_TARGET)
            + _raw_rows("source", "entity", ENTITY_SOURCE) + _raw_rows("target", "entity", ENTITY_TARGET))
    raw = spark.createDataFrame(data, RAW_SCHEMAS["hierarchy_rows"])
    return N.normalize_hierarchy(raw).cache()


def members(df, dimension):
    return sorted(r["member_name"] for r in df.where(F.col("dimension") == dimension).collect())


def test_missing_members(canonical):
    assert members(C.missing_members(canonical), "account") == ["Subscription_Rev"]
    assert members(C.missing_members(canonical), "entity") == []


def test_parent_existence(canonical):
    assert members(C.parent_existence(canonical), "entity") == ["California_BU"]
    assert members(C.parent_existence(canonical), "account") == []


def test_parent_mismatch(canonical):
    assert members(C.parent_mismatch(canonical), "account") == ["License_Rev"]
    assert members(C.parent_mismatch(canonical), "entity") == ["California_BU"]


def test_duplicates_leaf_level(canonical):
    dups = C.duplicate_members(canonical).collect()
    assert [(r["member_name"], r["duplicate_count"]) for r in dups] == [("Salary_Expense", 2)]
    assert members(C.leaf_flag_mismatch(canonical), "account") == ["Total_Expense"]
    assert members(C.level_mismatch(canonical), "account") == ["Rent_Expense"]


def test_row_level(canonical):
    rows = C.row_level_differences(canonical).where(F.col("dimension") == "account").collect()
    kinds = sorted(r["kind"] for r in rows)
    assert kinds.count("missing_in_target") == 4 and kinds.count("extra_in_target") == 3
    entity = C.row_level_differences(canonical).where(F.col("dimension") == "entity").collect()
    assert sorted(r["kind"] for r in entity) == ["extra_in_target", "missing_in_target"]
    sig = [r["signature"] for r in entity if r["kind"] == "extra_in_target"][0]
    assert sig == "parent=West_Region, level=3, leaf_flag=True"


def test_rollup(canonical):
    got = sorted((r["root"], r["kind"], r["member_name"]) for r in C.rollup_differences(canonical).collect())
    assert got == [("Total_Revenue", "extra_descendant", "Product_Revenue"),
                   ("Total_Revenue", "missing_descendant", "Subscription_Rev")]


def test_mapping_completeness(spark, canonical):
    # every source entity mapped and active except Germany_BU
    mapping_rows = [(i, "entity", m, m, "active", None, None, datetime.datetime(2025, 1, 1))
                    for i, (m, _, _, _) in enumerate(ENTITY_SOURCE) if m != "Germany_BU"]
    raw = spark.createDataFrame(mapping_rows, RAW_SCHEMAS["member_mappings"])
    gaps = C.mapping_gaps(canonical.where(F.col("dimension") == "entity"), N.normalize_mapping(raw))
    assert members(gaps, "entity") == ["Germany_BU"]


def test_self_comparison_gives_no_failures(canonical):
    src = canonical.where(F.col("side") == "source")
    mirrored = src.unionByName(src.withColumn("side", F.lit("target")))
    assert C.missing_members(mirrored).count() == 0
    assert C.parent_mismatch(mirrored).count() == 0
    assert C.leaf_flag_mismatch(mirrored).count() == 0
    assert C.level_mismatch(mirrored).count() == 0
    assert C.row_level_differences(mirrored).count() == 0
    assert C.rollup_differences(mirrored).count() == 0
