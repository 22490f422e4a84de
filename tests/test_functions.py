"""Scalar text rules: cleanup, flags, snake case, data-like detection, numbers."""

import pytest
from pyspark.sql import functions as F

from hiermatch.functions import text as T


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,expected", [
    ("  Name ", "Name"), ("", None), ("  ", None), ("nan", None), ("NULL", None), ("None", None),
    ("N/A", "N/A"), ("__ROOT__", "__ROOT__"), (" x　", "x"), (None, None)])
def test_clean_text(spark, value, expected):
    assert _one(spark, T.clean_text, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("Y", True), (" yes ", True), ("TRUE", True), ("t", True), ("1", True), ("1.0", False), ("no", False),
    ("0", False), ("", False), (None, False)])
def test_flag_value(spark, value, expected):
    assert _one(spark, T.flag_value, value) is expected


@pytest.mark.parametrize("value,expected", [
    ("Level 1 (Entity)", "level_1_entity"), ("Zürich Ops", "z_rich_ops"), ("__a__b__", "a_b"), ("!!", "")])
def test_snake_case(spark, value, expected):
    assert _one(spark, T.snake_case, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("123", True), ("12.5", True), ("2025-01-31", True), ("2025-01", True), ("2025-01-31 10:11:12", True),
    ("AB-12", True), ("CC_0001", True), ("co-12", False), ("Entity", False), ("١٢٣", True), ("ABCDEFG12", False)])
def test_data_like(spark, value, expected):
    assert _one(spark, T.data_like, value) is expected


@pytest.mark.parametrize("value,expected", [("3", 3), ("3.0", 3), ("2.7", 2), ("-2.7", -2), ("n/a", None),
                                            ("", None), ("1e12", None)])
def test_truncated_int(spark, value, expected):
    assert _one(spark, T.truncated_int, value) == expected
