"""Bucketed positions equal a plain row_number over the whole group, across many buckets."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hiermatch.operators.positions import ordered_position


def test_positions_match_row_number(spark):
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b"):
        for f in ("f1", "f2", "f3"):
            for r in rnd.sample(range(0, 200), 40):
                rows.append((g, f, r, rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "g string, file_name string, row_ord long, tag string")
    got = ordered_position(df, ["g"], ["file_name"], "row_ord", fine=["tag"], name="pos", bucket_size=7)
    w = Window.partitionBy("g").orderBy("file_name", "row_ord", "tag")
    expected = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_positions_with_ties_in_bucket_column(spark):
    rows = [("s", v, name) for v, name in [(3, "b"), (1, "z"), (3, "a"), (2, "m"), (1, "a"), (9, "q")]]
    df = spark.createDataFrame(rows, "g string, sort_order int, name string")
    got = ordered_position(df, ["g"], [], "sort_order", fine=["name"], name="pos", bucket_size=2)
    order = [(r["sort_order"], r["name"]) for r in got.orderBy("pos").collect()]
    assert order == [(1, "a"), (1, "z"), (2, "m"), (3, "a"), (3, "b"), (9, "q")]
