"""Row order of the delivery does not matter: results depend on (file_name, row_ord), not on arrival order."""

from pyspark.sql import functions as F

from hiermatch.operators import checks as C
from hiermatch.operators import normalize as N
from hiermatch.operators import numeric as NU
from hiermatch.sources.tables import read_table

from helpers import assert_same_rows


def test_shuffled_hierarchy_rows_give_same_canonical_rows_and_failures(spark, small_dir):
    raw = read_table(spark, small_dir, "hierarchy_rows")
    shuffled = raw.orderBy(F.rand(11)).repartition(5)
    a, b = N.normalize_hierarchy(raw), N.normalize_hierarchy(shuffled)
    assert_same_rows(a.toPandas(), b.toPandas())
    assert_same_rows(C.parent_mismatch(a).toPandas(), C.parent_mismatch(b).toPandas())
    assert_same_rows(C.rollup_differences(a).toPandas(), C.rollup_differences(b).toPandas())


def test_shuffled_measure_rows_give_same_differences(spark, small_dir):
    raw = read_table(spark, small_dir, "measure_rows")
    shuffled = raw.orderBy(F.rand(3)).repartition(6)
    assert_same_rows(NU.numeric_differences(N.normalize_measures(raw)).toPandas(),
                     NU.numeric_differences(N.normalize_measures(shuffled)).toPandas())


def test_side_against_itself_has_no_numeric_differences(spark, small_dir):
    m = N.normalize_measures(read_table(spark, small_dir, "measure_rows")).where(F.col("side") == "source")
    mirrored = m.unionByName(m.withColumn("side", F.lit("target")))
    assert NU.numeric_differences(mirrored).count() == 0
