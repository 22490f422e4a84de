"""Distributed 1-based positions ("row numbers") inside large groups.

A plain ``row_number()`` window over (side, dimension) sends a whole hierarchy to one task.
Here the order key ends in an integer column (a line number, a sort order); rows are cut into
buckets of ``bucket_size`` consecutive values of that column, numbered inside each bucket by a
small window, and shifted by the running count of all earlier buckets. The running count is a
window over the per-bucket count table, which has about ``rows / bucket_size`` rows, so no task
ever holds more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = 1 << 16


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stretch(bucket_on: str, bucket_size: int = BUCKET_SIZE) -> Column:
    """The number of the bucket that a row belongs to."""
    return F.floor(F.col(bucket_on) / F.lit(bucket_size))


def ordered_position(df: DataFrame, partition_by: Sequence[str], coarse: Sequence[str],
                     bucket_on: str, fine: Sequence[Column | str] = (), name: str = "position",
                     bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Add ``name`` = 1-based position within ``partition_by`` ordered by coarse, bucket_on, fine.

    ``coarse`` columns must have few distinct values per partition (file or sheet names),
    ``bucket_on`` must be integral, ``fine`` breaks ties inside equal ``bucket_on`` values.
    """
    tagged = df.withColumn("_bucket", stretch(bucket_on, bucket_size))
    keys = [*partition_by, *coarse, "_bucket"]
    numbered = tagged.withColumn("_inner", position_in_stretch(keys, bucket_on, fine))
    return add_earlier_rows(numbered, tagged, partition_by, keys, name).select(*df.columns, name)


def position_in_stretch(keys: Sequence[str], bucket_on: str, fine: Sequence[Column | str] = ()) -> Column:
    """1-based position among the rows that agree in ``keys``, the last of which is the bucket."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(bucket_on).asc_nulls_first(),
                                                                 *[_c(f).asc_nulls_first() for f in fine]))


def add_earlier_rows(numbered: DataFrame, whole: DataFrame, partition_by: Sequence[str], keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: ``_inner`` plus the number of rows of ``whole`` in earlier buckets of the same partition."""
    counts = whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_first() for c in keys if c not in partition_by]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    return numbered.join(offsets, on=cond, how="inner").select(
        *numbered.columns, (F.col("_offset") + F.col("_inner")).cast("long").alias(name))
