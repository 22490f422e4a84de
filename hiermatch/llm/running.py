"""Positions and running totals over sorted rows, for groups of any size.

Rows are dealt out by range, so a long group lies in several partitions that follow each other. Each partition
counts for itself; what came before is carried over in a table with at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored

PART = "__part"


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``rows`` with their position (from 1) within ``group``, and the partition they lie in for ``running_totals``."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, *group, *order).withColumn(PART, F.spark_partition_id()))
    return running_totals(dealt, group, order, {name: F.lit(1)})


def running_totals(dealt: DataFrame, group: Sequence[str], order: Sequence[Column | str], totals: dict[str, Column]) -> DataFrame:
    """Add the ``totals`` of each row and all before it in its group; ``dealt`` comes from ``numbered``."""
    within = Window.partitionBy(*group, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(*group, PART).agg(*[F.sum(c).alias(n) for n, c in totals.items()])
    carried = parts.select(*group, PART, *[F.sum(n).over(earlier).alias(f"__before_{n}") for n in totals])
    carried = carried.where(F.col(f"__before_{next(iter(totals))}").isNotNull())
    own = dealt.withColumns({n: F.sum(c).over(within) for n, c in totals.items()}).join(
        F.broadcast(carried), [*group, PART], "left")
    return own.select(*dealt.columns, *[(F.col(n) + F.coalesce(f"__before_{n}", F.lit(0))).alias(n) for n in totals])
