"""Positions in a global order, without bringing the rows to one task.

Rows are range-partitioned and sorted, each notes its partition and its row
number there, and a small table of partition sizes turns both into global
positions.  The ordered rows are stored first, because a repeated range
partitioning may cut at other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.session import store

#: ``monotonically_increasing_id`` keeps the partition above these bits.
ROW_BITS = 33


def store_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order``; adds ``part`` and ``row`` (0-based in its part)."""
    place = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return store(ordered.select("*", F.shiftright(place, ROW_BITS).cast("int").alias("part"),
                                place.bitwiseAND((1 << ROW_BITS) - 1).alias("row")), name)


def with_positions(ordered: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Add the 0-based position ``name`` of each row among the rows of its group.

    ``ordered`` comes from ``store_in_order`` with ``groups`` (which hold no
    nulls) leading its order, so a group of any size covers a run of parts.
    Without groups the position is that among all rows.
    """
    parts = ordered.groupBy(*groups, "part").agg(F.count(F.lit(1)).alias("_rows"),
                                                 F.min("row").alias("_first"))
    before = (Window.partitionBy(*groups).orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*groups, "part", (F.coalesce(F.sum("_rows").over(before), F.lit(0))
                                            - F.col("_first")).alias("_start"))
    return (ordered.join(starts, [*groups, "part"])
            .withColumn(name, F.col("_start") + F.col("row")).drop("_start", "part", "row"))
