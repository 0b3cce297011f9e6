"""The value that was in force on a day, from a feed of dated changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_value_in_force(facts: DataFrame, changes: DataFrame, key: str, day: str, changed_at: str,
                       value: str, ties: Sequence[str] = ()) -> DataFrame:
    """``facts`` with the ``value`` of their key's latest change up to the end of ``day``.

    Changes without a key or a time are ignored; of those at the same time the
    greatest in ``ties`` counts, and a null value is in force like any other.
    Facts without a key or a day, or before the first change, get null.

    Changes are cut to the last one per key and day first.  With facts grouped by
    key and day as well, no key has more rows than a small multiple of the days,
    so a very active key needs no splitting.
    """
    latest = (changes.filter(F.col(key).isNotNull() & F.col(changed_at).isNotNull())
              .groupBy(F.col(key), F.to_date(changed_at).alias(day))
              .agg(F.max(F.struct(changed_at, *ties, value)).alias("_change")))
    dated = facts.filter(F.col(key).isNotNull() & F.col(day).isNotNull())
    undated = facts.filter(F.col(key).isNull() | F.col(day).isNull())
    # Within a day the change comes first, so it counts for the facts of that day.
    both = (latest.withColumn("_fact", F.lit(False))
            .unionByName(dated.withColumn("_fact", F.lit(True)), allowMissingColumns=True))
    so_far = Window.partitionBy(key).orderBy(day, "_fact").rowsBetween(Window.unboundedPreceding, 0)
    held = F.last("_change", ignorenulls=True).over(so_far)
    found = both.withColumn(value, held[value]).filter("_fact").select(*facts.columns, value)
    return found.unionByName(undated.withColumn(value, F.lit(None).cast(changes.schema[value].dataType)))
