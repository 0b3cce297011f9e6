"""Top-1 per key.

``keep_first`` is a ``row_number() = 1`` filter over a window.  Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so a key that
holds a large share of the rows (a shared contract, the null event id) is
cut to one row per map task before it is moved; no group is ever collected
into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def desc_all(*cols) -> list[Column]:
    """Descending order with nulls lowest (last) for each column."""
    return [F.desc_nulls_last(c) if isinstance(c, str) else c.desc_nulls_last()
            for c in cols]


def keep_first(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key in the given order.

    Null key values form one group.  Rows holding nulls are kept.
    """
    w = Window.partitionBy(*_as_cols(keys)).orderBy(*order)
    return (df.withColumn(_RN, F.row_number().over(w))
              .filter(F.col(_RN) == 1)
              .drop(_RN))


def deduplicate(df: DataFrame, partition_by: Sequence, order_by: Sequence) -> DataFrame:
    """First whole row per ``partition_by`` key under ``order_by``.

    ``order_by`` takes Columns (with their direction) or column names
    (ascending).  Every other column is added as a final descending
    tie-break, so the result does not depend on input order.
    """
    order = _as_cols(order_by)
    named = {c for c in partition_by if isinstance(c, str)}
    named |= {c for c in order_by if isinstance(c, str)}
    tail = [c for c in df.columns if c not in named]
    return keep_first(df, partition_by, order + desc_all(*tail))
