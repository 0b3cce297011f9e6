"""Change feeds: what turns one version of a keyed table into the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key whose row differs between two versions with the same columns.

    ``change`` is ``new``, ``removed`` or ``changed``; the other columns are the
    row after the change, for ``removed`` the row before.  Nulls equal nulls, a
    null key is a key like others.
    """
    old = before.select(F.struct(*before.columns).alias("old"))
    new = after.select(F.struct(*before.columns).alias("new"))
    both = old.join(new, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    kind = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
            .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (both.select(kind.alias(CHANGE), F.coalesce("new", "old").alias("row"))
            .filter(F.col(CHANGE).isNotNull()).select(CHANGE, "row.*"))


def apply_changes(before: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The version of the table after a feed of ``table_changes``."""
    touched = feed.select(F.col(key).alias("_key"))
    kept = before.join(touched, before[key].eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(feed.filter(F.col(CHANGE) != "removed").drop(CHANGE))
