"""History of a source from runs of snapshots, kept in a table that may gain columns.

One call continues an existing history by any number of daily snapshots: the
open version of every key takes part as its oldest state, so the new versions
follow from one window over each key's own changes, not from a loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.operators.dedup import keep_first
from viewscope.operators.history import VALID_FROM, VALID_TO, daily_snapshots

IS_DELETED = "is_deleted"


def snapshot_run(feed: DataFrame, key: str, load_col: str, updated_at: str, tie: str, start=None,
                 end=None) -> DataFrame:
    """The snapshots of a change feed from day ``start`` up to ``end`` (exclusive).

    The first day holds every key known by then, the later ones only the keys
    that had rows that day.  ``__day`` is the day of the snapshot.
    """
    days = F.col("__day")
    states = daily_snapshots(feed.filter(F.col(load_col).isNotNull()), key, load_col, updated_at, tie)
    if end is not None:
        states = states.filter(days < F.lit(end).cast("date"))
    if start is None:
        return states
    start = F.lit(start).cast("date")
    first = feed.filter(F.col(load_col) >= start).agg(F.min(load_col)).scalar()
    known = keep_first(states.filter(days <= first), [key], [F.desc("__day")]).withColumn("__day", first)
    return known.unionByName(states.filter(days > first))


def continue_history(history: DataFrame | None, states: DataFrame, key: str, checked: Sequence[str],
                     present: Column, open_end: str = "2099-12-31") -> DataFrame:
    """``history`` carried on by the snapshots ``states`` (see ``snapshot_run``).

    A version opens when a key appears, returns, or differs in a ``checked``
    column (nulls equal).  A key that is no longer ``present`` gets one version
    marked ``is_deleted`` ``'True'`` with its last values, however often it is
    missing again.  A checked column that ``history`` lacks is added to it, null
    in the old versions, and opens a version for every key in the first
    snapshot; one that ``states`` lack stays and is null from then on.  Open
    versions end at ``open_end``.  Snapshots applied before change nothing.
    """
    last = F.lit(open_end).cast("timestamp")
    new = states.withColumn(VALID_FROM, F.col("__day").cast("timestamp")).withColumn("_present", present)
    added = history is not None and not set(checked) <= set(history.columns)
    columns = list(dict.fromkeys([key, *checked, *([c for c in history.columns if c not in (
        IS_DELETED, VALID_FROM, VALID_TO)] if history is not None else [])]))
    for c in columns:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(history.schema[c].dataType))
        if history is not None and c not in history.columns:
            history = history.withColumn(c, F.lit(None).cast(states.schema[c].dataType))
    events = new.select(*columns, VALID_FROM, "_present", F.lit(False).alias("_old"))
    closed = None
    if history is not None:
        is_open = F.col(VALID_TO) == last
        closed = history.filter(~is_open)
        events = events.unionByName(history.filter(is_open).select(
            *columns, VALID_FROM, (F.col(IS_DELETED) == "False").alias("_present"), F.lit(True).alias("_old")))
    by_key = Window.partitionBy(key).orderBy(VALID_FROM, F.desc("_old"))
    before = F.lag(F.struct("_present", *columns)).over(by_key)
    read = events.withColumn("_before", before)
    was_present = F.coalesce(F.col("_before._present"), F.lit(False))
    differs = F.lit(False)
    for c in checked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    if added:
        first = states.agg(F.min("__day")).scalar().cast("timestamp")
        differs = differs | ((F.col(VALID_FROM) == first) & F.col("_before").isNotNull())
    opens = F.col("_old") | F.when(F.col("_present"), ~was_present | differs).otherwise(was_present)
    gone = ~F.col("_present") & ~F.col("_old")
    versions = read.filter(opens).select(
        key, *[F.when(gone, F.col(f"_before.{c}")).otherwise(F.col(c)).alias(c) for c in columns if c != key],
        F.when(F.col("_present"), "False").otherwise("True").alias(IS_DELETED), VALID_FROM)
    ends = F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM))
    versions = versions.withColumn(VALID_TO, F.coalesce(ends, last))
    return versions if closed is None else closed.select(*versions.columns).unionByName(versions)
