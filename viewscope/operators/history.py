"""Slowly changing history (type 2): versions with validity ranges.

``snapshot_by_timestamp`` and ``snapshot_by_check`` apply one snapshot of a
source to a history table, as an incremental job would each run.
``history_from_snapshots_*`` build the whole history of a change feed
delivered in daily loads at once: the snapshot seen after each load is a
running maximum, so versions follow from a window over (key, load day)
instead of a loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.operators.dedup import desc_all, keep_first

VALID_FROM, VALID_TO, SCD_ID = "valid_from", "valid_to", "scd_id"


def scd_id(key: str, at: str) -> Column:
    """MD5 of the key and the version start joined by a pipe."""
    return F.md5(F.concat_ws("|", F.coalesce(F.col(key).cast("string"), F.lit("")),
                             F.coalesce(F.col(at).cast("string"), F.lit(""))))


def tombstone_id(key: str, at: str) -> Column:
    """The id of a version that only says that its key had gone."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(at).cast("string"), F.lit("gone")))


def _open_and_closed(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    return history.filter(F.col(VALID_TO).isNull()), history.filter(F.col(VALID_TO).isNotNull())


def _apply(history: DataFrame, source: DataFrame, key: str, changed: Column, new_from: Column, as_of,
           hard_deletes: str, columns: Sequence[str], open_end: str | None) -> DataFrame:
    if open_end is not None:
        # Inside, open versions end at null; outside, at the date that the history uses.
        end = F.lit(open_end).cast("timestamp")
        ended = history.withColumn(VALID_TO, F.nullif(VALID_TO, end))
        state = _apply(ended, source, key, changed, new_from, as_of, hard_deletes, columns, None)
        return state.withColumn(VALID_TO, F.coalesce(VALID_TO, end))
    for field in history.schema:
        if field.name not in (*columns, VALID_FROM, VALID_TO, SCD_ID):
            source = source.withColumn(field.name, F.lit(None).cast(field.dataType))
            columns = [*columns, field.name]
    open_rows, closed = _open_and_closed(history)
    h = open_rows.select(*[F.col(c).alias(f"h_{c}") for c in open_rows.columns])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    j = h.join(s, F.col(f"h_{key}") == F.col(f"s_{key}"), "full")
    has_h, has_s = F.col(f"h_{key}").isNotNull(), F.col(f"s_{key}").isNotNull()
    was_gone = F.coalesce(F.col(f"h_{SCD_ID}") == tombstone_id(f"h_{key}", f"h_{VALID_FROM}"), F.lit(False))
    is_changed = has_h & has_s & (F.coalesce(changed, F.lit(False)) | was_gone)
    as_of_ts = F.lit(None if as_of is None else str(as_of)).cast("timestamp")
    new_from = F.when(was_gone, F.greatest(new_from, as_of_ts)).otherwise(new_from)
    keep_h = j.filter(has_h & ~is_changed & (has_s | was_gone | F.lit(hard_deletes == "ignore")))
    kept = keep_h.select(*[F.col(f"h_{c}").alias(c) for c in open_rows.columns])
    closed_now = j.filter(is_changed).select(
        *[F.col(f"h_{c}").alias(c) for c in open_rows.columns if c != VALID_TO],
        new_from.alias(VALID_TO))
    inserted = j.filter(has_s & (~has_h | is_changed)).select(
        *[F.col(f"s_{c}").alias(c) for c in columns],
        new_from.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))
    out = closed.unionByName(kept).unionByName(closed_now.select(*open_rows.columns))
    if hard_deletes in ("invalidate", "new_record"):
        gone = j.filter(has_h & ~has_s & ~was_gone)
        out = out.unionByName(gone.select(
            *[F.col(f"h_{c}").alias(c) for c in open_rows.columns if c != VALID_TO],
            as_of_ts.alias(VALID_TO)).select(*open_rows.columns))
        if hard_deletes == "new_record":
            tomb = gone.select(*[F.col(f"h_{c}").alias(c) for c in columns],
                               as_of_ts.alias(VALID_FROM),
                               F.lit(None).cast("timestamp").alias(VALID_TO))
            tomb = tomb.withColumn(SCD_ID, tombstone_id(key, VALID_FROM))
            out = out.unionByName(tomb.select(*open_rows.columns))
    inserted = inserted.withColumn(SCD_ID, scd_id(key, VALID_FROM))
    return out.unionByName(inserted.select(*open_rows.columns))


def empty_history(source: DataFrame) -> DataFrame:
    """A history table with no rows, shaped for ``source``."""
    return (source.limit(0)
            .withColumn(VALID_FROM, F.lit(None).cast("timestamp"))
            .withColumn(VALID_TO, F.lit(None).cast("timestamp"))
            .withColumn(SCD_ID, F.lit(None).cast("string")))


def snapshot_by_timestamp(history: DataFrame, source: DataFrame, key: str, updated_at: str,
                          as_of=None, hard_deletes: str = "ignore",
                          open_end: str | None = None) -> DataFrame:
    """Apply one source snapshot (one row per key), detecting change by time.

    A key changed when the open version started before the source's
    ``updated_at``; the open version is closed then and a new one opened.
    A key missing from the source is ignored, closed (``invalidate``), or
    closed with a tombstone version (``new_record``) at ``as_of``.  Open versions
    end at ``open_end``, by default null.
    """
    changed = F.col(f"h_{VALID_FROM}") < F.col(f"s_{updated_at}")
    return _apply(history, source, key, changed, F.col(f"s_{updated_at}").cast("timestamp"),
                  as_of, hard_deletes, source.columns, open_end)


def snapshot_by_check(history: DataFrame, source: DataFrame, key: str,
                      check_cols: Sequence[str] | str, as_of, hard_deletes: str = "ignore",
                      open_end: str | None = None) -> DataFrame:
    """Apply one source snapshot, detecting change in the checked columns.

    Nulls compare equal.  New versions start at ``as_of``.  A checked column
    that the history lacks is added to it and counts as a change.  Open versions
    end at ``open_end``, by default null.
    """
    added = False
    for field in source.schema:
        if field.name not in history.columns:
            history = history.withColumn(field.name, F.lit(None).cast(field.dataType))
            added |= check_cols == "all" or field.name in check_cols
    cols = [c for c in source.columns if c != key] if check_cols == "all" else list(check_cols)
    changed = F.lit(True) if added else None
    for c in cols:
        diff = ~F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
        changed = diff if changed is None else changed | diff
    as_of_ts = F.lit(str(as_of)).cast("timestamp")
    return _apply(history, source, key, changed, as_of_ts, as_of, hard_deletes, source.columns,
                  open_end)


def daily_snapshots(feed: DataFrame, key: str, load_col: str, updated_at: str,
                    tie: str) -> DataFrame:
    """Per (key, load day with rows): the snapshot row seen after that load.

    That is the row with the greatest (``updated_at``, ``tie``) among all
    rows loaded up to that day, nulls lowest.  Rows are first reduced to
    one per (key, day), so a key's window holds at most one row per day.
    """
    cols = feed.columns
    day_best = keep_first(feed.filter(F.col(key).isNotNull()), [key, load_col],
                          desc_all(updated_at, tie))
    packed = F.struct(*[F.col(c).alias(c) for c in [updated_at, tie] + [
        c for c in cols if c not in (updated_at, tie)]])
    running = F.max(packed).over(Window.partitionBy(key).orderBy(load_col)
                                 .rowsBetween(Window.unboundedPreceding, 0))
    snap = day_best.select(F.col(key).alias("__key"), F.col(load_col).alias("__day"),
                           running.alias("__s"))
    return snap.select("__day", *[F.col(f"__s.{c}").alias(c) for c in cols])


def _finish(versions: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).asc_nulls_first())
    return (versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(w))
            .withColumn(SCD_ID, scd_id(key, VALID_FROM)))


def history_from_snapshots_by_timestamp(feed: DataFrame, key: str, load_col: str,
                                        updated_at: str, tie: str) -> DataFrame:
    """Whole timestamp-strategy history of a feed applied load day by load day."""
    snaps = daily_snapshots(feed, key, load_col, updated_at, tie)
    w = Window.partitionBy(key).orderBy("__day")
    prev = F.lag(updated_at).over(w)
    first_time = F.first(updated_at).over(w.rowsBetween(Window.unboundedPreceding, 0))
    is_first = F.row_number().over(w) == 1
    opens = is_first | (F.coalesce(prev < F.col(updated_at), F.lit(False))
                        & first_time.isNotNull())
    versions = (snaps.withColumn("__open", opens).filter("__open")
                .drop("__open", "__day")
                .withColumn(VALID_FROM, F.col(updated_at).cast("timestamp")))
    return _finish(versions, key)


def history_from_snapshots_by_check(feed: DataFrame, key: str, load_col: str,
                                    updated_at: str, tie: str, check_cols: Sequence[str]
                                    ) -> DataFrame:
    """Whole check-strategy history: a version opens on the first load day
    whose snapshot differs (nulls equal) in a checked column."""
    snaps = daily_snapshots(feed, key, load_col, updated_at, tie)
    w = Window.partitionBy(key).orderBy("__day")
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    opens = (F.row_number().over(w) == 1) | changed
    versions = (snaps.withColumn("__open", opens).filter("__open").drop("__open")
                .withColumn(VALID_FROM, F.col("__day").cast("timestamp")).drop("__day"))
    return _finish(versions, key)
