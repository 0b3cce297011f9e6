"""Incremental loads: compute the next state of a table from a batch.

Parquet tables take no row-level updates, so every operator returns the
next table state as a DataFrame; ``overwrite_partitions_on_disk`` and
``reload_slices_on_disk`` rewrite only the affected partition folders of a
partitioned Parquet table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.operators.dedup import keep_first


class DuplicateKeyError(ValueError):
    """A merge batch holds the same key more than once."""


class SchemaChangeError(ValueError):
    """A batch's columns differ from the target's and the mode is ``fail``."""


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target plus the batch, projected onto the target's columns."""
    return target.unionByName(batch.select(*target.columns))


def _key_list(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _all_present(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return cond


def merge_upsert(target: DataFrame, batch: DataFrame, key=None,
                 update_columns: Sequence[str] | None = None,
                 exclude_columns: Sequence[str] | None = None,
                 predicates: Sequence[Column] = (), check_duplicates: bool = True
                 ) -> DataFrame:
    """Update target rows whose key matches a batch row; insert the rest.

    No key means append.  Null keys never match, so such batch rows are
    inserted.  Only ``update_columns`` (or all but ``exclude_columns``) are
    updated on a match.  ``predicates`` further restrict which target rows
    can match.  A batch holding a key twice is rejected.
    """
    if not key:
        return append_rows(target, batch)
    if update_columns and exclude_columns:
        raise ValueError("update_columns and exclude_columns cannot be combined")
    keys = _key_list(key)
    if check_duplicates:
        dups = (batch.filter(_all_present(keys))
                .groupBy(*keys).count().filter(F.col("count") > 1))
        if not dups.isEmpty():
            raise DuplicateKeyError(f"merge batch holds duplicate keys for {keys}")
    cols = target.columns
    if update_columns:
        updated = set(update_columns)
    else:
        updated = set(cols) - set(exclude_columns or [])
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols]).withColumn("__t", F.lit(True))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in cols]).withColumn("__b", F.lit(True))
    cond = None
    for k in keys:
        part = F.col(f"t_{k}") == F.col(f"b_{k}")
        cond = part if cond is None else cond & part
    for p in predicates:
        cond = cond & p
    joined = t.join(b, cond, "full")
    both = F.col("__t").isNotNull() & F.col("__b").isNotNull()
    out = []
    for c in cols:
        val = (F.when(both, F.col(f"b_{c}") if c in updated else F.col(f"t_{c}"))
               .when(F.col("__b").isNotNull(), F.col(f"b_{c}"))
               .otherwise(F.col(f"t_{c}")))
        out.append(val.alias(c))
    return joined.select(*out)


def collapse_batches(batches: DataFrame, key, batch_col: str,
                     within_order: Sequence[Column]) -> DataFrame:
    """The net effect of upserting ordered batches one after another.

    Each batch keeps one row per key (``within_order`` decides, null keys
    forming one group per batch); then each non-null key keeps its row from
    the last batch that held it, and every batch's null-key row stays (null
    keys never match, so each was inserted).
    """
    keys = _key_list(key)
    per_batch = keep_first(batches, [batch_col, *keys], list(within_order))
    not_null = _all_present(keys)
    latest = keep_first(per_batch.filter(not_null), keys, [F.col(batch_col).desc()])
    return latest.unionByName(per_batch.filter(~not_null))


def delete_insert(target: DataFrame, batch: DataFrame, key,
                  predicates: Sequence[Column] = ()) -> DataFrame:
    """Drop target rows whose key appears in the batch, then add the whole batch.

    With ``predicates`` a row is dropped only if every one of them is true.
    """
    keys = _key_list(key)
    batch_keys = batch.select(*keys).filter(_all_present(keys)).distinct()
    cond = [target[k] == batch_keys[k] for k in keys]
    kept = target.join(batch_keys, cond, "left_anti")
    if predicates:
        dropped = functools.reduce(lambda a, b: a & b, predicates)
        kept = kept.unionByName(target.join(batch_keys, cond, "left_semi")
                                .filter(~F.coalesce(dropped, F.lit(False))))
    return kept.unionByName(batch.select(*target.columns))


def overwrite_partitions(target: DataFrame, batch: DataFrame, partition: str,
                         partitions: Sequence | None = None) -> DataFrame:
    """Replace whole partitions of ``target`` with the batch.

    Replaced partitions are ``partitions`` when given (a listed partition
    with no batch rows ends empty), else the non-null values present in the
    batch.  Every batch row is inserted.
    """
    if partitions is not None:
        kept = target.filter(~F.col(partition).isin(list(partitions))
                             | F.col(partition).isNull())
    else:
        present = batch.select(partition).filter(F.col(partition).isNotNull()).distinct()
        kept = target.join(present, target[partition] == present[partition], "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling step has written, if it is there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


#: Characters that stand as ``%`` and two hexadecimal digits in the names of partition folders.
ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def _partition_folder(path: str, partition: str, value) -> str:
    """The folder of one partition; Spark escapes characters such as ``:`` in its name."""
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else _escaped(str(value))
    return f"{path.rstrip('/')}/{_escaped(partition)}={text}"


def _escaped(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if c in ESCAPED or ord(c) < 32 else c for c in text)


def write_partitioned(df: DataFrame, path: str, partition: str, mode: str = "overwrite",
                      cluster: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``partition`` with few, balanced files.

    Rows are range-partitioned on the partition column plus ``cluster``
    columns before writing: each task writes a contiguous range (few files
    per partition), and a partition value holding many rows is still split
    over several tasks by the cluster columns.
    """
    keys = [partition, *cluster]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode(mode).partitionBy(partition).parquet(path))


def overwrite_partitions_on_disk(batch: DataFrame, path: str, partition: str,
                                 partitions: Sequence | None = None,
                                 cluster: Sequence[str] = ()) -> None:
    """Rewrite only the partition folders the batch replaces.

    Dynamic partition overwrite replaces the partitions present in the batch.
    With ``partitions`` listed, only those are replaced: batch rows of others
    are appended last, so a run that failed before can be repeated, and a listed
    partition with no batch rows is removed.  Others keep their files.  The table at ``path`` must be one the caller's job
    wrote.
    """
    spark = batch.sparkSession
    replaced = batch
    if partitions is not None:
        listed = F.coalesce(F.col(partition).isin([p for p in partitions if p is not None]),
                            F.lit(None in partitions))
        replaced = batch.filter(listed)
        held = {r[0] for r in replaced.select(F.col(partition).cast("string")).distinct().collect()}
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(replaced, path, partition, mode="overwrite", cluster=cluster)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if partitions is not None:
        for value in {None if p is None else str(p) for p in partitions} - held:
            remove_folder(spark, _partition_folder(path, partition, value))
        others = batch.filter(~listed)
        if not others.isEmpty():
            write_partitioned(others, path, partition, mode="append", cluster=cluster)


def microbatch_slices(start: str, end: str, grain: str = "day") -> list[tuple[str, str]]:
    """Consecutive [from, to) slices of one grain between two dates."""
    import datetime as dt
    a = dt.date.fromisoformat(start[:10])
    b = dt.date.fromisoformat(end[:10])
    step = {"day": 1, "week": 7}[grain]
    out = []
    while a < b:
        nxt = min(a + dt.timedelta(days=step), b)
        out.append((a.isoformat(), nxt.isoformat()))
        a = nxt
    return out


def microbatch_load(target: DataFrame, source: DataFrame, event_time: str, start: str,
                    end: str, grain: str = "day", partition_grain: str | None = None) -> DataFrame:
    """Reload the time slices in [start, end): target rows outside, source rows inside.

    A target partitioned by time names its ``partition_grain``; slices of
    another size would replace parts of partitions and are refused.
    """
    if partition_grain not in (None, grain):
        raise ValueError(f"slices of one {grain} do not fit partitions of one {partition_grain}")
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    inside = (F.col(event_time) >= lo) & (F.col(event_time) < hi)
    kept = target.filter(~inside | F.col(event_time).isNull())
    return kept.unionByName(source.filter(inside).select(*target.columns))


def reload_slices_on_disk(rows: Callable[[str, str], DataFrame], path: str, partition: str, start: str,
                          end: str, grain: str = "day", partition_grain: str = "day",
                          at_once: int = 4) -> None:
    """Load a table partitioned by time slice by slice, ``at_once`` slices side by side.

    ``rows(first, last)`` gives the rows from ``first`` up to ``last``, without the
    partition column.  Each slice replaces its own partition and no other, so a
    reload that stopped can start again at any slice.  Slices of another size than
    the partitions would replace parts of them and are refused.  The table at
    ``path`` must be one the caller's job wrote.
    """
    if partition_grain != grain:
        raise ValueError(f"slices of one {grain} do not fit partitions of one {partition_grain}")

    def load(period: tuple[str, str]) -> None:
        folder = _partition_folder(path, partition, period[0])
        rows(*period).write.mode("overwrite").parquet(folder)

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        list(pool.map(load, microbatch_slices(start, end, grain)))


def rows_after_max_partition(target: DataFrame, source: DataFrame, col: str) -> DataFrame:
    """Source rows newer than the target's greatest non-null ``col``.

    On a first load (no value in the target) every source row qualifies.
    The maximum is a scalar subquery, planned with the query.
    """
    latest = target.agg(F.max(col)).scalar()
    return source.filter(latest.isNull() | (F.col(col) > latest))


def reconcile_schema(target: DataFrame, batch: DataFrame, mode: str = "ignore") -> tuple[
        DataFrame, DataFrame]:
    """Align a batch and its target after a schema change.

    Returns (target, batch) with equal columns.  ``ignore`` keeps the
    target's columns; ``fail`` raises on any difference;
    ``append_new_columns`` adds the batch's new columns (null in old rows);
    ``sync_all_columns`` takes the batch's columns and types, dropping the
    others.
    """
    t_types = {f.name: f.dataType for f in target.schema.fields}
    b_types = {f.name: f.dataType for f in batch.schema.fields}
    if mode == "fail":
        if t_types != b_types:
            raise SchemaChangeError(
                f"columns differ: target {sorted(t_types)} batch {sorted(b_types)}")
        return target, batch.select(*target.columns)
    if mode == "ignore":
        cols = list(target.columns)
        types = t_types
    elif mode == "append_new_columns":
        cols = list(target.columns) + [c for c in batch.columns if c not in t_types]
        types = {**b_types, **t_types}
    elif mode == "sync_all_columns":
        cols = list(batch.columns)
        types = b_types
    else:
        raise ValueError(f"unknown mode {mode}")

    def align(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(*[(F.col(c).cast(types[c]) if c in have
                            else F.lit(None).cast(types[c])).alias(c) for c in cols])
    return align(target), align(batch)
