"""Neighbour lookups (previous / next row) that scale without one hot task.

A plain ``lag`` over a window with no partition key, or over a key that
holds a third of the table, sorts that whole group in one task.  Here the
order key is first cut into range buckets at approximate quantiles (a
handful of boundary values, computed once), the lookup runs inside each
(group, bucket), and the first (or last) row of each bucket is stitched to
the neighbouring bucket through a small per-bucket summary.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__bucket"
_KEY = "__key"
_POS = "__pos"
# Bytes of a text that take part in the choice of its bucket.
TEXT_BYTES = 6


def _numeric_key(df: DataFrame, col: str) -> Column:
    """A number that never falls while ``col`` rises; null for null.

    Texts are read as a number from the bytes after their common prefix.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return F.col(col).cast("double")
    if isinstance(dtype, T.StringType):
        low, high = df.agg(F.min(col), F.max(col)).first()
        shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
        rest = F.hex(F.substring(F.col(col).cast("binary"), shared + 1, TEXT_BYTES))
        return F.conv(F.rpad(rest, 2 * TEXT_BYTES, "0"), 16, 10).cast("double")
    raise TypeError(f"cannot order by column {col} of type {dtype.simpleString()}")


def add_range_bucket(df: DataFrame, col: str, buckets: int | None = None) -> DataFrame:
    """Add ``__bucket``: the range bucket of ``col`` at approximate quantiles.

    Equal values always share a bucket, and buckets follow the value order.
    The boundaries only balance work, never decide results, so an approximate
    quantile sketch is enough.  There are as many ``buckets`` as shuffle
    partitions unless their number is given.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets == 1:
        return df.withColumn(_BUCKET, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn(_KEY, _numeric_key(df, col))
    bounds = sorted(b for b in set(keyed.approxQuantile(_KEY, probs, 0.5 / buckets))
                    if math.isfinite(b))
    if not bounds:
        return keyed.drop(_KEY).withColumn(_BUCKET, F.lit(0))
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=_KEY, outputCol=_BUCKET,
                     handleInvalid="keep")
    return (cut.transform(keyed)
            .withColumn(_BUCKET, F.when(F.col(_KEY).isNotNull(), F.col(_BUCKET).cast("int")))
            .drop(_KEY))


def with_neighbour(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   values: Sequence[str], direction: str = "previous",
                   prefix: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add the previous (``lag``) or next (``lead``) row's ``values``.

    Rows are ordered by ``order`` (ascending, nulls first) within each ``by``
    group.  New columns are named ``<prefix><value>``; the prefix defaults to
    ``previous_`` or ``next_``.
    """
    by = list(by)
    order = list(order)
    prefix = prefix if prefix is not None else f"{direction}_"
    nulls_safe = [F.col(c).asc_nulls_first() for c in order]
    bucketed = add_range_bucket(df, order[0], buckets)
    inner = Window.partitionBy(*by, _BUCKET).orderBy(*nulls_safe)
    fn = F.lag if direction == "previous" else F.lead
    out = bucketed
    for v in values:
        out = out.withColumn(prefix + v, fn(v).over(inner))
    # The edge row is taken from the same ascending window as lag/lead, so
    # rows with equal order values can never disagree about which is last.
    position = F.row_number().over(inner)
    edge_rank = (position if direction == "previous"
                 else F.count(F.lit(1)).over(Window.partitionBy(*by, _BUCKET)) - position + 1)
    out = out.withColumn(_POS, edge_rank)
    # Per (group, bucket): the last row (for "previous") or first row (for
    # "next"), then shifted by one bucket within the group.
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    edge = F.max(packed) if direction == "previous" else F.min(packed)
    summary = bucketed.groupBy(*by, _BUCKET).agg(edge.alias("__edge"))
    bucket_w = Window.partitionBy(*by).orderBy(F.col(_BUCKET).asc_nulls_first())
    shift = F.lag if direction == "previous" else F.lead
    summary = summary.withColumn("__other", shift("__edge").over(bucket_w)).drop("__edge")
    cond = [out[c].eqNullSafe(summary[c]) for c in by] + [out[_BUCKET].eqNullSafe(summary[_BUCKET])]
    joined = out.join(summary, cond, "left")
    for c in by + [_BUCKET]:
        joined = joined.drop(summary[c])
    for i, v in enumerate(values):
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col(_POS) == 1, F.col(f"__other.v{i}")).otherwise(F.col(prefix + v)))
    added = [prefix + v for v in values if prefix + v not in df.columns]
    return joined.select(*df.columns, *added)


def running_max(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over each row and all rows before it.

    Rows are ordered by ``order`` within each ``by`` group.  The running
    maximum is computed inside range buckets of the first order column, and
    each bucket starts from the maximum of the buckets before it (a small
    per-bucket summary), so a very large group is spread over many tasks.
    """
    by, order = list(by), list(order)
    bucketed = add_range_bucket(df, order[0], buckets)
    inner = (Window.partitionBy(*by, _BUCKET)
             .orderBy(*[F.col(c).asc_nulls_first() for c in order])
             .rowsBetween(Window.unboundedPreceding, 0))
    out = bucketed.withColumn("__inner", F.max(value).over(inner))
    summary = bucketed.groupBy(*by, _BUCKET).agg(F.max(value).alias("__bmax"))
    before = (Window.partitionBy(*by).orderBy(F.col(_BUCKET).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("__prior", F.max("__bmax").over(before)).drop("__bmax")
    cond = [out[c].eqNullSafe(summary[c]) for c in by] + [out[_BUCKET].eqNullSafe(summary[_BUCKET])]
    joined = out.join(summary, cond, "left")
    for c in by + [_BUCKET]:
        joined = joined.drop(summary[c])
    joined = joined.withColumn(name, F.greatest("__inner", "__prior"))
    return joined.select(*df.columns, name)
