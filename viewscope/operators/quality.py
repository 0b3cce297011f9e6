"""Data-quality checks.

Each ``check_*`` returns the violating rows (or groups) as a DataFrame, so
an empty result means the check passed.  A row whose predicate is null is
not a violation unless stated.  ``by`` is an optional list of grouping
columns; grouped checks look at every group, and a group missing on one
side of a comparison counts as zero rows there.  ``quality_report`` reduces
many checks to one verdict row each.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.functions import strip_space
from viewscope.operators.windows import with_neighbour


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` seen more than once, with ``n_records``."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Distinct non-null values outside ``values``: ``value_field``, ``n_records``."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_not_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Distinct values of ``col`` that are on the list."""
    return df.filter(F.col(col).isin(list(values))).select(col).distinct()


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(
        F.col("__parent_key").isNotNull()).distinct()
    return (df.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__parent_key"), "left_anti"))


def check_relationships_where(df: DataFrame, col: str, parent: DataFrame, field: str,
                              from_condition=None, to_condition=None) -> DataFrame:
    """``check_relationships`` after filtering the child and the parent."""
    child = df.filter(_c(from_condition)) if from_condition is not None else df
    par = parent.filter(_c(to_condition)) if to_condition is not None else parent
    return check_relationships(child, col, par, field)


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the bounds; null is no violation."""
    v = F.col(col)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((v >= F.lit(min_value)) if inclusive else (v > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((v <= F.lit(max_value)) if inclusive else (v < F.lit(max_value)))
    return df.filter(~ok)


def check_expression(df: DataFrame, condition) -> DataFrame:
    """Rows where ``condition`` is false (null is no violation)."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(~cond)


def check_at_least_one(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """The table, or each group, with no non-null ``col``; ``n_records`` = its rows."""
    agg = (df.groupBy(*by) if by else df.groupBy())
    out = agg.agg(F.count(F.col(col)).alias("__filled"),
                  F.count(F.lit(1)).alias("n_records"))
    return out.filter(F.col("__filled") == 0).drop("__filled")


def _counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return (df.groupBy(*by) if by else df.groupBy()).agg(F.count(F.lit(1)).alias(name))


def _paired_counts(df: DataFrame, other: DataFrame, by: Sequence[str]) -> DataFrame:
    a = _counts(df, by, "count_a")
    b = _counts(other, by, "count_b")
    if by:
        cond = [a[c].eqNullSafe(b[c]) for c in by]
        joined = a.join(b, cond, "full").select(
            *[F.coalesce(a[c], b[c]).alias(c) for c in by], "count_a", "count_b")
    else:
        joined = _one_row_pair(a, b)
    return joined.select(*by, F.coalesce("count_a", F.lit(0)).alias("count_a"),
                         F.coalesce("count_b", F.lit(0)).alias("count_b"))


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row count tables side by side through a constant key."""
    a = a.withColumn("__k", F.lit(1))
    b = b.withColumn("__k", F.lit(1))
    return a.join(b, "__k", "full").drop("__k")


def check_equal_rowcount(df: DataFrame, other: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ, with ``diff`` = |count_a - count_b|."""
    return (_paired_counts(df, other, by)
            .withColumn("diff", F.abs(F.col("count_a") - F.col("count_b")))
            .filter(F.col("diff") != 0))


def check_fewer_rows_than(df: DataFrame, other: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``df`` is not strictly smaller than ``other``.

    ``row_count_delta`` is the excess, or 1 when the counts are equal.
    """
    delta = F.col("count_a") - F.col("count_b")
    return (_paired_counts(df, other, by)
            .withColumn("row_count_delta", F.when(delta == 0, F.lit(1)).otherwise(delta))
            .filter(F.col("count_a") >= F.col("count_b")))


def check_cardinality_equality(df: DataFrame, col: str, other: DataFrame,
                               field: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged ``which_diff``."""
    a = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias(col))
         .agg(F.count(F.lit(1)).alias("n_records")))
    b = (other.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias(col))
         .agg(F.count(F.lit(1)).alias("n_records")))
    return (a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), "*")
            .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), "*")))


def check_equality(df: DataFrame, other: DataFrame,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows on one side only (nulls compare equal), tagged ``which_diff``."""
    cols = list(columns) if columns else df.columns
    a = df.select(*cols)
    b = other.select(*cols)
    return (a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def check_not_constant(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-null ``col`` has exactly one distinct value, with it."""
    agg = df.groupBy(*by) if by else df.groupBy()
    return (agg.agg(F.count_distinct(col).alias("__n"), F.max(col).alias(col))
            .filter(F.col("__n") == 1).drop("__n"))


def check_not_empty_string(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Rows whose ``col`` is ``''`` (after stripping white space when ``trim``)."""
    v = strip_space(col) if trim else F.col(col)
    return df.filter(v == "")


def check_not_null_proportion(df: DataFrame, col: str, at_least: float,
                              at_most: float = 1.0, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-null ``col`` is outside [at_least, at_most]."""
    agg = df.groupBy(*by) if by else df.groupBy()
    share = F.try_divide(F.count(F.col(col)).cast("double"), F.count(F.lit(1)).cast("double"))
    return (agg.agg(share.alias("not_null_share"))
            .filter((F.col("not_null_share") < at_least) | (F.col("not_null_share") > at_most)))


_UNITS = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
          "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}


def shift_time(col, unit: str, n: int) -> Column:
    """``col`` moved by ``n`` calendar units (may be negative)."""
    return F.timestamp_add(_UNITS[unit.lower()], F.lit(n), _c(col))


def check_recency(df: DataFrame, col: str, unit: str, n: int,
                  as_of: str | _dt.datetime, date_only: bool = False,
                  by: Sequence[str] = ()) -> DataFrame:
    """Groups whose latest ``col`` is older than ``as_of`` minus ``n`` units."""
    threshold = shift_time(F.lit(str(as_of)).cast("timestamp"), unit, -n)
    if date_only:
        threshold = F.to_date(threshold)
    agg = df.groupBy(*by) if by else df.groupBy()
    latest = F.max(col)
    if date_only:
        latest = F.to_date(latest)
    return agg.agg(latest.alias("most_recent")).filter(F.col("most_recent") < threshold)


def check_sequential(df: DataFrame, col: str, step: int = 1, unit: str | None = None,
                     by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Rows whose ``col`` is not the previous value plus ``step``.

    The previous value is the preceding row in ``col`` order within each
    group; the first row passes.  With ``unit`` the step is a calendar
    interval.  Output: ``by``, ``col`` and ``previous_<col>``.
    """
    prev = f"previous_{col}"
    with_prev = with_neighbour(df.select(*by, col), by, [col], [col], "previous",
                               buckets=buckets)
    if unit:
        expected = shift_time(F.col(prev), unit, step).cast("timestamp")
        ok = F.col(col).cast("timestamp") == expected
    else:
        ok = F.col(col) == F.col(prev) + F.lit(step)
    return with_prev.filter(~ok)


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, by: Sequence[str] = (),
                           gaps: str = "allowed", zero_length: bool = False,
                           open_upper: bool = False, buckets: int | None = None) -> DataFrame:
    """Ranges that are inverted, empty (unless allowed) or badly joined to the next.

    Rows are ordered by (lower, upper) per group.  ``gaps``: ``allowed``
    (upper <= next lower), ``not_allowed`` (upper = next lower) or
    ``required`` (upper < next lower); the last row is exempt from the
    next-row rule.  With ``open_upper`` a null upper bound means "no end";
    otherwise null bounds fail.
    """
    # An open upper bound means "no end", so it sorts after any real bound.
    keyed = df.withColumn("__open_end", F.col(upper).isNull().cast("int") if open_upper
                          else F.lit(0))
    nxt = with_neighbour(keyed, by, [lower, "__open_end", upper], [lower], "next",
                         prefix="__next_", buckets=buckets).drop("__open_end")
    lo, hi, next_lo = F.col(lower), F.col(upper), F.col(f"__next_{lower}")
    is_last = next_lo.isNull()
    hi_open = hi.isNull() & F.lit(open_upper)
    order_ok = F.when(hi_open, F.lit(True)).otherwise((lo <= hi) if zero_length else (lo < hi))
    if gaps == "allowed":
        joint = hi <= next_lo
    elif gaps == "not_allowed":
        joint = hi == next_lo
    elif gaps == "required":
        joint = hi < next_lo
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    joint_ok = F.when(is_last, F.lit(True)).otherwise(F.coalesce(joint, F.lit(False)))
    bounds_ok = lo.isNotNull() & (hi.isNotNull() | (F.lit(open_upper) & is_last))
    good = bounds_ok & F.coalesce(order_ok, F.lit(False)) & joint_ok
    return nxt.filter(~good).drop(f"__next_{lower}")


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples of ``cols`` seen more than once (nulls compare equal), with ``n_records``."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_columns(df: DataFrame, not_null: Sequence[str] = (),
                  unique: Sequence[str] = ()) -> DataFrame:
    """Failure counts for many columns in two passes over the table.

    ``null_failures`` = rows with a null (for ``not_null`` columns);
    ``unique_failures`` = distinct non-null values seen more than once (for
    ``unique`` columns); a column not checked for one of them shows null.
    """
    columns = list(dict.fromkeys([*not_null, *unique]))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]) if not_null \
        else None
    if nulls is not None:
        null_long = nulls.unpivot([], list(not_null), "column_name", "null_failures")
    if unique:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in unique])).alias("kv")).select("kv.*")
        dup = (stacked.filter(F.col("value").isNotNull())
               .groupBy("column_name", "value").count().filter(F.col("count") > 1)
               .groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_failures")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names
    if not_null:
        out = out.join(null_long, "column_name", "left")
    else:
        out = out.withColumn("null_failures", F.lit(None).cast("bigint"))
    if unique:
        out = out.join(dup, "column_name", "left").withColumn(
            "unique_failures",
            F.when(F.col("column_name").isin(list(unique)),
                   F.coalesce("unique_failures", F.lit(0))))
    else:
        out = out.withColumn("unique_failures", F.lit(None).cast("bigint"))
    return out.select("column_name", F.col("null_failures").cast("bigint"),
                      F.col("unique_failures").cast("bigint"))


def source_freshness(df: DataFrame, loaded_at: str, as_of, where=None) -> DataFrame:
    """One row: latest ``loaded_at`` (``max_loaded_at``) and ``snapshotted_at`` = as_of."""
    src = df.filter(_c(where) if not isinstance(where, str) else F.expr(where)) \
        if where is not None else df
    return src.agg(F.max(F.col(loaded_at).cast("timestamp")).alias("max_loaded_at")).select(
        "max_loaded_at", F.lit(str(as_of)).cast("timestamp").alias("snapshotted_at"))


class ContractViolation(ValueError):
    """A table does not meet its declared column contract."""


def contract_problems(df: DataFrame, schema: T.StructType | str,
                      required: Sequence[str] = ()) -> list[str]:
    """Schema differences from a declared contract (column order ignored)."""
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    want = {f.name.lower(): f.dataType for f in declared.fields}
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = [f"missing column {c}" for c in want if c not in have]
    problems += [f"extra column {c}" for c in have if c not in want]
    problems += [f"column {c} is {have[c].simpleString()}, declared {want[c].simpleString()}"
                 for c in want if c in have and have[c] != want[c]]
    return problems


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Nulls per column in one aggregation (a one-row result)."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


@dataclass
class RowCheck:
    """A check whose violations are the rows of one table meeting a condition.

    Row checks over the same table are counted together in one aggregation
    pass by ``quality_report``.  With ``distinct_of`` the failures are the
    distinct values of that column among the violating rows.  With ``where``
    only the rows that meet it are checked.
    """

    name: str
    frame: DataFrame
    condition: Column
    distinct_of: str | None = None
    where: Column | str | None = None

    def fails(self) -> Column:
        if self.where is None:
            return self.condition
        return self.condition & (F.expr(self.where) if isinstance(self.where, str) else self.where)

    def violations(self) -> DataFrame:
        bad = self.frame.filter(self.fails())
        if self.distinct_of:
            return (bad.groupBy(F.col(self.distinct_of).alias("value_field"))
                    .agg(F.count(F.lit(1)).alias("n_records")))
        return bad


@dataclass
class UniqueCheck:
    """A check that no non-null value of ``column`` occurs twice among the rows that meet ``where``.

    ``quality_report`` groups a table by a column once for all such checks of the two.
    """

    name: str
    frame: DataFrame
    column: str
    where: str = "true"

    def violations(self) -> DataFrame:
        return check_unique(self.frame.filter(self.where), self.column)


@dataclass
class RelationCheck:
    """A check that every non-null value of ``column`` occurs in ``parent_column`` of ``parent``.

    ``quality_report`` looks up the values of all tables that refer to one parent together.
    """

    name: str
    frame: DataFrame
    column: str
    parent: DataFrame
    parent_column: str

    def violations(self) -> DataFrame:
        return check_relationships(self.frame, self.column, self.parent, self.parent_column)


def not_null_check(name: str, df: DataFrame, col: str, where: Column | str | None = None) -> RowCheck:
    return RowCheck(name, df, F.col(col).isNull(), where=where)


def accepted_values_check(name: str, df: DataFrame, col: str, values: Iterable,
                          where: Column | str | None = None) -> RowCheck:
    return RowCheck(name, df, F.col(col).isNotNull() & ~F.col(col).isin(list(values)),
                    distinct_of=col, where=where)


def accepted_range_check(name: str, df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True, where: Column | str | None = None) -> RowCheck:
    v = F.col(col)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((v >= F.lit(min_value)) if inclusive else (v > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((v <= F.lit(max_value)) if inclusive else (v < F.lit(max_value)))
    return RowCheck(name, df, ~ok, where=where)


def _row_counts(checks: Sequence[RowCheck]) -> DataFrame:
    """One row with the failures of row checks over one table, in a column each."""
    return checks[0].frame.agg(*[
        (F.count_distinct(F.when(c.fails(), F.col(c.distinct_of))) if c.distinct_of
         else F.count_if(c.fails())).alias(f"c{i}") for i, c in enumerate(checks)])


def _unique_counts(checks: Sequence[UniqueCheck]) -> DataFrame:
    """The same for uniqueness checks of one column: repeated values per condition."""
    column = F.col(checks[0].column)
    per_value = checks[0].frame.filter(column.isNotNull()).groupBy(column).agg(
        *[F.count_if(F.expr(c.where)).alias(f"n{i}") for i, c in enumerate(checks)])
    return per_value.agg(*[F.count_if(F.col(f"n{i}") > 1).alias(f"c{i}") for i in range(len(checks))])


def _relation_counts(checks: Sequence[RelationCheck]) -> DataFrame:
    """The same for tables that refer to one column: rows whose value it lacks.

    Each table shrinks to its values with their counts before they meet the parent.
    """
    values = functools.reduce(DataFrame.unionByName, [
        c.frame.select(F.col(c.column).alias("_value")).filter("_value IS NOT NULL").groupBy("_value")
        .agg(F.count(F.lit(1)).alias("_n")).withColumn("_check", F.lit(i)) for i, c in enumerate(checks)])
    known = checks[0].parent.select(F.col(checks[0].parent_column).alias("_value"))
    return values.join(known, "_value", "left_anti").agg(*[
        F.coalesce(F.sum(F.when(F.col("_check") == i, F.col("_n"))), F.lit(0)).alias(f"c{i}")
        for i in range(len(checks))])


def _check_counts(checks: Sequence) -> DataFrame:
    """(check_name, failures) for every check; those that can share a pass are counted together."""
    shared: dict[tuple, list] = {}
    parts = []
    for check in checks:
        if isinstance(check, RowCheck):
            shared.setdefault((_row_counts, id(check.frame)), []).append(check)
        elif isinstance(check, UniqueCheck):
            shared.setdefault((_unique_counts, id(check.frame), check.column), []).append(check)
        elif isinstance(check, RelationCheck):
            shared.setdefault((_relation_counts, id(check.parent), check.parent_column), []).append(check)
        else:
            name, violations = check
            parts.append(violations.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(name).alias("check_name"), "failures"))
    for (count, *_), group in shared.items():
        pairs = F.array(*[F.struct(F.lit(c.name).alias("check_name"),
                                   F.col(f"c{i}").cast("bigint").alias("failures"))
                          for i, c in enumerate(group)])
        parts.append(count(group).select(F.inline(pairs)))
    return functools.reduce(DataFrame.unionByName, parts)


def quality_report(checks: Sequence, warn_if: str = "!= 0", error_if: str = "!= 0",
                   store_to: str | None = None) -> DataFrame:
    """One verdict row per check: ``failures``, ``should_warn``, ``should_error``.

    ``checks`` holds ``RowCheck``, ``UniqueCheck`` and ``RelationCheck`` objects and
    ``(name, violations)`` pairs.  Checks of one kind over the same table, column
    or parent are counted in a single pass; pairs from their violation rows.  ``warn_if`` and
    ``error_if`` are conditions on ``failures``.  With ``store_to`` the
    violation rows of every failing check are written below that folder,
    one Parquet folder per check, replacing earlier runs; the verdict table
    (one row per check) is read first to pick them.
    """
    by_name = {c[0] if isinstance(c, tuple) else c.name: c for c in checks}
    order = {n: i for i, n in enumerate(by_name)}
    counted = _check_counts(checks)
    report = counted.select("check_name", "failures",
                            F.expr(f"failures {warn_if}").alias("should_warn"),
                            F.expr(f"failures {error_if}").alias("should_error"))
    if store_to:
        spark = report.sparkSession
        rows = sorted(report.collect(), key=lambda r: order[r["check_name"]])
        for row in rows:
            if row["failures"]:
                check = by_name[row["check_name"]]
                frame = check[1] if isinstance(check, tuple) else check.violations()
                frame.write.mode("overwrite").parquet(
                    f"{store_to.rstrip('/')}/{row['check_name']}")
        report = spark.createDataFrame(rows, report.schema)
    return report
