"""Reshaping and enrichment of whole tables, built from Column expressions."""

from __future__ import annotations

import datetime as _dt
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.functions import strict_date, strip_space, surrogate_key
from viewscope.functions.text import blank_to_null as _blank


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_surrogate_key(df: DataFrame, cols: Sequence[str], name: str = "surrogate_key",
                      null_as_empty: bool = False) -> DataFrame:
    """Add an MD5 key of ``cols`` joined by ``-`` (nulls hash a fixed token)."""
    return df.withColumn(name, surrogate_key(*cols, null_as_empty=null_as_empty))


def slugify(text: str) -> str:
    """Lower case, spaces and dashes to ``_``, other symbols dropped."""
    s = re.sub(r"[ -]+", "_", str(text).lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return "_" + s if s[:1].isdigit() else s


def pivot_values(df: DataFrame, by: Sequence[str], col: str, values: Sequence,
                 agg: str = "sum", cmp: str = "=", then=1, otherwise=0,
                 distinct: bool = False, prefix: str = "", suffix: str = "",
                 slug: bool = True, names: Sequence[str] | None = None) -> DataFrame:
    """One conditional aggregate per listed value of ``col``, grouped by ``by``.

    ``then`` is a literal or a Column (for example the measure to sum);
    absent cells give ``otherwise`` rather than null.  Aggregation is partial
    before the shuffle, so a hot group costs one row per map task.
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count, "avg": F.avg}[agg]
    then_col = then if isinstance(then, Column) else F.lit(then)
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    aggs = []
    for i, v in enumerate(values):
        cond = COMPARISONS[cmp](F.col(col), F.lit(v))
        expr = F.when(cond, then_col).otherwise(other)
        label = names[i] if names else prefix + (slugify(v) if slug else str(v)) + suffix
        aggs.append((F.count_distinct(expr) if distinct else fn(expr)).alias(label))
    return df.groupBy(*by).agg(*aggs)


def unpivot_columns(df: DataFrame, keep: Sequence[str], remove: Sequence[str] = (),
                    cast_to: str = "string", field_name: str = "field_name",
                    value_name: str = "value") -> DataFrame:
    """Turn every column not in ``keep`` or ``remove`` into (field, value) rows.

    Values are cast to ``cast_to``; null values are kept as rows.
    """
    drop = {c.lower() for c in remove} | {c.lower() for c in keep}
    melt = [c for c in df.columns if c.lower() not in drop]
    typed = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in melt])
    return typed.unpivot(list(keep), melt, field_name, value_name)


def union_relations(relations: Mapping[str, DataFrame], include: Sequence[str] = (),
                    exclude: Sequence[str] = (), source_column: str = "_source_relation",
                    where: str | Column | None = None,
                    overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Stack relations by column name, tagging each row's source.

    Missing columns are null; a column has the type that ``overrides`` names for
    it, else the first one seen, and every relation is cast to it.  ``include``,
    ``exclude`` and ``overrides`` ignore case; the first two cannot be combined.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    declared = {c.lower(): t for c, t in (overrides or {}).items()}
    for rel in relations.values():
        for f in rel.schema.fields:
            k = f.name.lower()
            if (inc and k not in inc) or k in exc:
                continue
            if k not in types:
                types[k] = declared.get(k, f.dataType)
                order.append(f.name)
    out = None
    for name, rel in relations.items():
        present = {c.lower(): c for c in rel.columns}
        cols = [F.lit(name).alias(source_column)]
        for c in order:
            src = present.get(c.lower())
            val = F.col(f"`{src}`") if src else F.lit(None)
            cols.append(val.cast(types[c.lower()]).alias(c))
        part = rel.select(*cols)
        out = part if out is None else out.unionByName(part)
    if where is not None:
        out = out.filter(F.expr(where) if isinstance(where, str) else where)
    return out


def _like(pattern: str) -> re.Pattern:
    """A case-insensitive LIKE pattern as a regular expression."""
    return re.compile(re.escape(pattern).replace("%", ".*").replace("_", "."), re.IGNORECASE)


def union_by_pattern(spark: SparkSession, table_like: str, database_like: str | None = None,
                     exclude: str = "", source_column: str = "_source_relation") -> DataFrame:
    """Stack every catalog table whose name matches a LIKE pattern (case-insensitive).

    ``database_like`` is such a pattern for the tables' databases; without it
    the current database is searched.  ``exclude`` leaves out matching tables.
    """
    databases = ([None] if database_like is None else
                 sorted(d.name for d in spark.catalog.listDatabases()
                        if _like(database_like).fullmatch(d.name)))
    names = [f"{d}.{t.name}" if d else t.name for d in databases
             for t in sorted(spark.catalog.listTables(d), key=lambda t: t.name)
             if _like(table_like).fullmatch(t.name) and not _like(exclude).fullmatch(t.name)
             and not (d and t.isTemporary)]
    if not names:
        raise ValueError(f"no table matches {table_like!r}")
    return union_relations({n: spark.table(n) for n in names}, source_column=source_column)


def select_star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "",
                suffix: str = "") -> DataFrame:
    """All columns but ``exclude`` (ignoring case), renamed with prefix/suffix."""
    exc = {c.lower() for c in exclude}
    return df.select(*[F.col(f"`{c}`").alias(prefix + c + suffix)
                       for c in df.columns if c.lower() not in exc])


def column_values(df: DataFrame, col: str, limit: int | None = None,
                  where: str | Column | None = None, value_name: str | None = None
                  ) -> DataFrame:
    """Distinct values of ``col`` with ``n_records`` and a dense frequency ``rank``.

    ``rank`` = 1 + the number of distinct counts greater than the value's
    own.  The ranking runs over the distinct counts only: n rows can have at
    most about sqrt(2n) different counts, so that step stays small however
    many distinct values there are.  ``limit`` keeps the top values.
    """
    src = df if where is None else df.filter(F.expr(where) if isinstance(where, str) else where)
    name = value_name or col
    freq = src.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n_records"))
    levels = freq.select("n_records").distinct()
    ranked = levels.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc("n_records"))).cast("int"))
    out = freq.join(ranked, "n_records").select(name, "n_records", "rank")
    if limit:
        out = out.orderBy(F.desc("n_records"), F.asc(name)).limit(limit)
    return out


MONTHS = {"month": 1, "quarter": 3, "year": 12}
DAYS = {"day": 1, "week": 7}


def date_spine(spark: SparkSession, unit: str, start, end) -> DataFrame:
    """One row per period from ``start`` up to ``end`` (excluded), column ``date_<unit>``.

    Units are hour (timestamps), day, week, month, quarter and year (dates).
    """
    unit = unit.lower()
    name = f"date_{unit}"
    if unit == "hour":
        first, last = (_dt.datetime.fromisoformat(str(d)) for d in (start, end))
        hours = -(-(last - first) // _dt.timedelta(hours=1))
        step = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(str(first)).cast("timestamp"))
        return spark.range(max(hours, 0)).select(step.alias(name))
    first, last = (_dt.date.fromisoformat(str(d)[:10]) for d in (start, end))
    if unit in DAYS:
        n = -(-(last - first).days // DAYS[unit])
        step = F.date_add(F.lit(first), (F.col("id") * DAYS[unit]).cast("int"))
    elif unit in MONTHS:
        n = ((last.year - first.year) * 12 + last.month - first.month) // MONTHS[unit] + 1
        step = F.add_months(F.lit(first), (F.col("id") * MONTHS[unit]).cast("int"))
    else:
        raise ValueError(f"unsupported unit {unit}")
    return spark.range(max(n, 0)).select(step.alias(name)).filter(F.col(name) < F.lit(last))


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """The integers 1..n as ``generated_number``; n must be positive."""
    if n <= 0:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every ``''`` in a string column becomes null; nothing is trimmed."""
    return df.select(*[_blank(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def add_safe_measures(df: DataFrame, sums: Mapping[str, Sequence[str]] | None = None,
                      differences: Mapping[str, tuple[str, str]] | None = None,
                      ratios: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add sums and differences with null as 0, and ratios null on a zero denominator."""
    out = df
    for name, cols in (sums or {}).items():
        total = None
        for c in cols:
            term = F.coalesce(_c(c), F.lit(0))
            total = term if total is None else total + term
        out = out.withColumn(name, total)
    for name, (a, b) in (differences or {}).items():
        out = out.withColumn(name, F.coalesce(_c(a), F.lit(0)) - F.coalesce(_c(b), F.lit(0)))
    for name, (num, den) in (ratios or {}).items():
        out = out.withColumn(name, F.try_divide(_c(num).cast("double"),
                                                F.nullif(_c(den).cast("double"), F.lit(0.0))))
    return out


def histogram(df: DataFrame, col: str, lo: float, hi: float, n: int) -> DataFrame:
    """Equal-width buckets of ``col``: 0 below ``lo``, n + 1 from ``hi`` up, with counts."""
    b = F.width_bucket(F.col(col), F.lit(lo), F.lit(hi), F.lit(n))
    return (df.filter(F.col(col).isNotNull())
            .groupBy(b.cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_records")))


EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def add_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                 unit: str = "mi", name: str = "distance") -> DataFrame:
    """Great-circle (haversine) distance, in miles or kilometres."""
    rad = F.radians
    dlat = rad(_c(lat2)) - rad(_c(lat1))
    dlon = rad(_c(lon2)) - rad(_c(lon1))
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(rad(_c(lat1))) * F.cos(rad(_c(lat2))) * F.pow(F.sin(dlon / 2), 2))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return df.withColumn(name, miles * KM_PER_MILE if unit == "km" else miles)


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


#: Comparisons that a pivot may use.
COMPARISONS = {"=": operator.eq, "==": operator.eq, "!=": operator.ne, "<>": operator.ne,
               "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def url_host(url) -> Column:
    """Host (with port) after an optional scheme, up to ``/``, ``?`` or ``#``."""
    return F.regexp_extract(F.regexp_replace(_c(url), _SCHEME, ""), r"^([^/?#]*)", 1)


def url_path(url) -> Column:
    """Path after the host without the leading ``/`` and without the query.

    A ``#fragment`` stays when no ``?`` precedes it; a URL without ``/``
    after the host gives the host itself.
    """
    host = url_host(url)
    place = F.split_part(F.regexp_replace(_c(url), _SCHEME, ""), F.lit("?"), F.lit(1))
    slash = F.substring(place, F.length(host) + 1, F.lit(1)) == "/"
    return F.when(slash, F.substring(place, F.length(host) + 2, F.length(place))).otherwise(host)


def url_parameter(url, param: str) -> Column:
    """Value after ``<param>=`` up to the next ``&``, undecoded; null if absent."""
    at = F.instr(_c(url), f"{param}=")
    after = F.substring(_c(url), at + len(param) + 1, F.length(_c(url)))
    return F.when(at > 0, F.split_part(after, F.lit("&"), F.lit(1)))


def add_url_parts(df: DataFrame, col: str, params: Sequence[str] = (),
                  prefix: str = "") -> DataFrame:
    """Add ``host``, ``path`` and one column per named query parameter."""
    out = df.withColumn(prefix + "host", url_host(col)).withColumn(prefix + "path", url_path(col))
    for p in params:
        out = out.withColumn(prefix + slugify(p), url_parameter(col, p))
    return out


def period_start(ts, unit: str, week_start: str = "sunday") -> Column:
    """Start of the period holding ``ts``; weeks start on ``week_start``."""
    unit = unit.lower()
    if unit == "week":
        first = {"sunday": 1, "monday": 2}[week_start.lower()]
        day = F.to_date(_c(ts))
        offset = (F.dayofweek(day) - F.lit(first) + 7) % 7
        return F.date_sub(day, offset.cast("int")).cast("timestamp")
    return F.date_trunc(unit, _c(ts))


def add_calendar_columns(df: DataFrame, col: str, unit: str, since=None, shift: int = 0,
                         week_start: str = "sunday", names: Mapping[str, str] | None = None
                         ) -> DataFrame:
    """Add period start, period end (a date), shifted time and periods elapsed.

    Periods elapsed count boundaries crossed since ``since``: both sides are
    truncated to their period start first.
    """
    from viewscope.operators.quality import shift_time
    nm = {"start": f"{col}_{unit}_start", "end": f"{col}_{unit}_end",
          "shifted": f"{col}_shifted", "since": f"{unit}s_since", **(names or {})}
    start = period_start(col, unit, week_start)
    if unit == "week":
        end = F.date_add(F.to_date(start), 6)
    elif unit == "day":
        end = F.to_date(start)
    else:
        end = F.date_sub(F.to_date(shift_time(start, unit, 1)), 1)
    out = df.withColumn(nm["start"], start).withColumn(nm["end"], end)
    out = out.withColumn(nm["shifted"], shift_time(col, unit, shift))
    if since is not None:
        base = period_start(F.lit(str(since)).cast("timestamp"), unit, week_start)
        if unit == "week":
            diff = F.floor(F.datediff(F.to_date(start), F.to_date(base)) / 7)
        elif unit == "day":
            diff = F.datediff(F.to_date(start), F.to_date(base))
        elif unit in ("month", "quarter", "year"):
            months = F.months_between(F.to_date(start), F.to_date(base)).cast("bigint")
            diff = months // {"month": 1, "quarter": 3, "year": 12}[unit]
        else:
            diff = F.timestamp_diff(unit.upper(), base, start)
        out = out.withColumn(nm["since"], diff.cast("bigint"))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Retype columns; with ``safe`` a bad value becomes null instead of failing.

    A type ``date:yyyy-MM-dd`` parses text strictly in that form; arrays
    are cast per element.
    """
    cols = []
    for f in df.schema.fields:
        want = types.get(f.name)
        if want is None:
            cols.append(F.col(f"`{f.name}`"))
        elif want == "date:yyyy-MM-dd":
            cols.append(strict_date(f.name).alias(f.name))
        else:
            c = F.col(f"`{f.name}`")
            cols.append((c.try_cast(want) if safe else c.cast(want)).alias(f.name))
    return df.select(*cols)


def rollup_lists(df: DataFrame, by: Sequence[str], col: str, sep: str = ",",
                 order_by: Sequence[Column] | None = None, limit: int | None = None,
                 any_of: Mapping[str, Column] | None = None,
                 carry: Mapping[str, Column] | None = None, name: str | None = None
                 ) -> DataFrame:
    """Per group: a string list of ``col`` in order (optionally the first
    ``limit``), flags telling whether any row meets a condition, and
    representative values.

    The list is built from the ranked rows only: a window top-k (limited
    before the shuffle) picks the first ``limit`` rows, so a hot group never
    sends all its rows to one task.
    """
    name = name or f"{col}_list"
    order = list(order_by or [F.col(col).asc()])
    ranked = df.withColumn("__pos", F.row_number().over(
        Window.partitionBy(*by).orderBy(*order)))
    if limit:
        ranked = ranked.filter(F.col("__pos") <= limit)
    lists = (ranked.groupBy(*by)
             .agg(F.sort_array(F.collect_list(F.struct("__pos", F.col(col).alias("v"))))
                  .alias("__items"))
             .select(*by, F.array_join(F.col("__items.v"), sep).alias(name)))
    extras = [F.bool_or(cond).alias(k) for k, cond in (any_of or {}).items()]
    extras += [expr.alias(k) for k, expr in (carry or {}).items()]
    if extras:
        flags = df.groupBy(*by).agg(*extras)
        lists = lists.join(flags, [*by], "full")
    return lists


def apply_sql_function(df: DataFrame, name: str, args: Sequence[tuple[str, str]],
                       returns: str, body: str, inputs: Sequence[str], output: str
                       ) -> DataFrame:
    """Define a typed SQL scalar function and apply it to a table.

    The function is a temporary SQL function, so Catalyst inlines its body
    and it runs inside generated code like any built-in.
    """
    spark = df.sparkSession
    params = ", ".join(f"{a} {t}" for a, t in args)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
              f"RETURN {body}")
    return df.withColumn(output, F.call_function(name, *[_c(c) for c in inputs]))
