"""Landing raw files as bronze tables.

Each reader applies a declared schema and adds the load time and the file
each row came from.  Text files (CSV, JSON lines) are read with the schema
directly, bad fields becoming null; Parquet binds columns by name, so it is
read as stored and then cast to the declared types (a number stored where
text is declared becomes its decimal text, a value that does not fit
becomes null).  Writes replace the previous bronze table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.functions import path_log_date
from viewscope.sources import schemas


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lower = path.lower().rstrip("/")
    for ext, name in ((".csv", "csv"), (".json", "json"), (".jsonl", "json")):
        if lower.endswith(ext):
            return name
    return "parquet"


def _fit(col: Column, dtype: T.DataType, stored: T.DataType | None = None) -> Column:
    """``col`` in the declared type, null where it does not fit.

    Numbers stored as floating point keep their digits when they are whole
    (ids exported with nulls often are); a fraction does not fit an integer.
    """
    if isinstance(dtype, T.StructType):
        return col.cast(dtype)
    if isinstance(stored, T.FractionalType) and not isinstance(stored, T.DecimalType):
        whole = F.when(col == F.floor(col), col.try_cast("decimal(38,0)"))
        if isinstance(dtype, T.StringType):
            return F.coalesce(whole.cast("string"), col.cast("string"))
        if isinstance(dtype, T.IntegralType):
            return whole.try_cast(dtype)
    return col.try_cast(dtype)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str | None = None, keep: tuple[str, ...] = (),
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``path`` with a declared schema plus ``_source_file``.

    ``keep`` names stored columns to carry through unchanged (Parquet only).
    """
    fmt = _format_of(path, fmt)
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("mode", "PERMISSIVE")
        df = spark.read.options(**opts).schema(schema).csv(path)
        return df.withColumn("_source_file", F.col("_metadata.file_path"))
    if fmt == "json":
        df = spark.read.options(**opts).schema(schema).json(path)
        return df.withColumn("_source_file", F.col("_metadata.file_path"))
    stored = spark.read.options(**opts).parquet(path)
    present = {f.name.lower(): f.name for f in stored.schema.fields}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        src = F.col(f"`{name}`") if name else F.lit(None)
        held = stored.schema[name].dataType if name else None
        cols.append(_fit(src, field.dataType, held).alias(field.name))
    cols += [F.col(k) for k in keep if k in stored.columns]
    return stored.select(*cols, F.col("_metadata.file_path").alias("_source_file"))


def _stamp(df: DataFrame, ingested_at=None) -> Column:
    return (F.lit(ingested_at).cast("timestamp") if ingested_at is not None
            else F.current_timestamp())


def ingest_contracts(spark: SparkSession, src: str, fmt: str | None = None,
                     ingested_at=None) -> DataFrame:
    """Contract list with load time and source file; nothing cleaned."""
    df = read_declared(spark, src, schemas.CONTRACTS, fmt)
    return df.select("contract", "user_id", "mac",
                     _stamp(df, ingested_at).alias("ingested_at"),
                     F.col("_source_file").alias("source_file"))


def ingest_keyword_mapping(spark: SparkSession, src: str, fmt: str | None = None,
                           ingested_at=None) -> DataFrame:
    """Keyword lookup with load time and source file; spellings kept."""
    df = read_declared(spark, src, schemas.KEYWORD_MAPPING, fmt)
    return df.select("keyword", "category_std",
                     _stamp(df, ingested_at).alias("ingested_at"),
                     F.col("_source_file").alias("source_file"))


def ingest_registrations(spark: SparkSession, src: str, fmt: str | None = None,
                         ingested_at=None) -> DataFrame:
    """Registrations (unnamed index column ``_c0``); bad fields become null."""
    df = read_declared(spark, src, schemas.USER_REGISTRATIONS, fmt)
    return df.select("_c0", "log_user_id", "created_date",
                     _stamp(df, ingested_at).alias("ingested_at"),
                     F.col("_source_file").alias("source_file"))


def ingest_monthly_views(spark: SparkSession, sources: Mapping[str, str] | str,
                         fmt: str | None = None, ingested_at=None) -> DataFrame:
    """Monthly view files tagged with their month label.

    ``sources`` maps a label (``thang4`` = April ...) to a file; a single
    path is read as a table that already carries the ``month`` label.
    """
    if isinstance(sources, str):
        df = read_declared(spark, sources, schemas.MONTHLY_VIEWS, fmt, keep=("month",))
        df = df.withColumn("month", F.col("month").cast("string"))
    else:
        parts = [read_declared(spark, path, schemas.MONTHLY_VIEWS, fmt)
                 .withColumn("month", F.lit(label)) for label, path in sources.items()]
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
    return df.select("user_id", "contentName", "screenName", "TotalView", "month",
                     _stamp(df, ingested_at).alias("ingested_at"),
                     F.col("_source_file").alias("source_file"))


def flatten_content(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Flat content columns with the log date from the delivery path."""
    return df.select(
        F.col("_id"),
        path_log_date(path_col).alias("log_date"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.Mac").alias("mac_address"),
        F.col("_source.AppName").alias("app_name"),
        F.col("_source.TotalDuration").cast("bigint").alias("total_duration"),
        F.col(path_col).alias("source_file"))


def ingest_content_logs(spark: SparkSession, src: str, fmt: str | None = None,
                        ingested_at=None, source_root: str | None = None) -> DataFrame:
    """Content logs flattened, log date from the delivery path.

    A stored ``source_file`` column (the delivery path) is used as given;
    otherwise the path of the file read, relative to ``source_root`` when
    given, so that folder names above the source root cannot supply a date.
    """
    df = read_declared(spark, src, schemas.LOG_CONTENT, fmt, keep=("source_file",))
    if "source_file" not in df.columns:
        path = F.col("_source_file")
        if source_root:
            path = F.substring_index(path, source_root.rstrip("/") + "/", -1)
        df = df.withColumn("source_file", path)
    flat = flatten_content(df)
    return flat.select("_id", "log_date", "contract", "mac_address", "app_name",
                       "total_duration", _stamp(df, ingested_at).alias("ingested_at"),
                       "source_file")


def ingest_search_logs(spark: SparkSession, root: str, ingested_at=None) -> DataFrame:
    """Search logs from every file below ``root`` at any depth, stored schema kept."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(root)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df.withColumn("ingested_at", _stamp(df, ingested_at))


def write_bronze(df: DataFrame, dest: str) -> DataFrame:
    """Write a bronze table to the new folder ``dest`` and return it as read back.

    A folder that holds a table already is refused, so no failed write can cost
    rows that are there; each run lands in folders of its own.
    """
    df.write.mode("errorifexists").parquet(dest, compression="zstd")
    return df.sparkSession.read.parquet(dest)
