"""Append files to a bronze table as they arrive, each row exactly once.

The file source records every file it has taken in the checkpoint, and the
Parquet sink commits each micro-batch in its own metadata log, so a job
stopped at any point resumes where it left off: no file is read twice and
no committed row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.operators.reshape import blank_to_null
from viewscope.sources.bronze import flatten_content
from viewscope.sources.schemas import LOG_CONTENT
from viewscope.streaming.sources import file_stream

STREAM_CONTENT_SCHEMA = T.StructType(LOG_CONTENT.fields + [
    T.StructField("source_file", T.StringType())])


def ingest_new_files(spark: SparkSession, src: str, fmt: str, schema: T.StructType,
                     dest: str, checkpoint: str, pattern: str | None = None,
                     transform=None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start a stream that appends newly arrived files to ``dest``.

    Adds the file path (``_file_path``), its modification time
    (``_file_modified_at``) and the batch load time (``ingested_at``) unless
    ``transform`` shapes the rows itself; every ``''`` in a text column
    becomes null.  Returns the started query.
    """
    stream = file_stream(spark, src, fmt, schema, pattern, max_files_per_trigger)
    if transform is not None:
        rows = transform(stream)
    else:
        rows = stream.select("*", F.col("_metadata.file_path").alias("_file_path"),
                             F.col("_metadata.file_modification_time").alias("_file_modified_at"),
                             F.current_timestamp().alias("ingested_at"))
    rows = blank_to_null(rows)
    writer = (rows.writeStream.format("parquet").option("path", dest)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def content_rows(stream: DataFrame) -> DataFrame:
    """Flat content rows with the path's log day and the batch load time."""
    flat = flatten_content(stream)
    return flat.select("_id", "log_date", "contract", "mac_address", "app_name",
                       "total_duration", "source_file",
                       F.current_timestamp().alias("ingested_at"))


def stream_content_files(spark: SparkSession, src: str, dest: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the content-log file stream into the bronze folder ``dest``."""
    return ingest_new_files(spark, src, "parquet", STREAM_CONTENT_SCHEMA, dest, checkpoint,
                            transform=content_rows,
                            max_files_per_trigger=max_files_per_trigger,
                            available_now=available_now)
