"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _located(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def bytes_present(spark: SparkSession, path: str) -> int:
    """The size of the files that are at or below ``path`` now."""
    fs, jpath = _located(spark, path)
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


def file_stream(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                pattern: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A stream of the files arriving below ``path`` (any depth).

    A single file is watched through its folder with a name filter.
    ``pattern`` restricts file names (glob).
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        reader = reader.option("recursiveFileLookup", "true")
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.load(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", pattern or name).load(folder)
