"""Exact duplicates of documents, found through an extendible-hash index.

Texts count as equal when they agree byte for byte after all white space is
deleted.  The index maps the 64-bit hash of a text to its copies:

1. Equal texts meet in one entry.  Spark groups on hash *and* text, so bytes
   are compared, and different texts that share a hash are chained as
   separate entries.  Copies shrink to one row per task before the shuffle,
   so a text that makes up a third of the corpus burdens no task.
2. A directory maps the leading bits of a hash to a bucket.  It doubles
   until no bucket holds more entries than its capacity; a bucket that had
   room keeps its shorter prefix.
3. Each bucket, a range of hashes, belongs to one task, which writes it
   sorted to the shared folder.
4. Every document looks up its entry.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.session import scratch_dir, store

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
LAST_ID = (1 << 63) - 1
MOST_BITS = 62
#: The weight of a code point in the number that ranks copies: above any id.
POINT = Decimal(1 << 64)


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def _preference(points: Column, doc_id: Column) -> Column:
    """One number that ranks copies: more code points first, then the smaller id.

    A number, unlike a struct, is aggregated in place by a hash aggregate.
    A missing id ranks last.
    """
    before = F.lit(Decimal(LAST_ID)) - F.coalesce(doc_id, F.lit(LAST_ID)).cast("decimal(19,0)")
    return (points.cast("decimal(10,0)") * F.lit(POINT) + before).cast("decimal(38,0)")


def build_directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory over the hashes ``key`` of ``entries``, and its depth in bits.

    One row per directory slot: ``slot`` and ``bucket``, the first slot that
    shares its bucket.  Only different texts with one hash can overfill a
    bucket for good; they stay chained in it.
    """
    keys = entries.select("key").distinct()
    depth = max(0, math.ceil(math.log2(max(1, keys.count()) / capacity)))
    start = depth
    while True:
        slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).count()
        if depth >= MOST_BITS or slots.filter(F.col("count") > capacity).isEmpty():
            break
        depth += 1
    bucket = F.col("slot")
    for bits in range(depth - 1, max(start - 2, -1), -1):
        prefix = F.shiftright("slot", depth - bits)
        slots = slots.withColumn("_held", F.sum("count").over(Window.partitionBy(prefix)))
        bucket = F.when(F.col(f"_held{bits}") <= capacity,
                        F.shiftleft(prefix, depth - bits)).otherwise(bucket)
        slots = slots.withColumnRenamed("_held", f"_held{bits}")
    return slots.select("slot", bucket.alias("bucket")), depth


def build_index(docs: DataFrame, capacity: int) -> DataFrame:
    """Store the index of ``docs`` (``key``, ``content``, ``points``, ``doc_id``).

    Columns: ``bucket``, ``key``, ``digest`` (which tells chained texts
    apart), ``group_size``, ``keep_id`` and ``keep_points``.
    """
    entries = store(
        docs.groupBy("key", "content")
        .agg(F.count(F.lit(1)).alias("group_size"),
             F.max(_preference(F.col("points"), F.col("doc_id"))).alias("best"))
        .select("key", F.sha2("content", 256).alias("digest"), "group_size", "best"), "texts")
    directory, depth = build_directory(entries, capacity)
    keep = (F.lit(Decimal(LAST_ID)) - F.col("best") % F.lit(POINT)).cast("long")
    path = scratch_dir(docs.sparkSession, "text-index")
    index = (entries.withColumn("slot", _slot(F.col("key"), depth)).join(directory, "slot")
             .select("bucket", "key", "digest", "group_size",
                     F.when(keep != LAST_ID, keep).alias("keep_id"),
                     F.floor(F.col("best") / F.lit(POINT)).cast("int").alias("keep_points"))
             .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    index.write.parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      bucket_capacity: int = 16_384) -> DataFrame:
    """Say for every document which one of its equals stays.

    Of equal texts the one with the most code points stays, then the one
    with the smallest id.  Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).  A null text is an empty one.  A null id stays only
    if all its equals lack an id too.  Rows that repeat an id and a text of
    the same length are one document and share the verdict.  An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE, "")
    read = docs.select(F.col(id_column).cast("long").alias("doc_id"), content.alias("content"),
                       F.length(text).alias("points"))
    keyed = read.withColumn("key", F.xxhash64("content"))
    index = build_index(keyed, bucket_capacity).drop("bucket")
    members = keyed.select("doc_id", "points", "key", F.sha2("content", 256).alias("digest"))
    return members.join(index, ["key", "digest"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id"))
         & (F.col("points") == F.col("keep_points"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
