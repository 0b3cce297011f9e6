"""Search events kept deduplicated, and hourly keyword counts, as logs stream in.

Dedup keeps, per raw event id, the row that ranks highest on the raw values
(time text, then user, keyword, file, ...), exactly as the batch cleaning
does.  The streaming aggregation holds one winner per event id in the
checkpointed RocksDB state store, which keeps it on disk; every
micro-batch appends the winners it changed to a change log, one folder per
batch id, so a replayed batch overwrites its own folder and nothing repeats.
The current table is the latest change per event id, cleaned.

Hourly counts follow late replacements because they are taken from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.functions import keyword_key
from viewscope.operators.dedup import keep_first
from viewscope.plans.cleaning import SEARCH_RANKING, clean_search_logs
from viewscope.sources.schemas import LOG_SEARCH
from viewscope.streaming.sources import bytes_present, file_stream

SEARCH_STREAM_SCHEMA = T.StructType(LOG_SEARCH.fields + [
    T.StructField("source_file", T.StringType())])


#: Bytes of files for each partition of the state or of the change log; a task
#: sorts the events of one.
STATE_PARTITION_BYTES = 16 << 20


def state_partitions_for(spark: SparkSession, src: str) -> int:
    """One state partition for each core, or more if many logs wait at the first start."""
    waiting = -(-bytes_present(spark, src) // STATE_PARTITION_BYTES)
    return max(spark.sparkContext.defaultParallelism, waiting)


def _start(writer, spark: SparkSession, state_partitions: int):
    """Start a stateful query on RocksDB with a chosen number of state partitions.

    Both are fixed in the checkpoint on the first start.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _batch_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def start_search_dedup(spark: SparkSession, src: str, changes: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None):
    """Start the dedup stream; winners that change are appended to ``changes``.

    ``state_partitions`` is fixed on the first start; by default it follows the
    cores and the size of the logs present then.
    """
    stream = file_stream(spark, src, "parquet", SEARCH_STREAM_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    packed = F.struct(*[F.col(c) for c in SEARCH_RANKING])
    winners = (stream.groupBy("eventID").agg(F.max(packed).alias("w"))
               .select("eventID", *[F.col(f"w.{c}").alias(c) for c in SEARCH_RANKING]))
    writer = (winners.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, spark, state_partitions or state_partitions_for(spark, src))


def current_search_events(spark: SparkSession, changes: str,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned current events (all or some columns): latest change per event id, then cleaned.

    A long change log is dealt to more partitions than the session's own number.
    An event id has one change per batch at most, so none fills a partition.
    """
    log = spark.read.parquet(changes)
    needed = -(-bytes_present(spark, changes) // STATE_PARTITION_BYTES)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(needed, "eventID")
    latest = keep_first(log, ["eventID"], [F.col("batch_id").desc()]).drop("batch_id")
    return clean_search_logs(latest, columns)


def hourly_keyword_counts(spark: SparkSession, changes: str) -> DataFrame:
    """Current searches per (hour, keyword key).

    Counted from the current events, so an event whose winner was replaced
    counts only at the hour and keyword of its new winner.
    """
    events = current_search_events(spark, changes, ["datetime", "keyword"])
    return (events.filter(F.col("keyword").isNotNull())
            .groupBy(F.date_trunc("hour", "datetime").alias("window_start"),
                     keyword_key("keyword").alias("keyword_key"))
            .agg(F.count(F.lit(1)).alias("searches")))


def trending_keywords(spark: SparkSession, changes: str, top: int = 10) -> DataFrame:
    """Per day the keywords searched most above their mean of the seven days before.

    Counted from the current events, so a late or replaced event corrects its
    own day and the seven after it.  A keyword counts once per day before days
    are compared, so a popular one brings as many rows as there are days.
    """
    events = current_search_events(spark, changes, ["datetime", "keyword"])
    daily = (events.select(F.to_date("datetime").alias("search_date"), keyword_key("keyword").alias("keyword_key"))
             .filter(F.col("keyword_key") != "").groupBy("search_date", "keyword_key")
             .agg(F.count(F.lit(1)).alias("searches")))
    week = Window.partitionBy("keyword_key").orderBy(F.unix_date("search_date")).rangeBetween(-7, -1)
    rise = F.col("searches") * 7 - F.col("previous_searches")
    order = Window.partitionBy("search_date").orderBy(rise.desc(), "keyword_key")
    return (daily.withColumn("previous_searches", F.coalesce(F.sum("searches").over(week), F.lit(0)))
            .filter(rise > 0).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("search_date", "rank", "keyword_key", "searches", "previous_searches"))
