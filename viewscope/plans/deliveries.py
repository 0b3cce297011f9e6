"""What each delivery day brought, from content logs kept in one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.functions import path_log_date

DELIVERY_DAY = "delivery_day"


def write_deliveries(logs: DataFrame, path: str, mode: str = "append") -> None:
    """Put raw content logs into one folder per delivery day below ``path``."""
    days = logs.withColumn(DELIVERY_DAY, path_log_date("source_file"))
    days.repartitionByRange(DELIVERY_DAY, F.xxhash64("_id", "source_file")).write.mode(mode).partitionBy(
        DELIVERY_DAY).parquet(path)


def delivery_report(deliveries: DataFrame) -> DataFrame:
    """Rows, files and redelivered rows of each delivery day, rows without a day as one of them.

    A row is redelivered if its id came on an earlier day as well.  Ids are counted
    per day before their first day is looked up, so an id that many rows share is
    one row a day by then.
    """
    rows = deliveries.groupBy(DELIVERY_DAY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
    per_id = (deliveries.filter(F.col("_id").isNotNull() & F.col(DELIVERY_DAY).isNotNull())
              .groupBy("_id", DELIVERY_DAY).agg(F.count(F.lit(1)).alias("n")))
    first = F.min(DELIVERY_DAY).over(Window.partitionBy("_id"))
    again = (per_id.withColumn("_first", first).filter(F.col(DELIVERY_DAY) > F.col("_first"))
             .groupBy(DELIVERY_DAY).agg(F.sum("n").alias("again")))
    return (rows.join(again, DELIVERY_DAY, "left")
            .select(DELIVERY_DAY, "n_rows", "n_files",
                    F.coalesce("again", F.lit(0)).cast("bigint").alias("redelivered_rows")))
