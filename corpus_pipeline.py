"""From raw documents to training shards: the corpus operators in their working order.

Every stage takes the documents that the one before has kept, written as
Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import decontamination, jobs, mixing, near_dedup, quality, shards
from viewscope.session import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_poor_documents(docs, jobs.labels(spark, root))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_benchmark_texts(docs, jobs.benchmark(spark, root))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents into an order that interleaves the sources by weight."""
    return mixing.in_mixed_order(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to shards by language and length.

    The source is no axis of the curve and documents of one cell stay in the
    order in which they were read, so each shard keeps the interleaved sources.
    """
    arrival = [F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()]
    names = [f"_arrival{i}" for i in range(len(arrival))]
    read = docs.select("*", *[c.alias(n) for c, n in zip(arrival, names)])
    return shards.hilbert_shards(read, dimensions=("lang", "n_chars"), within=[F.col(n) for n in names],
                                 carry=("text", "lang", "source", "n_chars"))


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_near_copy),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = jobs.documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, root), f"corpus-stage-{number}")
    return docs
