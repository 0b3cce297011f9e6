"""What the cleaning does with every single raw row.

A raw row is dropped at the start for want of a key (``no_key``), gives way to
the row that stands for its group (``superseded``), stands for its group but
turns out invalid (``invalid``), or is ``kept``.  Rows are told apart by their
file and position in it, so repeated rows have outcomes of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.functions import clean_text, keyword_key, lenient_timestamp, path_log_date
from viewscope.operators.dedup import desc_all, keep_first
from viewscope.plans.cleaning import SEARCH_RANKING
from viewscope.session import store

NO_KEY, SUPERSEDED, INVALID, KEPT = "no_key", "superseded", "invalid", "kept"
PLACE = ["_file", "_position"]
#: Rows from which on a group is too large to be ranked in one task.
LARGE_GROUP = 10_000


@dataclass
class CleaningRule:
    """How a raw table is cleaned.

    ``group`` is null-safe; the first row by ``ranking`` stands for it.  Without
    ``group`` every row stands for itself.
    """

    has_key: Column = field(default_factory=lambda: F.lit(True))
    group: Column | None = None
    ranking: Sequence[Column] = ()
    valid: Column = field(default_factory=lambda: F.lit(True))


def cleaning_rules() -> dict[str, CleaningRule]:
    """The rules of ``viewscope.plans.cleaning`` by raw table."""
    watched = F.nullif(clean_text("_source.Contract"), F.lit("0"))
    return {
        "contracts": CleaningRule(
            group=F.col("contract"), ranking=desc_all("mac", "user_id"),
            valid=clean_text("contract").isNotNull() & clean_text("user_id").isNotNull()),
        "log_content": CleaningRule(
            has_key=F.col("_id").isNotNull(), group=F.col("_id"), valid=watched.isNotNull(),
            ranking=desc_all(path_log_date("source_file"), "_source.Contract", "_source.Mac",
                             "_source.AppName", "_source.TotalDuration")),
        "log_search": CleaningRule(
            group=F.col("eventID"), ranking=desc_all(*SEARCH_RANKING),
            valid=lenient_timestamp("datetime").isNotNull() & clean_text("user_id").isNotNull()),
        "user_registrations": CleaningRule(
            has_key=F.col("log_user_id").isNotNull(), group=clean_text("log_user_id"),
            ranking=[F.asc_nulls_last("created_date")]),
        "monthly_views": CleaningRule(has_key=F.col("user_id").isNotNull()),
        "keyword_mapping": CleaningRule(
            group=keyword_key("keyword"), ranking=desc_all("category_std", "keyword")),
    }


def row_outcomes(raw: DataFrame, rule: CleaningRule) -> DataFrame:
    """The rows of a Parquet table with their ``outcome``; ``raw`` is read from files.

    Rows are ranked within their group in one shuffle.  Large groups, found by a
    count of hashes, would burden one task: of them only the rows that stand for
    a group are joined back, by their place, so they spread over all tasks.
    """
    placed = raw.select("*", F.col("_metadata.file_path").alias(PLACE[0]),
                        F.col("_metadata.row_index").alias(PLACE[1]))
    verdict = F.when(F.coalesce(rule.valid, F.lit(False)), KEPT).otherwise(INVALID)
    if rule.group is None:
        outcome = F.when(rule.has_key, verdict).otherwise(NO_KEY)
        return placed.withColumn("outcome", outcome).drop(*PLACE)
    order = [*rule.ranking, *[F.asc(c) for c in PLACE]]
    keyed = placed.filter(rule.has_key).withColumn("_group", rule.group).withColumn(
        "_hash", F.xxhash64("_group"))
    large = F.broadcast(store(keyed.groupBy("_hash").count().filter(F.col("count") > LARGE_GROUP)
                              .select("_hash"), "large-groups"))

    rank = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    ranked = (keyed.join(large, "_hash", "left_anti").withColumn("_rank", rank)
              .withColumn("outcome", F.when(F.col("_rank") == 1, verdict).otherwise(SUPERSEDED)))

    crowded = keyed.join(large, "_hash", "left_semi")
    settled = keep_first(crowded, ["_group"], order).select(*PLACE, verdict.alias("_verdict"))
    joined = crowded.join(settled, PLACE, "left").withColumn(
        "outcome", F.coalesce("_verdict", F.lit(SUPERSEDED)))

    keyless = placed.filter(~rule.has_key).withColumn("outcome", F.lit(NO_KEY))
    columns = [*[F.col(f"`{c}`") for c in raw.columns], F.col("outcome")]
    return ranked.select(*columns).unionByName(joined.select(*columns)).unionByName(keyless.select(*columns))


def account_for_rows(tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Count the outcomes per raw table and write every row not kept to ``quarantine``.

    The quarantine table is partitioned by ``source_table`` and ``outcome``; its
    column ``row`` holds the raw row as JSON.  Returns ``source_table``,
    ``outcome`` and ``n_rows``.
    """
    report = None
    for name, rule in cleaning_rules().items():
        columns = F.struct(*[F.col(f"`{c}`") for c in tables[name].columns])
        kept = F.col("outcome") == KEPT
        rows = store(row_outcomes(tables[name], rule).select(
            "outcome", F.when(~kept, F.to_json(columns)).alias("row")), f"outcomes-{name}")
        rows.filter(~kept).withColumn("source_table", F.lit(name)).write.mode("append").partitionBy(
            "source_table", "outcome").parquet(quarantine)
        counts = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source_table"), "outcome", "n_rows")
        report = counts if report is None else report.unionByName(counts)
    return report
