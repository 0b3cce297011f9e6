"""Deliveries checked row by row before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.operators.loads import overwrite_partitions_on_disk
from viewscope.session import store

FAILED = "failed_checks"


def screen_rows(rows: DataFrame, checks: Mapping[str, Column], delivery: str, accepted: str,
                quarantine: str) -> DataFrame:
    """Load the rows that pass all checks into ``accepted``, the others into ``quarantine``.

    ``checks`` maps names to conditions under which a row fails; a null
    condition does not fail.  Both tables are partitioned by ``delivery``, and a
    delivery that is screened again replaces its rows in both, so a repeated run
    adds nothing twice.  Quarantined rows list all checks they fail in
    ``failed_checks``.  The checks are computed once, in one pass over the rows.

    Returns one row per delivery: ``n_rows``, the rows failing each check, and
    ``set_aside`` (failing at least one).
    """
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in checks.items()]))
    read = store(rows.withColumn(FAILED, failed), "screened")
    report = read.groupBy(delivery).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.array_contains(FAILED, name)).alias(name) for name in checks],
        F.count_if(F.size(FAILED) > 0).alias("set_aside"))
    deliveries = [r[0] for r in report.select(delivery).collect()]
    good = F.size(FAILED) == 0
    overwrite_partitions_on_disk(read.filter(good).drop(FAILED), accepted, delivery, deliveries)
    overwrite_partitions_on_disk(read.filter(~good), quarantine, delivery, deliveries)
    return report
