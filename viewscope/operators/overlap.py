"""Items whose audiences overlap most, exactly, without counting every pair.

Members of few items are cheap: all pairs of their items are counted.  That
gives each item a similarity that its last neighbour reaches at least.  The
pairs of members with very many items are then counted only where both items'
audiences could still reach the bound of one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.session import store


def most_overlapping(members: DataFrame, item: str, member: str, best: int = 10, busy: int = 200,
                     splits: int = 16) -> DataFrame:
    """Per item the ``best`` others by shared members / members of either.

    ``members`` may repeat rows.  Members of more than ``busy`` items are split
    over ``splits`` tasks.  Returns ``item``, ``rank``, ``other``, ``shared`` and
    ``similarity``; ties go to the smallest name, and items without a shared
    member have no row.  Null items and members are left out.
    """
    pairs = members.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct()
    held = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("held"))
    rows = store(pairs.join(held, "member").withColumn("busy", F.col("held") > busy).drop("held"), "memberships")
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("size"), F.count_if("busy").alias("busy_size"))
    two = lambda left, right, on: (left.withColumnRenamed("item", "a").join(right.withColumnRenamed("item", "b"), on)
                                   .filter(F.col("a") < F.col("b")))
    quiet = rows.filter(~F.col("busy")).select("item", "member")
    counted = store(two(quiet, quiet, ["member"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")), "quiet-pairs")

    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    named = lambda side, table: table.select(*[F.col(c).alias(side if c == "item" else f"{c}_{side}") for c in table.columns])
    both_ways = lambda table: table.select("a", "b", "shared", "size_a", "size_b").unionByName(
        table.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared", F.col("size_b").alias("size_a"),
                     F.col("size_a").alias("size_b"))).withColumn("similarity", F.col("shared") / either)
    sized = counted.join(named("a", sizes), "a").join(named("b", sizes), "b")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = lambda table: both_ways(table).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    reached = ranked(sized).filter(F.col("rank") == best).select(F.col("a").alias("item"), F.col("similarity").alias("bound"))
    bounds = store(sizes.join(reached, "item", "left").fillna(0.0, ["bound"]), "overlap-bounds")
    crowded = rows.filter("busy").select("item", "member").join(bounds, "item")
    # What quiet members of both items can add is at most the smaller item's number of them.
    at_most = (F.least("busy_size_a", "busy_size_b")
               + F.least(F.col("size_a") - F.col("busy_size_a"), F.col("size_b") - F.col("busy_size_b")))
    possible = at_most / (F.col("size_a") + F.col("size_b") - at_most) >= F.least("bound_a", "bound_b")
    left = named("a", crowded.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(splits))))
    right = named("b", crowded.withColumn("part", F.explode(F.expr(f"sequence(0L, {splits - 1}L)"))))
    busy_pairs = (left.join(right, (F.col("member_a") == F.col("member_b")) & (F.col("part_a") == F.col("part_b"))
                            & (F.col("a") < F.col("b")) & possible)
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    shared = counted.unionByName(busy_pairs).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    found = ranked(shared.join(named("a", sizes), "a").join(named("b", sizes), "b"))
    return found.select(F.col("a").alias("item"), "rank", F.col("b").alias("other"), "shared", "similarity")
