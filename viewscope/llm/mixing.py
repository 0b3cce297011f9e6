"""Interleaving of sources so that every stretch of the mix meets target weights.

The documents of each source are shuffled and cut into blocks; the mix is a
sequence of turns, one block each.  By proportionate-fair (Pfair) scheduling
block ``k`` of a source of weight ``w`` may not come before turn ``k / w``
(its release) and has to come by turn ``(k + 1) / w`` (its deadline).  Taking
the released block with the earliest deadline meets every deadline, so after
any number of turns each source is less than one block from its exact share.

Sources that hold a fair part of the mix have whole shares of a cycle of turns.
The schedule repeats with that cycle, so one short cycle is worked out and all
blocks are placed by a join with it, however many there are.  All smaller
sources, however many, share the remaining turns: their weights stay in a table,
and their blocks queue for these turns by deadlines of their own.  No document
is dropped or repeated: when a source has run out, its later turns stay empty
and the others keep their proportions.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm.ordering import store_in_order, with_positions
from viewscope.session import store

#: The key of the sources that have no turns of their own.
OTHER = "*"
#: A source has turns of its own from this part of the mix on, so at most as many do.
OWN_TURNS = 1 / 500
#: The least part of the mix held by all others together; it bounds the length of the cycle.
LEAST_PART = 1 / 4096


def source_key(column: str) -> Column:
    """A source's key, never null: ``=`` and its name, ``-`` for null."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("-"))


def source_weights(docs: DataFrame, weights: dict[str, float] | None = None,
                   source_column: str = "source", exponent: float = 0.5) -> DataFrame:
    """The target weight of every source: ``own`` (its key) and ``weight``.

    By default weights are in proportion to a power of each source's document
    count; an exponent below 1 lifts small sources.  ``weights`` sets them by
    key; sources it does not name divide the weight of ``OTHER`` (the smallest
    weight if it has none) among them in those proportions.
    """
    counts = docs.groupBy(source_key(source_column).alias("own")).agg(
        F.pow(F.count(F.lit(1)).cast("double"), F.lit(exponent)).alias("weight"))
    if not weights:
        return counts
    given = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")[F.col("own")]
    unnamed = F.sum(F.when(given.isNull(), F.col("weight"))).over(Window.partitionBy(given.isNull()))
    left = weights.get(OTHER, min(weights.values()))
    return counts.withColumn("weight", F.coalesce(given, F.col("weight") / unnamed * left))


def cycle_turns(weights: dict[str, float], least: int) -> int:
    """Length of a cycle in which the smallest weight comes to two turns or more."""
    return max(least, math.ceil(2 * sum(weights.values()) / min(weights.values())))


def whole_shares(weights: dict[str, float], turns: int) -> dict[str, int]:
    """Turns of each source in a cycle (see ``cycle_turns``): its weight rounded by largest remainder."""
    total = sum(weights.values())
    exact = {k: w / total * turns for k, w in weights.items()}
    shares = {k: int(x) for k, x in exact.items()}
    spare = turns - sum(shares.values())
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[:spare]:
        shares[k] += 1
    return shares


def fair_cycle(shares: dict[str, int]) -> list[dict]:
    """One cycle of the earliest-deadline-first schedule: which block has which turn."""
    turns = sum(shares.values())
    waiting = [(0, -(-turns // n), k, 0) for k, n in sorted(shares.items())]
    ready: list[tuple[int, str, int, int]] = []
    cycle = []
    for turn in range(turns):
        while waiting and waiting[0][0] <= turn:
            release, deadline, key, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, key, k, release))
        deadline, key, k, release = heapq.heappop(ready)
        cycle.append({"key": key, "nth": k, "turn": turn, "release": release, "deadline": deadline})
        if (k := k + 1) < (n := shares[key]):
            heapq.heappush(waiting, (k * turns // n, -(-(k + 1) * turns // n), key, k))
    return cycle


def queue_blocks(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """The place (``queued``) of each ``own`` source's ``nth`` block among the blocks of all.

    Block ``k`` of a source is due at ``(k + phase) / weight``; the phases are
    spread over the sources, so equal ones do not all come at once.
    """
    phase = F.pmod(F.xxhash64("own"), F.lit(1 << 20)) / (1 << 20)
    due = blocks.join(targets, "own").select("own", "nth", ((F.col("nth") + phase) / F.col("weight")).alias("due"))
    ordered = store_in_order(due, [F.col("due"), F.col("own"), F.col("nth")], "mix-queue")
    return with_positions(ordered, [], "queued").drop("due")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16,
                turns: int = 1000, id_column: str = "doc_id",
                source_column: str = "source") -> DataFrame:
    """Give every document its place in a mix that meets the target weights.

    ``weights`` maps keys (see ``source_key``) to positive weights; see
    ``source_weights`` for the others and for the default.  Returns one row per
    input row: ``doc_id``, ``source``, ``weight`` (the source's share of the
    turns), ``block`` (of the source), ``turn``, ``release`` and ``deadline`` of
    the turn taken by that block, and ``row`` in it; (``turn``, ``row``) is the
    order of the mix, without ties.  A null source is a source of its own; null
    ids and repeated rows are mixed like others.  An empty table gives an empty
    result.
    """
    targets = store(source_weights(docs, weights, source_column), "source-weights")
    total = targets.agg(F.sum("weight")).first()[0] or 1.0
    large = {r["own"]: r["weight"] for r in
             targets.filter(F.col("weight") >= total * OWN_TURNS).collect()}
    small = targets.filter(F.col("weight") < total * OWN_TURNS)
    rest = small.agg(F.sum("weight")).first()[0] or 0.0
    parts = large | ({OTHER: max(rest, total * LEAST_PART)} if rest or not large else {})
    turns = cycle_turns(parts, turns)
    shares = whole_shares(parts, turns)
    kind = "array<struct<key:string,nth:int,turn:int,release:int,deadline:int>>"
    cycle = (docs.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(json.dumps(fair_cycle(shares))), kind))))
    held = F.from_json(F.lit(json.dumps(shares)), "map<string,int>")
    light = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        source_key(source_column).alias("own"))
    ordered = store_in_order(
        light, [F.col("own"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("source")], "mix")
    numbered = (with_positions(ordered, ["own"], "nth_row")
                .withColumn("block", F.expr(f"nth_row div {block_rows}"))
                .withColumn("row", (F.col("nth_row") % block_rows).cast("int")))
    columns = ["doc_id", "source", "block", "row"]
    placed = numbered.filter(F.col("own").isin(list(large))).select(
        *columns, F.col("own").alias("key"), F.col("block").alias("taken"), F.lit(1.0).alias("part"))
    if rest:
        mine = numbered.join(small, "own").withColumn("part", F.col("weight") / rest)
        queue = queue_blocks(mine.select("own", F.col("block").alias("nth")).distinct(), small)
        placed = placed.unionByName(
            mine.join(queue.withColumnRenamed("nth", "block"), ["own", "block"])
            .select(*columns, F.lit(OTHER).alias("key"), F.col("queued").alias("taken"), "part"))
    placed = (placed.withColumn("share", held[F.col("key")])
              .withColumn("nth", (F.col("taken") % F.col("share")).cast("int"))
              .withColumn("passed", F.expr("taken div share") * turns))
    return placed.join(cycle, ["key", "nth"]).select(
        "doc_id", "source", (F.col("share") / turns * F.col("part")).alias("weight"), "block",
        *[(F.col("passed") + F.col(c)).alias(c) for c in ("turn", "release", "deadline")], "row")


def in_mixed_order(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` sorted into the order of the mix; ``settings`` as for ``mix_sources``.

    Written as files, they read in that order.  Rows that share an id stand together.
    """
    places = mix_sources(docs, id_column=id_column, **settings).groupBy("doc_id").agg(
        F.min(F.struct("turn", "row")).alias("_place")).withColumnRenamed("doc_id", "_id")
    return (docs.join(places, docs[id_column].eqNullSafe(places["_id"]))
            .orderBy("_place").select(*docs.columns))
