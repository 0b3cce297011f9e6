"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits, one vote of all word shingles each; similar texts
differ in few bits.  Fingerprints at most ``max_bits`` apart are linked, and
linked documents form groups.

Two fingerprints that differ in ``b`` bits differ in at most ``b // 2`` bits
of their upper or of their lower half, so each half has its own tree and a
much smaller search radius.  A node of a tree holds a vantage point and a
limit: points no farther from it than the limit go inside, the others
outside.  By the triangle inequality a neighbour of a point can lie across the
limit only if the point is within the search radius of it; all other branches
are pruned.

The upper part of a tree, fitted to a bounded sample, deals fingerprints to
shards; those near a limit also visit the neighbouring shard.  Each shard
goes on splitting its own points and compares full fingerprints in the
leaves.  Every fingerprint takes part and no link is lost, whatever the
sample; it only balances the shards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.operators.graph import connected_components
from viewscope.session import ship_by_value, store

#: Seed of the shingle hash.
SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 18
#: Points below which a leaf compares all pairs.
LEAF = 512
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; all words if fewer."""
    from xxhash import xxh64_intdigest
    found = text.encode("utf-8", "replace").lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), SEED)] if found else []
    runs = map(b" ".join, zip(*[found[i:] for i in range(words)]))
    return list(map(xxh64_intdigest, runs, repeat(SEED)))


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint per list: the bits set in more than half of its hashes."""
    counts = np.array([len(h) for h in hashes], dtype=np.int64)
    flat = np.fromiter((x for h in hashes for x in h), dtype="<u8", count=int(counts.sum()))
    owner = np.repeat(np.arange(len(hashes)) * 256, counts)
    result = np.zeros(len(hashes), dtype=np.uint64)
    for place, byte in enumerate(flat.view(np.uint8).reshape(-1, 8).T):
        seen = np.bincount(owner + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        votes = (seen @ BYTE_BITS) * 2 > counts[:, None]
        value = (votes << np.arange(8)).sum(axis=1).astype(np.uint64)
        result |= value << np.uint64(8 * place)
    return result


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text as a long; 0 for a text without words or a null."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        done, waiting, held = [], [], 0
        for text in texts:
            waiting.append(shingle_hashes(text, shingle_words) if text else [])
            held += len(waiting[-1])
            if held > HASHES_AT_ONCE or len(waiting) >= 2048:
                done.append(majority_bits(waiting))
                waiting, held = [], 0
        done.append(majority_bits(waiting))
        return pd.Series(np.concatenate(done).view(np.int64))

    return simhash(text)


def _distance(points: np.ndarray, vantage: np.uint64, half: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & half).astype(np.int16)


def choose_split(points: np.ndarray, half: np.uint64) -> tuple[np.uint64, int] | None:
    """The vantage point with the widest spread of distances, and their median."""
    some = points[:: max(1, len(points) // 2000)]
    candidates = points[:: max(1, len(points) // 8)][:8]
    vantage = max(candidates, key=lambda v: _distance(some, v, half).var())
    away = _distance(points, vantage, half)
    limit = int(np.median(away))
    limit -= bool((away <= limit).all())
    return (vantage, limit) if (away <= limit).any() else None


def sides(away: np.ndarray, resident: np.ndarray, limit: int,
          radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Who goes inside and who outside: (taking part, at home there) for each side.

    A resident has one home and, from outside, visits the inside when its
    neighbours may be there; one direction finds a pair.  A visitor follows
    its neighbours to either side.
    """
    inside = away <= limit
    yield away <= limit + radius, resident & inside
    yield ~inside | (~resident & (away > limit - radius)), resident & ~inside


def fit_tree(points: np.ndarray, half: np.uint64, most: float, shards: list[int]) -> dict | int:
    """A tree whose leaves, numbered on through ``shards``, hold ``most`` sample points."""
    split = choose_split(points, half) if len(points) > most else None
    if split is None:
        shards.append(len(shards))
        return shards[-1]
    inside = _distance(points, split[0], half) <= split[1]
    return {"vantage": split[0], "limit": split[1],
            "sides": [fit_tree(points[inside], half, most, shards),
                      fit_tree(points[~inside], half, most, shards)]}


def route(tree: dict | int, points: np.ndarray, resident: np.ndarray, half: np.uint64,
          radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The shards that points go to: (shard, points, which of them are at home)."""
    if isinstance(tree, int):
        yield tree, points, resident
        return
    away = _distance(points, tree["vantage"], half)
    for child, (part, home) in zip(tree["sides"], sides(away, resident, tree["limit"], radius)):
        if part.any():
            yield from route(child, points[part], home[part], half, radius)


def compare(points: np.ndarray, resident: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links that join all neighbours of the residents, without listing every pair."""
    label = np.arange(len(points))
    for i in np.flatnonzero(resident):
        near = np.flatnonzero(np.bitwise_count(points ^ points[i]) <= max_bits)
        if len(near) == 1:
            continue
        groups = np.unique(label[near])
        if len(groups) > 1:
            yield from ((points[groups[0]], points[g]) for g in groups[1:])
            label[np.isin(label, groups)] = groups[0]


def find_links(points: np.ndarray, resident: np.ndarray, half: np.uint64, radius: int,
               max_bits: int) -> Iterator[tuple]:
    """Split the points of a shard further, then compare them in the leaves."""
    homes = points[resident]
    split = choose_split(homes, half) if len(homes) > LEAF else None
    if split is None:
        yield from compare(points, resident, max_bits)
        return
    away = _distance(points, split[0], half)
    for part, home in sides(away, resident, split[1], radius):
        if home.any():
            yield from find_links(points[part], home[part], half, radius, max_bits)


def similar_fingerprints(distinct: DataFrame, max_bits: int, sample: int,
                         shard_points: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints at most ``max_bits`` apart."""
    total = distinct.count()
    share = min(1.0, sample / max(1, total))
    chosen = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < share * 1_000_000)
    points = np.sort(np.array([r[0] for r in chosen.select("fingerprint").collect()],
                              dtype=np.int64).view(np.uint64))
    shards: list[int] = []
    most = max(8.0, shard_points * share)
    trees = []
    for half in HALVES:
        first = len(shards)
        trees.append((fit_tree(points, half, most, shards), half, first))
    upper_shards = trees[1][2]
    radius = max_bits // 2

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree, half, _ in trees:
                for shard, part, home in route(tree, own, np.ones(len(own), bool), half, radius):
                    yield pd.DataFrame({"shard": shard, "fingerprint": part.view(np.int64),
                                        "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        half = HALVES[int(shard["shard"].iloc[0] >= upper_shards)]
        found = find_links(shard["fingerprint"].to_numpy().view(np.uint64),
                           shard["home"].to_numpy(), half, radius, max_bits)
        links = np.array(list(dict.fromkeys(found)), dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"src": links[:, 0], "dst": links[:, 1]})

    dealt = distinct.select("fingerprint").mapInPandas(
        deal, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "src long, dst long")


def find_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                     id_column: str = "doc_id", text_column: str = "text",
                     sample: int = 1 << 16, shard_points: int = 1 << 14) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id of the group; null if no row
    of it has one) and ``group_key`` (one fingerprint that stands for the
    group).  Null texts count as empty; texts without words have the
    fingerprint zero and are linked like others.  Repeated rows are in one
    group.  ``sample`` bounds the fingerprints that fit the trees and
    ``shard_points`` is the aimed size of a shard; neither changes the result.
    """
    ship_by_value(sys.modules[__name__])
    members = store(docs.select(F.col(id_column).alias("doc_id"), fingerprint(
        F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = store(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                     "distinct-fingerprints")
    links = store(similar_fingerprints(distinct, max_bits, sample, shard_points), "links")
    grouped = connected_components(links).select(F.col("node").alias("fingerprint"),
                                                 F.col("component").alias("group_key"))
    groups = distinct.join(grouped, "fingerprint", "left").withColumn(
        "group_key", F.coalesce("group_key", "fingerprint"))
    first = groups.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    known = groups.join(first, "group_key").select("fingerprint", "group_key", "component_id")
    digits = [F.lpad(F.lower(F.hex(c)), 16, "0").alias(c) for c in ("fingerprint", "group_key")]
    return members.join(known, "fingerprint").select("doc_id", digits[0], "component_id", digits[1])


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies.

    The smallest id stays (a missing one only if there is no other), and of
    rows that repeat it one.
    """
    found = find_near_copies(docs, shingle_words, max_bits, id_column, text_column)
    stays = found.groupBy("group_key").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", "fingerprint")).alias("k"))
    stays = stays.select(F.col("k.doc_id").alias("_id"),
                         F.conv("k.fingerprint", 16, -10).cast("long").alias("_kept"))
    marked = docs.withColumn("_fingerprint", fingerprint(F.col(text_column), shingle_words))
    same = ((marked["_fingerprint"] == stays["_kept"]) & marked[id_column].eqNullSafe(stays["_id"]))
    return (marked.join(stays, same).dropDuplicates(["_kept", "_id"])
            .select(*docs.columns))
