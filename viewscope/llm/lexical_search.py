"""The documents that match a set of items best, by the words they share.

Every item (a question, a passage) is scored against all documents: rare terms
weigh more than common ones, and repeated or diluted ones less.  All sums are of
whole numbers, so results do not depend on their order.

The index is partitioned by term.  Documents are read once, in slices, into
lists of the documents that hold a term.  Terms have owners, which take turns
from the heaviest terms to the lightest.  The items travel from owner to owner
as bundles, one for each slice, with an accumulator for every document that may
still be among the best; each owner adds the scores of its terms.

A document is given up only if all later terms together could not lift it to
the score that enough documents of its slice have already.  So common terms,
which most documents hold, seldom make new accumulators, and the result is that
of scoring everything.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm import fingerprints
from viewscope.llm.fingerprints import BASES, Polynomial, stretches
from viewscope.session import ship_by_value, store

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes.maketrans(UPPER.encode(), LOWER.encode())
#: The bytes of terms: digits, letters and all that are not ASCII.
IN_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
#: Documents and bytes in a slice, at most (but for one longer text).
SLICE_DOCUMENTS, SLICE_BYTES = 4096, 1 << 22
#: Terms of items looked up in one pass over the documents, about.
PASS_TERMS = 1 << 20
#: No occurrence of a term adds more than its weight times this.
MOST = 10 ** 6
#: In place of a term: the row that lists all documents of a slice and their lengths.
LENGTHS = -1


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item (``item_id``, ``term``); rows that share an id are one item."""
    plain = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return (items.select("item_id", F.explode(F.split(plain, SEPARATORS)).alias("term"))
            .filter("term != ''").distinct())


def term_hashes(plain: bytes, polynomials: list[Polynomial]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where the terms of a text start, and their fingerprints."""
    letters = np.frombuffer(plain, np.uint8)
    edges = np.flatnonzero(np.diff(IN_TERM[letters], prepend=False, append=False))
    values = letters.astype(np.uint64) + np.uint64(1)
    return edges[::2], [p.hashes(values, edges[::2], edges[1::2]) for p in polynomials]


def texts_terms(texts: list[bytes], polynomials: list[Polynomial]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The terms of texts, a stretch at a time: the place of each one's text, and their fingerprints.

    Fingerprints take many times the memory of the text that they are made from.
    """
    for near in stretches(texts):
        own = texts[near]
        starts = np.cumsum([0] + [len(t) + 1 for t in own])[:-1]
        places, hashes = term_hashes(b" ".join(own).translate(PLAIN), polynomials)
        yield near.start + np.searchsorted(starts, places, side="right") - 1, hashes


def slices(texts: list[bytes]) -> Iterator[slice]:
    """Cut a list of texts into slices of bounded size."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and (i - first == SLICE_DOCUMENTS or size + len(text) > SLICE_BYTES):
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def invert(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For every slice of documents and term, the documents that hold it and how often.

    Columns: ``slice``, ``term`` (its place in ``terms``), ``docs`` (places in the
    slice) and ``times``.  The row ``LENGTHS`` has the ``ids`` of all documents of
    the slice, which are in their order, and how many terms each has.
    """
    polynomials = [Polynomial(b) for b in BASES]
    _, (one, other) = term_hashes(" ".join(terms).encode(), polynomials)
    order = np.argsort(one)
    known, check = one[order], other[order]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomials = [Polynomial(b) for b in BASES]
        for batch in batches:
            number = pc.min(batch["row"]).as_py()
            batch = batch.take(pc.sort_indices(batch["doc_id"]))
            texts = batch["text"].to_pylist()
            for part in slices(texts):
                n, found = part.stop - part.start, []
                lengths = np.zeros(n, np.int64)
                for doc, (one, other) in texts_terms(texts[part], polynomials):
                    at = np.minimum(np.searchsorted(known, one), len(known) - 1)
                    hit = (known[at] == one) & (check[at] == other)
                    found.append(order[at[hit]] * n + doc[hit])
                    lengths += np.bincount(doc, minlength=n)
                pairs, times = np.unique(np.concatenate(found), return_counts=True)
                term, first = np.unique(pairs // n, return_index=True)
                ends = np.concatenate([[0, n], n + np.append(first, len(pairs))[1:]]).astype(np.int32)
                lists = [np.concatenate([np.arange(n), pairs % n]), np.concatenate([lengths, times])]
                ids = batch["doc_id"].slice(part.start, n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(term) + 1, number + part.start)),
                    pa.array(np.append(LENGTHS, term).astype(np.int32)),
                    *[pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in lists],
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.full(len(term) + 1, n)).astype(np.int32)), ids)],
                    names=["slice", "term", "docs", "times", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(read, f"slice long, term int, docs array<int>, times array<int>, ids array<{kind}>")


def weigh_terms(lists: DataFrame, terms: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Weight and document count of each term, documents with terms, and their terms in all."""
    add = "aggregate(times, 0L, (total, n) -> total + {})"
    total = lists.filter(F.col("term") == LENGTHS).agg(
        F.sum(F.expr(add.format("int(n > 0)"))), F.sum(F.expr(add.format("n")))).first()
    documents, length = total[0] or 0, total[1] or 0
    held = F.sum(F.size("docs"))
    weight = F.floor(1000 * F.ln((2.0 * documents + 2) / (2 * held + 1)))
    found = lists.filter(F.col("term") >= 0).groupBy("term").agg(held.alias("held"), weight.alias("weight")).toPandas()
    weights, holding = np.zeros(terms, np.int64), np.zeros(terms, np.int64)
    weights[found["term"]], holding[found["term"]] = found["weight"], found["held"]
    return weights, holding, documents, length


def pass_owner(bundles: DataFrame, lists: DataFrame, items: list[np.ndarray], weights: np.ndarray,
               rest: np.ndarray, documents: int, length: int, best: int) -> DataFrame:
    """Add the scores of one owner's terms to the accumulators of all bundles.

    ``items`` has the owner's terms of each item and ``rest`` what later owners
    can add to an item's score at most.
    """
    def add(bundle: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        held = {t: (d, n.astype(np.int64)) for t, d, n in zip(own["term"], own["docs"], own["times"])}
        norm = 50 + 50 * held[LENGTHS][1] * documents // max(length, 1)
        before = {i: (d, s) for i, d, s in zip(bundle["item"], bundle["docs"], bundle["scores"])}
        parts, found = {}, []
        for item, terms in enumerate(items):
            score = np.zeros(len(norm), np.int64)
            if item in before:
                score[before[item][0]] = before[item][1]
            for term in terms:
                if term in held:
                    docs, times = held[term]
                    if term not in parts:
                        parts[term] = weights[term] * (10 ** 9 * times // (1000 * times + 20 * norm[docs]))
                    score[docs] += parts[term]
            enough = np.partition(score, -best)[-best] if len(score) > best else 0
            docs = np.flatnonzero((score > 0) & (score + rest[item] >= enough))
            if not rest[item]:
                docs = docs[np.argsort(-score[docs], kind="stable")[:best]]
            if len(docs):
                found.append((own["slice"].iloc[0], item, docs.astype(np.int32), score[docs]))
        return pd.DataFrame(found, columns=["slice", "item", "docs", "scores"])

    return (bundles.groupBy("slice").cogroup(lists.select("slice", "term", "docs", "times").groupBy("slice"))
            .applyInPandas(add, bundles.schema))


def search_pass(docs: DataFrame, wanted: DataFrame, best: int, owners: int) -> DataFrame:
    """The best documents of each slice for the items of one pass: ``number``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    rows = wanted.toPandas()
    terms, codes = np.unique(rows["term"].to_numpy(str), return_inverse=True)
    lists = store(invert(docs, terms.tolist()), "term-lists")
    weights, holding, documents, length = weigh_terms(lists, len(terms))
    heavy = np.argsort(-weights, kind="stable")
    done = np.cumsum(holding[heavy])
    owner = np.zeros(len(terms), np.int64)
    owner[heavy] = np.minimum((done - holding[heavy]) * owners // max(done[-1], 1), owners - 1)
    numbers, item = np.unique(rows["number"], return_inverse=True)
    most = np.zeros((owners + 1, len(numbers)), np.int64)
    np.add.at(most, (owner[codes], item), weights[codes] * MOST)
    later = most[::-1].cumsum(axis=0)[::-1]
    owned = spark.createDataFrame(pd.DataFrame({"term": np.append(LENGTHS, np.arange(len(terms))),
                                                "owner": np.append(LENGTHS, owner)}), "term int, owner int")
    lists_of = lists.join(owned, "term")
    bundles = spark.createDataFrame([], "slice long, item int, docs array<int>, scores array<long>")
    for turn in range(owners):
        own = owner[codes] == turn
        per_item = [codes[own & (item == i)] for i in range(len(numbers))]
        bundles = pass_owner(bundles, lists_of.filter(F.col("owner").isin(LENGTHS, turn)), per_item, weights,
                             later[turn + 1], documents, length, best)
    ids = lists.filter(F.col("term") == LENGTHS).select("slice", "ids")
    found = bundles.select("slice", "item", F.explode(F.arrays_zip("docs", "scores")).alias("hit")).join(ids, "slice")
    named = spark.createDataFrame(pd.DataFrame({"item": np.arange(len(numbers)), "number": numbers}), "item int, number long")
    return (found.select("item", F.col("ids")[F.col("hit.docs")].alias("doc_id"), F.col("hit.scores").alias("score"))
            .join(named, "item").select("number", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50, owners: int = 4, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The ``best`` highest-scoring documents for every item.

    Terms are runs of letters and digits (any character beyond ASCII counts as
    one), lower-cased (A-Z).  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score`` for documents that share a term with the item; equal scores go by
    ``doc_id``, null last.  ``items`` has ``item_id`` and ``text``; rows of one id, null
    included, are one item.  Null texts have no terms, repeated documents rank
    side by side, and items without terms and empty tables give no rows.
    """
    ship_by_value(sys.modules[__name__])
    ship_by_value(fingerprints)
    wanted = store(item_terms(items).withColumn("number", F.xxhash64("item_id")), "item-terms")
    passes = -(-wanted.count() // PASS_TERMS)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                        F.encode(F.coalesce(text_column, F.lit("")), "UTF-8").alias("text"))
    found = [search_pass(texts, wanted.filter(F.pmod("number", F.lit(passes)) == i).select("number", "term"), best, owners)
             for i in range(passes)]
    names = wanted.select("number", "item_id").distinct()
    if not found:
        return names.join(texts, F.lit(False)).select("item_id", F.lit(1).alias("rank"), "doc_id",
                                                      F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).join(names, "number").select("item_id", "rank", "doc_id", "score")
