"""Code lengths of texts under a context tree that the whole corpus fills.

Context-tree weighting predicts a byte bit by bit.  Every place in the byte's
binary tree has counts of zeros and ones for each context, from none to the
last few bytes, and each context estimates the next bit from its own counts
(Krichevsky and Trofimov).  How far a context is trusted against the longer
ones follows from how well either would have coded the training texts, so
all depths are mixed without a parameter to tune.

The tree is a table with one row per context and place.  Counts are added up
from the deepest contexts to the empty one, estimates are mixed on the way
back, one join per depth.  It grows with the corpus and is never sent whole to
a task: documents form bundles of bounded size, and each bundle is brought
together with the entries for the byte sequences that it holds.

The same bundles carry word counts for a plain model of single words, the
base to compare with.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm import fingerprints
from viewscope.llm.fingerprints import BASES, Polynomial, stretches
from viewscope.llm.labelled import held_out
from viewscope.session import ship_by_value, store

#: Stands before and after every text; a byte that no UTF-8 text holds.
EDGE = 0xFF
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Bytes of text in a bundle, about.
BUNDLE = 1 << 25
#: Texts, counts and contexts stay on disk to the end, so they are packed tightly.
CODEC = "zstd"


def added_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of ``times`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[new], np.add.reduceat(times[order], new, dtype=np.int64) if len(new) else times.astype(np.int64)


class Read:
    """The words and byte sequences of some texts, each with the number of its text.

    The keys of words are negative, those of sequences are not.
    """

    def __init__(self, texts: list[bytes], depth: int, polynomial: Polynomial) -> None:
        edge = bytes([EDGE]) * depth
        whole = edge + edge.join(t.translate(LOWER) for t in texts) + edge
        letters = np.frombuffer(whole, np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = depth + np.concatenate([[0], np.cumsum(lengths + depth)[:-1]])
        inside = (letters != 32) & ((letters < 9) | (letters > 13)) & (letters != EDGE)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        values = letters.astype(np.uint64)
        self.word_text = np.searchsorted(first, edges[::2], side="right") - 1
        hashes = polynomial.hashes(values + np.uint64(1), edges[::2], edges[1::2])
        self.words = (hashes | np.uint64(1 << 63)).view(np.int64)
        self.text = np.repeat(np.arange(len(texts)), lengths + 1)
        places = np.arange(len(self.text)) + np.repeat(first - np.cumsum(lengths + 1) + lengths + 1, lengths + 1)
        self.sequences = np.zeros(len(places), np.int64)
        for back in range(depth, -1, -1):
            self.sequences = self.sequences << 8 | letters[places - back]


def bundled(texts: DataFrame) -> DataFrame:
    """Add the ``bundle`` of every text: neighbours of about ``BUNDLE`` bytes, named by the first one's ``row``."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, size = None, 0
        for batch in batches:
            names = []
            for row, length in zip(batch["row"].to_pylist(), pc.binary_length(batch["text"]).to_pylist()):
                if bundle is None or size + length > BUNDLE:
                    bundle, size = row, 0
                size += length
                names.append(bundle)
            yield batch.set_column(batch.schema.get_field_index("row"), "bundle", pa.array(names, pa.int64()))

    kinds = ", ".join(f"{'bundle' if c == 'row' else c} {kind}" for c, kind in texts.dtypes)
    return texts.mapInArrow(name, kinds)


def count_by_bundle(texts: DataFrame, depth: int) -> DataFrame:
    """Every ``key`` of each ``bundle`` and how often its training texts hold it.

    A bundle that is read in several batches has a row from each.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        polynomial = Polynomial(BASES[0])
        for batch in batches:
            for bundle, rows in batch.groupby("bundle"):
                own, learns = list(rows["text"]), ~rows["held_out"].to_numpy(bool)
                parts = [], []
                for part in stretches(own):
                    read = Read(own[part], depth, polynomial)
                    for found, keys, text in zip(parts, (read.sequences, read.words), (read.text, read.word_text)):
                        found.append(added_up(keys, learns[part][text]))
                for found in parts:
                    keys, times = added_up(*map(np.concatenate, zip(*found)))
                    yield pd.DataFrame({"bundle": bundle, "key": keys, "seen": times})

    return texts.select("bundle", "held_out", "text").mapInPandas(count, "bundle long, key long, seen long")


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x`` from 0.5 on (Stirling's series)."""
    shifted, product = x + 6, x
    for i in range(1, 6):
        product = product * (x + i)
    return ((shifted - 0.5) * F.log(shifted) - shifted + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * shifted) - 1 / (360 * shifted ** 3) - F.log(product))


def weighted_levels(sequences: DataFrame, depth: int) -> list[DataFrame]:
    """The context tree, one table per depth from the empty context on.

    ``sequences`` has the last ``depth`` bytes and the next one as ``key`` and
    how often they were ``seen``.  A node's ``key`` is its context followed by
    its place in the binary tree of the next byte.  ``trust`` is the weight of
    its own estimate ``one`` (that the next bit is set) against longer contexts.
    """
    symbol = F.col("key").bitwiseAND(255)
    branches = F.array(*[F.struct(
        (F.shiftright("key", 8) * 256 + (1 << k) + F.shiftright(symbol, 8 - k)).alias("key"),
        F.shiftright(symbol, 7 - k).bitwiseAND(1).alias("bit")) for k in range(8)])
    nodes = (sequences.select("seen", F.inline(branches)).groupBy("key")
             .agg(F.sum(F.col("seen") * (1 - F.col("bit"))).alias("zeros"),
                  F.sum(F.col("seen") * F.col("bit")).alias("ones")))
    zeros, ones = F.col("zeros"), F.col("ones")
    alone = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)
    levels = []
    for length in range(depth, -1, -1):
        nodes = nodes.withColumn("alone", alone)
        if length == depth:
            nodes = nodes.withColumn("coded", F.col("alone")).withColumn("trust", F.lit(1.0))
        else:
            top = F.greatest("alone", "longer")
            mixed = top + F.log((F.exp(F.col("alone") - top) + F.exp(F.col("longer") - top)) / 2)
            nodes = (nodes.withColumn("coded", mixed)
                     .withColumn("trust", F.exp(F.col("alone") - F.col("coded")) / 2))
        nodes = store(nodes.select("key", "zeros", "ones", "coded", "trust",
                                   ((ones + 0.5) / (zeros + ones + 1)).alias("one")), f"contexts-{length}", CODEC)
        levels.append(nodes)
        nodes = nodes.groupBy(F.col("key").bitwiseAND((1 << 8 * length) - 1).alias("key")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("longer"))
    return levels[::-1]


def predictions(levels: list[DataFrame]) -> DataFrame:
    """The mixed estimate ``one`` of every node of the deepest level.

    On the way down ``mixed`` holds what shorter contexts have contributed and
    ``rest`` the weight left over.  Contexts that no training text holds add
    nothing; the last one before them takes the rest.
    """
    state = None
    for length, nodes in enumerate(levels):
        own = nodes.select("key", "trust", "one", (F.col("zeros") + F.col("ones") > 0).alias("known"))
        if state is None:
            state = own.select("key", (F.col("trust") * F.col("one")).alias("mixed"),
                               (1 - F.col("trust")).alias("rest"), F.col("one").alias("last"))
            continue
        shorter = F.col("key").bitwiseAND((1 << 8 * length) - 1)
        joined = own.withColumn("shorter", shorter).join(state.withColumnRenamed("key", "shorter"), "shorter")
        known = lambda new, old: F.when(F.col("known"), new).otherwise(F.col(old))
        state = joined.select(
            "key", known(F.col("mixed") + F.col("rest") * F.col("trust") * F.col("one"), "mixed").alias("mixed"),
            known(F.col("rest") * (1 - F.col("trust")), "rest").alias("rest"), known(F.col("one"), "last").alias("last"))
    return state.select("key", (F.col("mixed") + F.col("rest") * F.col("last")).alias("one"))


def sequence_scores(sequences: DataFrame, depth: int) -> DataFrame:
    """The log10 probability (``value``) of each sequence's last byte after those before it."""
    nodes = predictions(weighted_levels(sequences, depth))
    contexts = (nodes.groupBy(F.shiftright("key", 8).alias("context"))
                .agg(F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(255), "one"))).alias("ones")))
    symbol = F.col("key").bitwiseAND(255)
    bits = []
    for k in range(8):
        one = F.col("ones")[F.shiftright(symbol, 8 - k) + (1 << k)]
        bits.append(F.log10(F.when(F.shiftright(symbol, 7 - k).bitwiseAND(1) == 1, one).otherwise(1 - one)))
    return (sequences.withColumn("context", F.shiftright("key", 8)).join(contexts, "context")
            .select("key", sum(bits[1:], bits[0]).alias("value")))


def score_bundles(texts: DataFrame, entries: DataFrame, depth: int, ends: int, tokens: int,
                  distinct: int) -> DataFrame:
    """Bring each bundle's texts together with its entries (``key``, ``value``)."""
    def score(docs: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        polynomial = Polynomial(BASES[0])
        order = np.argsort(table["key"].to_numpy())
        keys, values = table["key"].to_numpy()[order], table["value"].to_numpy()[order]
        own, results = list(docs["text"]), []
        for part in stretches(own):
            read, n = Read(own[part], depth, polynomial), len(own[part])
            total = np.bincount(read.text, values[np.searchsorted(keys, read.sequences)], n)
            seen = values[np.searchsorted(keys, read.words)]
            base = np.bincount(read.word_text, np.log10((seen + 1) / (tokens + distinct + 1)), n)
            results.append(pd.DataFrame({
                "n_tokens": np.bincount(read.word_text, minlength=n) + 1,
                "n_known": np.bincount(read.word_text, seen > 0, n).astype(np.int64) + (ends > 0),
                "base_score": base + math.log10((ends + 1) / (tokens + distinct + 1)), "score": total,
                "bits_per_byte": -total * math.log2(10) / (np.array([len(t) for t in own[part]]) + 1)}))
        found = pd.concat(results, ignore_index=True)
        found.insert(0, "doc_id", docs["doc_id"].to_numpy())
        found.insert(1, "held_out", docs["held_out"].to_numpy())
        found.insert(4, "train_tokens", tokens)
        return found

    schema = (f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, "
              "train_tokens long, base_score double, score double, bits_per_byte double")
    return (texts.select("bundle", "doc_id", "held_out", "text").groupBy("bundle")
            .cogroup(entries.groupBy("bundle")).applyInPandas(score, schema))


def score_texts(docs: DataFrame, depth: int = 4, folds: int = 7, fold: int = 2, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text under the context tree and under single-word counts.

    Both learn from all texts outside fold ``fold``, lower-cased (A-Z).  The tree
    predicts each byte and the end of the text from up to ``depth`` bytes.  Returns
    one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability of the tokens by their counts, plus one each),
    ``score`` (log10 probability of the text) and ``bits_per_byte``.  A null text
    is an empty one and still has an end to predict; repeated rows count each time;
    without training texts every bit has probability 1/2; an empty table gives an
    empty result.
    """
    ship_by_value(sys.modules[__name__])
    ship_by_value(fingerprints)
    whole = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    learnt = ~held_out(F.col(id_column), folds, fold)
    texts = store(bundled(docs.select(F.col(id_column).alias("doc_id"), (~learnt).alias("held_out"), whole.alias("text"),
                                      F.monotonically_increasing_id().alias("row"))), "model-texts", CODEC)
    ends = docs.filter(learnt).count()
    counts = store(count_by_bundle(texts, depth), "bundle-counts", CODEC)
    totals = store(counts.groupBy("key").agg(F.sum("seen").alias("seen")), "corpus-counts", CODEC)
    words = totals.filter("key < 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    scores = sequence_scores(totals.filter("key >= 0"), depth)
    values = scores.unionByName(words.select("key", F.col("seen").cast("double").alias("value")))
    entries = counts.select("bundle", "key").join(values, "key")
    return score_bundles(texts, entries, depth, ends, tokens + ends, distinct + (ends > 0))
