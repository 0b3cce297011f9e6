"""Benchmark questions in training texts, re-parameterised ones included.

A question that reappears with other numbers and names still gives its answer
scheme away.  So texts are compared as templates: numbers, names and units
are replaced by placeholders of their type.  Windows of template words are
hash-joined with those of the benchmark.  A window then counts only if its
slots were filled consistently: where the benchmark repeats a value, the
document has to repeat its own.  Names are told by their capital, which a copy
in other letter case lacks; so windows are also compared with names spelled
out and letter case ignored.

The tasks that read the documents know the hashes of the benchmark's windows,
in blocks of bounded size, and pass on only windows that occur there, so the
documents' own windows are never shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.session import ship_by_value, store

WORD = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[%$€£°]")
#: Units and currencies that a question may exchange.
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms
    ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds
    minute minutes hour hours day days week weeks month months year years meter meters metre metres
    kilometer kilometers kilometre kilometres percent dollar dollars cent cents euro euros
    % $ € £ °""".split())
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Words whose hashes are remembered, and the factor that chains hashes to a window's.
REMEMBERED = 1 << 19
FACTOR = 0x9E3779B97F4A7C15
WINDOW_TYPE = "place int, hash long, template array<string>, filled array<string>"


def template_word(word: str) -> str:
    """The placeholder of a number, unit or capitalised word; other words in lower case."""
    if word[0].isdigit():
        return NUMBER
    if word.lower() in UNITS:
        return UNIT
    return NAME if len(word) > 1 and word[0].isupper() and word[1:].islower() else word.casefold()


def spelled_word(word: str) -> str:
    """As ``template_word``, but a name stays a word like others."""
    template = template_word(word)
    return word.casefold() if template == NAME else template


class WordHashes(dict):
    """The hash of each word with names spelled out, doubled; one more if the word is a name."""

    def __init__(self) -> None:
        from xxhash import xxh64_intdigest
        super().__init__()
        self.digest = xxh64_intdigest
        self.name = np.uint64(self.digest(NAME) >> 1)

    def __missing__(self, word: str) -> int:
        template = template_word(word)
        named = template == NAME
        read = word.casefold() if named else template
        value = self[word] = self.digest(read.encode("utf-8", "replace")) >> 1 << 1 | named
        return value


def window_hashes(words: list[str], known: WordHashes, size: int) -> np.ndarray:
    """Two hashes per window of ``size`` words: of its template, and with names spelled out."""
    if len(known) > REMEMBERED:
        known.clear()
    read = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    spelled = read >> np.uint64(1)
    hashes = np.stack([np.where(read & np.uint64(1), known.name, spelled), spelled])
    total = np.zeros((2, max(0, len(words) - size + 1)), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(FACTOR) + hashes[:, i:total.shape[1] + i]
    return total.view(np.int64)


def windows(text: str | None, known: WordHashes, size: int,
            wanted: np.ndarray | None = None) -> Iterator[tuple]:
    """Windows of a text (only those with a wanted hash): place, hash, template, words.

    A window with names comes in both forms.
    """
    words = WORD.findall(text) if text else []
    hashes = window_hashes(words, known, size)
    chosen = np.ones(hashes.shape, bool)
    chosen[1] = hashes[0] != hashes[1]
    if wanted is not None:
        own = hashes[chosen]
        chosen[chosen] = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
    for form, i in zip(*np.nonzero(chosen)):
        own = words[i:i + size]
        read = spelled_word if form else template_word
        yield int(i), int(hashes[form, i]), [read(w) for w in own], [w.casefold() for w in own]


def find_windows(table: DataFrame, keys: list[str], size: int,
                 wanted: np.ndarray | None = None) -> DataFrame:
    """The windows of column ``text`` with the key columns of their row."""
    kinds = dict(table.dtypes)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = [(*key, *w) for *key, text in zip(*[batch[k] for k in keys], batch["text"])
                     for w in windows(text, known, size, wanted)]
            yield pd.DataFrame(found, columns=[*keys, "place", "hash", "template", "filled"])

    return table.select(*keys, "text").mapInPandas(
        read, ", ".join([*[f"{k} {kinds[k]}" for k in keys], WINDOW_TYPE]))


def _consistent(pairs: Column) -> Column:
    """The matched windows that fill no slot value in two ways, or hold the benchmark's own values."""
    slots = F.array_distinct(F.flatten(F.transform(pairs, lambda w: F.transform(
        w["slots"], lambda s: F.struct(s["was"].alias("was"), s["now"].alias("now"))))))
    values = F.array_sort(F.transform(slots, lambda s: s["was"]))
    # Bound to a variable each, so both lists are made once and not once per window.
    double = F.flatten(F.transform(F.array(values), lambda all_values: F.array_distinct(F.filter(
        all_values, lambda v, i: (i > 0) & (v == F.get(all_values, i - 1))))))
    return F.flatten(F.transform(F.array(double), lambda twice: F.filter(
        pairs, lambda w: F.forall(w["slots"], lambda s: s["was"] == s["now"])
        | ~F.arrays_overlap(F.transform(w["slots"], lambda s: s["was"]), twice))))


def _matches(hits: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a document's and an item's window with one template, and the ``shift`` between them.

    Windows made of placeholders alone match everywhere in a series of numbers.
    So they are compared only at shifts where a window with words, or one that
    holds the item's own values, has found the item.
    """
    worded = F.exists("template", lambda w: ~w.isin(NUMBER, NAME, UNIT))
    hits, known = (t.withColumn("worded", worded).withColumn("values", F.xxhash64("filled"))
                   for t in (hits, known))
    found = [F.col("d.doc_id"), F.col("d.text_key"), F.col("b.item_id"),
             (F.col("d.place") - F.col("b.place")).alias("shift")]
    pair = [F.col("b.place").alias("place"), F.col("d.template").alias("kind"),
            F.col("b.filled").alias("was"), F.col("d.filled").alias("now")]
    same = F.col("d.template") == F.col("b.template")
    plain, plain_known = hits.filter(~F.col("worded")), known.filter(~F.col("worded"))
    by_words = store(hits.filter("worded").alias("d").join(known.filter("worded").alias("b"), "hash")
                     .filter(same).select(*found, *pair), "benchmark-pairs")
    first = plain_known.groupBy("item_id", "hash", "values").agg(F.min("place").alias("place"))
    by_values = plain.alias("d").join(first.alias("b"), ["hash", "values"]).select(*found)
    places = (by_words.select(*by_values.columns).unionByName(by_values).distinct()
              .join(plain_known, "item_id").withColumn("there", F.col("place") + F.col("shift")))
    at_places = plain.alias("d").join(places.alias("b"), (
        F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.text_key") == F.col("b.text_key"))
        & (F.col("d.place") == F.col("b.there")) & (F.col("d.hash") == F.col("b.hash")) & same))
    return by_words.unionByName(at_places.select(*found, *pair))


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8,
                         block: int = 1 << 21) -> DataFrame:
    """Documents that contain benchmark items, as they are or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A document contains an item if it has at least ``share`` of the item's
    windows, word for word in any letter case or filled consistently.  Returns one row per such pair: ``doc_id``,
    ``item_id``, ``share``, ``altered`` (some value was exchanged) and
    ``text_key`` (a hash of the text, to tell rows with one id apart).  Items
    of fewer than ``window`` words are too short to be recognised.  Null and
    empty texts contain nothing, rows that repeat an id and text give one row,
    empty tables an empty result.  At most ``block`` window hashes are looked up
    in one pass over the documents.
    """
    ship_by_value(sys.modules[__name__])
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL").dropDuplicates(["item_id"])
    known = store(find_windows(items, ["item_id"], window), "benchmark-windows")
    sizes = known.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    hashes = known.select("hash").distinct()
    blocks = -(-hashes.count() // block)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = None
    for i in range(max(1, blocks)):
        own = hashes.filter(F.pmod("hash", F.lit(max(1, blocks))) == i).collect()
        wanted = np.sort(np.array([r[0] for r in own] or [0], dtype=np.int64))
        found = find_windows(texts, ["doc_id", "text_key"], window, wanted)
        hits = found if hits is None else hits.unionByName(found)
    hits = store(hits, "benchmark-hits")
    slots = F.filter(F.arrays_zip("kind", "was", "now"), lambda s: s["kind"].isin(NUMBER, NAME, UNIT))
    matched = _matches(hits, known).withColumn("pair", F.struct("place", slots.alias("slots")))
    copies = (matched.groupBy("doc_id", "text_key", "item_id", "shift")
              .agg(F.collect_set("pair").alias("pairs"))
              .select("doc_id", "text_key", "item_id", F.explode(_consistent(F.col("pairs"))).alias("w")))
    changed = F.exists("w.slots", lambda s: s["was"] != s["now"])
    return (copies.groupBy("doc_id", "text_key", "item_id")
            .agg(F.count_distinct("w.place").alias("held"), F.max(changed).alias("altered"))
            .join(sizes, "item_id").withColumn("share", F.col("held") / F.col("windows"))
            .filter(F.col("share") >= share)
            .select("doc_id", "item_id", "share", "altered", "text_key"))


def drop_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark item."""
    found = (find_benchmark_texts(docs, benchmark)
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(found, same, "left_anti")
