"""Phrases whose words occur together more often than apart.

Every run of up to a few words is a candidate, far too many to shuffle as
texts.  So runs are counted by Rabin-Karp fingerprints: the sums of a
polynomial over all bytes before each place give the fingerprint of any word,
and those over all words the fingerprint of any run, with a few array
operations for a whole batch of documents.

1. Tasks count the fingerprints of their words and pairs, each with a pointer
   to one occurrence; the shuffle adds the counts up.
2. Longer runs are counted in a second pass, and only where every pair of
   neighbours may be frequent, which a bit map of fixed size tells.
3. Only for frequent fingerprints the words are read, in the text that their
   pointer names, where the run is found again by its fingerprint.

Two polynomials make up a fingerprint.  Runs that agree in one differ in the
other, so they keep counts of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm import fingerprints
from viewscope.llm.fingerprints import BASES, Polynomial, stretches
from viewscope.session import ship_by_value, store

#: The end of a piece of text; a byte that no UTF-8 text holds.
BREAK = 0xFF
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS,
                        b"abcdefghijklmnopqrstuvwxyz " + bytes([BREAK]) * len(BREAKS))
WORD = r"[^ \t.,;:!?\n\x0B\f\r]++"
#: Bits (as a power of two) of the map of frequent pairs.
MAP_BITS = 27
#: Runs merged in a task before they are shuffled, and bytes of text whose runs
#: are listed at once.  Both only bound a task's memory: Spark adds the counts up.
MERGED = 1 << 18
LISTED = 1 << 18
COUNTED = "fingerprint long, other long, occurrences long, text_key long"


class Runs:
    """The words of plain texts and the runs they form within a piece."""

    def __init__(self, texts: list[bytes], lang_keys: np.ndarray, polynomials: list[Polynomial]) -> None:
        self.plain = bytes([BREAK]).join(texts)
        letters = np.frombuffer(self.plain, np.uint8)
        edges = np.flatnonzero(np.diff((letters != 32) & (letters != BREAK), prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(letters == BREAK), self.starts)
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        self.text = np.searchsorted(firsts, self.starts, side="right") - 1
        self.lang = lang_keys[self.text].view(np.uint64)
        values = letters.astype(np.uint64) + np.uint64(1)
        self.polynomials = polynomials
        self.words = [p.hashes(values, self.starts, self.ends) for p in polynomials]

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``size`` words: their first words and both fingerprints, one with the language."""
        last = max(0, len(self.starts) - size + 1)
        first = np.flatnonzero(self.pieces[:last] == self.pieces[size - 1:][:last])
        one, other = (p.hashes(w, first, first + size) for p, w in zip(self.polynomials, self.words))
        return first, one ^ self.lang[first], other


def merged(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Runs of equal fingerprints counted together, with the greatest ``text_key``."""
    one, other, key = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(one)
    one, other, key = one[order], other[order], key[order]
    new = np.flatnonzero((one[1:] != one[:-1]) | (other[1:] != other[:-1])) + 1
    new = np.concatenate([[0], new])[:len(one)]
    return pd.DataFrame({"fingerprint": one[new].view(np.int64), "other": other[new].view(np.int64),
                         "occurrences": np.diff(np.append(new, len(one))),
                         "text_key": np.maximum.reduceat(key, new) if len(key) else key})


def runs_of_batches(batches: Iterator[pd.DataFrame], sizes: range, pairs: np.ndarray | None = None
                    ) -> Iterator[pd.DataFrame]:
    """The runs of some texts, merged within bounded parts of them."""
    polynomials = [Polynomial(b) for b in BASES]
    parts, held = [], 0
    for batch in batches:
        texts, keys, langs = batch["text"].to_numpy(), batch["text_key"].to_numpy(), batch["lang_key"].to_numpy()
        for part in stretches(texts, LISTED):
            runs = Runs([t.translate(PLAIN) for t in texts[part]], langs[part], polynomials)
            if pairs is not None:
                first, pair, _ = runs.of(2)
                slot = pair >> np.uint64(64 - MAP_BITS)
                known = np.zeros(len(runs.starts) + 1, np.int64)
                known[first + 1] = pairs[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                known = np.cumsum(known)
            for size in sizes:
                first, one, other = runs.of(size)
                if pairs is not None:
                    kept = known[first + size - 1] - known[first] == size - 1
                    first, one, other = first[kept], one[kept], other[kept]
                parts.append((one, other, keys[part][runs.text[first]]))
                held += len(first)
            if held >= MERGED:
                yield merged(parts)
                parts, held = [], 0
    if parts:
        yield merged(parts)


def count_runs(texts: DataFrame, sizes: range, pairs: np.ndarray | None = None) -> DataFrame:
    """Occurrences of every run of ``sizes`` words per language, by fingerprint.

    ``texts`` has ``text`` (bytes), ``text_key`` and ``lang_key``; the greatest key of
    a text with the run points to it.  With ``pairs`` only runs whose neighbours
    are all in that bit map are counted.
    """
    return (texts.mapInPandas(lambda batches: runs_of_batches(batches, sizes, pairs), COUNTED)
            .groupBy("fingerprint", "other")
            .agg(F.sum("occurrences").alias("occurrences"), F.max("text_key").alias("text_key")))


def pair_map(counted: DataFrame) -> np.ndarray:
    """A bit map of frequent fingerprints; its size does not depend on their number."""
    slots = counted.select(F.shiftrightunsigned("fingerprint", 64 - MAP_BITS).alias("slot"))
    filled = (slots.groupBy(F.shiftright("slot", 5).alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 31 AS INT)))").alias("bits")).toPandas())
    bits = np.zeros(1 << (MAP_BITS - 5), "<u4")
    bits[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def read_runs(texts: DataFrame, counted: DataFrame, longest: int) -> DataFrame:
    """The words of counted runs, read where their keys point: ``lang``, ``phrase``, ``words``, ``occurrences``."""
    columns = ["fingerprint", "other", "occurrences"]
    pointers = counted.groupBy("text_key").agg(*[F.collect_list(c).alias(c) for c in columns])
    wanted = texts.join(pointers, "text_key").select("lang", "lang_key", "text", *columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        polynomials = [Polynomial(b) for b in BASES]
        for batch in batches:
            plain = [t.translate(PLAIN) for t in batch["text"]]
            for part in stretches(plain):
                runs = Runs(plain[part], batch["lang_key"].to_numpy()[part], polynomials)
                known, check, times = (np.concatenate(list(batch[c][part])) for c in columns)
                order = np.argsort(known.view(np.uint64))
                known, check, times = known[order].view(np.uint64), check[order].view(np.uint64), times[order]
                for size in range(1, longest + 1):
                    first, one, other = runs.of(size)
                    at = np.minimum(np.searchsorted(known, one), len(known) - 1)
                    hit = np.flatnonzero((known[at] == one) & (check[at] == other))
                    found, place = np.unique(at[hit], return_index=True)
                    first = first[hit[place]]
                    phrases = [b" ".join(filter(None, runs.plain[a:b].split(b" "))).decode("utf-8", "replace")
                               for a, b in zip(runs.starts[first], runs.ends[first + size - 1])]
                    langs = [batch["lang"].iloc[part.start + i] for i in runs.text[first]]
                    yield pd.DataFrame({"lang": pd.Series(langs, dtype=object), "phrase": pd.Series(phrases, dtype=object),
                                        "words": size, "occurrences": times[found]})

    return wanted.mapInPandas(read, "lang string, phrase string, words int, occurrences long").distinct()


def scored_phrases(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut.

    ``counts`` has ``lang``, ``phrase``, ``words`` and ``occurrences`` of every
    frequent run.  Leaves out phrases that a longer one mostly accounts for.
    """
    listed = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(listed, start, length), " ")
    several = counts.filter("words > 1")
    cuts = several.select("lang", "phrase", "words", F.col("occurrences").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("head"), part(k + 1, F.col("words") - k).alias("tail")))).alias("cut"))
    head, tail = (counts.select("lang", F.col("phrase").alias(side), F.col("occurrences").alias(name))
                  for side, name in (("head", "l"), ("tail", "r")))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) "
                   "div (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    weakest = (cuts.select("lang", "phrase", "words", "a", "cut.*").join(head, ["lang", "head"])
               .join(tail, ["lang", "tail"]).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: part(at, n))))
    longer = (several.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "occurrences")
              .groupBy("lang", "phrase").agg(F.max("occurrences").alias("within")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    covered = F.coalesce(100 * wide("within") >= covered_percent * wide("a"), F.lit(False))
    return weakest.join(longer, ["lang", "phrase"], "left").filter(~covered).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80,
                 best: int = 2000, id_column: str = "doc_id", text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``best`` phrases of every language by how much their words stick together.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and split at
    spaces and tabs.  A phrase has 2 to ``longest`` words and ``least``
    occurrences or more (``a``).  Cut into two parts that occur ``l`` and ``r``
    times, it scores 2,000,000 * a / (l + r), rounded down; its weakest cut
    counts.  Phrases that lie in a longer one with ``covered_percent`` of their
    occurrences are left out.  Ties go to more occurrences, then to the phrase.
    Ids only spread copies of a text over the tasks; null and repeated ones do no harm.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``.  A null language is ``und``, a null text is
    empty, repeated rows count each time, an empty table gives an empty result.
    """
    ship_by_value(sys.modules[__name__])
    ship_by_value(fingerprints)
    lang, text = F.coalesce(lang_column, F.lit("und")), F.coalesce(text_column, F.lit(""))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"),
                        F.encode(text, "UTF-8").alias("text"), F.xxhash64(F.col(id_column), lang, text).alias("text_key"))
    light, frequent = texts.drop("lang"), F.col("occurrences") >= least
    runs = store(count_runs(light, range(1, 3)).filter(frequent), "frequent-pairs")
    if longest > 2:
        runs = runs.unionByName(store(count_runs(light, range(3, longest + 1), pair_map(runs))
                                      .filter(frequent), "frequent-runs"))
    phrases = scored_phrases(store(read_runs(texts, runs, longest), "frequent-phrases"), covered_percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    words = docs.select(lang.alias("lang"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n"))
    return (ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
