"""Spellings that differ by one character, found without comparing all pairs.

Two words are one insertion, deletion or substitution apart only if they
become equal once at most one character is taken out of either.  So every word
is joined on the fingerprints of itself and of all its shortened forms.  Sums
over the characters before and after the gap give each fingerprint at once,
which keeps long texts cheap; the pairs found are then compared exactly.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.session import ship_by_value

BASE = 0x9E3779B97F4A7C15


def without_marks(text: str) -> str:
    """The canonical decomposition without combining marks, ``đ`` as ``d``."""
    if text.isascii():
        return text
    parts = unicodedata.normalize("NFD", text).replace("đ", "d")
    return "".join(c for c in parts if not unicodedata.category(c).startswith("M"))


def shortened(text: str) -> np.ndarray:
    """Fingerprints of a text and of every form that lacks one of its characters."""
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
    steps = np.full(len(letters) + 1, BASE, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[:-1])])
    back = np.uint64(pow(BASE, -1, 1 << 64))
    return np.unique(np.append(sums[:-1] + (sums[-1] - sums[1:]) * back, sums[-1])).view(np.int64)


def plain_form(text: Column) -> Column:
    """``without_marks`` for a column; null stays null."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_marks(t) for t in texts], dtype=object)

    return plain(text)


def one_edit_apart(words: DataFrame, column: str) -> DataFrame:
    """Pairs of different words one edit apart, both ways: ``column`` and ``other``.

    ``words`` holds every word once.  Words that share a shortened form differ
    from each other in one place, so no form is shared by more of them than
    there are characters to put there.
    """
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("array<long>")
    def forms(texts: pd.Series) -> pd.Series:
        return pd.Series([shortened(t) for t in texts], dtype=object)

    numbered = words.select(column, F.xxhash64(column).alias("number"))
    listed = numbered.select("number", F.explode(forms(column)).alias("form"))
    pairs = (listed.join(listed.withColumnRenamed("number", "near"), "form")
             .filter(F.col("number") != F.col("near")).select("number", "near").distinct())
    others = numbered.select(F.col("number").alias("near"), F.col(column).alias("other"))
    return (pairs.join(numbered, "number").join(others, "near")
            .filter(F.levenshtein(column, "other", 1) >= 0).select(column, "other"))


def better_spellings(counts: DataFrame, key: str, weight: str, least_length: int = 5) -> DataFrame:
    """For every key the alike key of greatest weight, if that exceeds its own.

    Keys are alike if their plain forms are equal, or one edit apart and both
    of ``least_length`` characters or more.  Returns ``key``, ``weight``,
    ``suggestion`` and ``suggestion_`` + ``weight``; ties go to the smallest key.
    """
    best = lambda c: F.min(F.struct((-F.col(weight)).alias("less"), F.col(key).alias("key"))).alias(c)
    plain = counts.select(key, weight, plain_form(F.col(key)).alias("plain"))
    groups = plain.groupBy("plain").agg(best("best"))
    near = one_edit_apart(groups.filter(F.length("plain") >= least_length).select("plain"), "plain")
    around = (near.join(groups.select(F.col("plain").alias("other"), "best"), "other")
              .select("plain", "best").unionByName(groups).groupBy("plain").agg(F.min("best").alias("best")))
    return (plain.join(around, "plain").filter(-F.col("best.less") > F.col(weight))
            .select(key, weight, F.col("best.key").alias("suggestion"),
                    (-F.col("best.less")).alias(f"suggestion_{weight}")))
