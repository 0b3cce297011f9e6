"""Labelled documents: which rows may teach a model, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.session import store


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves remainder ``fold``; a null id counts as ''."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % folds == fold


def training_documents(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                       most: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out fold: ``text`` and ``label``.

    The labels are chosen first, by the hash of their id, so only a table of
    known size is broadcast and no text is shuffled.  A document labelled
    twice counts as the higher label; null labels and ids are left out.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .filter(~held_out(F.col("doc_id"), folds, fold))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return store(found.select(F.coalesce("text", F.lit("")).alias("text"), "label"), f"{label}-sample")
