"""Shards along a Hilbert curve through the documents' metadata.

Each metadata column is quantised to a grid axis with about as many
documents in every step.  The Hilbert curve visits the cells of that grid so
that neighbours on the curve are neighbours on every axis; cutting the curve
into equal runs gives shards that cover a small range of *each* column, and
a reader that filters on any of them skips most files by their statistics.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.ordering import store_in_order, with_positions
from viewscope.session import ship_by_value

#: Characters of a text column that take part in its order, after the prefix that all values share.
ORDER_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells, an (n, axes) array below 2**bits.

    Walks from the coarsest bit to the finest.  At each level the cell's
    corner, seen in the orientation of the enclosing cube, is the next digit
    of the position in Gray code; the corner then determines how the curve
    is turned and mirrored inside it.
    """
    n, axes = cells.shape
    full = (1 << axes) - 1
    corner_bits = np.zeros((n, bits), dtype=np.int64)
    for axis in range(axes):
        for level in range(bits):
            bit = (cells[:, axis] >> (bits - 1 - level)) & 1
            corner_bits[:, level] |= bit << axis
    entry = np.zeros(n, dtype=np.int64)
    turn = np.zeros(n, dtype=np.int64)
    position = np.zeros(n, dtype=np.int64)
    gray = np.arange(full + 1) ^ (np.arange(full + 1) >> 1)
    rank = np.argsort(gray)
    first = np.array([0 if w == 0 else gray[2 * ((w - 1) // 2)] for w in range(full + 1)])
    ones = np.array([_trailing_ones(w) for w in range(full + 1)])
    inner = np.array([0 if w == 0 else (ones[w - 1] if w % 2 == 0 else ones[w]) % axes
                      for w in range(full + 1)])
    for level in range(bits):
        shift = (turn + 1) % axes
        seen = corner_bits[:, level] ^ entry
        seen = ((seen >> shift) | (seen << (axes - shift))) & full
        digit = rank[seen]
        position = (position << axes) | digit
        start = first[digit]
        entry = entry ^ (((start << shift) | (start >> (axes - shift))) & full)
        turn = (turn + inner[digit] + 1) % axes
    return position


def _trailing_ones(value: int) -> int:
    count = 0
    while value & 1:
        value, count = value >> 1, count + 1
    return count


def _as_number(docs: DataFrame, column: str) -> Column:
    """A number that orders as the column does; null for null.

    Texts are read as a number from the bytes that follow their common
    prefix.
    """
    kind = dict(docs.dtypes)[column]
    if kind in ("date", "timestamp", "timestamp_ntz"):
        return F.unix_timestamp(F.col(column).cast("timestamp")).cast("double")
    if kind != "string":
        return F.col(column).cast("double")
    low, high = docs.agg(F.min(column), F.max(column)).first()
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    rest = F.hex(F.substring(F.encode(F.col(column), "UTF-8"), shared + 1, ORDER_BYTES))
    return F.conv(F.rpad(rest, 2 * ORDER_BYTES, "0"), 16, 10).cast("double")


def hilbert_shards(docs: DataFrame, shards: int = 24,
                   dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), bits: int = 6,
                   id_column: str = "doc_id", text_column: str = "text",
                   within: list[Column] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deal all documents to ``shards`` runs of the Hilbert curve.

    Document counts of two shards differ by one at most.  Returns one row
    per input row: ``doc_id``, ``size`` (UTF-8 bytes and 8 more),
    ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (0, 1, ... in the
    shard), ``grown_shard`` (null: another shard count deals anew) and
    ``curve``, and the columns named in ``carry``.  ``within`` orders the
    documents that share a cell; the text's checksum and the id follow.  A null text has no bytes, a null
    dimension takes the lowest step.  An empty table gives an empty result.
    """
    ship_by_value(sys.modules[__name__])
    text = F.coalesce(F.col(text_column), F.lit(""))
    columns = [docs[c] for c in dict.fromkeys(dimensions)]
    facts = docs.select(*columns)
    numbers = [_as_number(facts, c) for c in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = facts.agg(*[F.percentile_approx(n, steps, 10_000) for n in numbers]).first()
    cuts = [np.unique(f) if f else np.zeros(0) for f in found]

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        axes = []
        for cut, name in zip(cuts, values.columns):
            own = values[name].fillna(-np.inf).to_numpy(dtype=float)
            step = np.searchsorted(cut, own, side="left")
            axes.append(step * ((1 << bits) - 1) // max(1, len(cut)))
        return pd.Series(hilbert_index(np.stack(axes, axis=1).astype(np.int64), bits))

    place = F.struct(*[n.alias(f"d{i}") for i, n in enumerate(numbers)])
    light = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), curve(place).alias("curve"),
        *[c.alias(f"_w{i}") for i, c in enumerate(within or [])], *carry)
    order = ["curve", *[f"_w{i}" for i in range(len(within or []))], "text_crc32", "doc_id"]
    ordered = store_in_order(light, [F.col(c) for c in order], "curve")
    total = ordered.count()
    shard = F.expr(f"cast(position * {shards} div {max(1, total)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (with_positions(ordered, [], "position").withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("position") - first).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "curve", *carry))
