"""Token counts for every context limit, from an exact histogram of lengths.

Documents are encoded once and counted by their length in tokens.  Sums over
the histogram from its long end then answer, for any limit, how many
documents exceed it, how many tokens they hold and how many tokens remain
when every document is cut at the limit, as well as exact quantiles.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.session import ship_by_value

#: How the public byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
#: White space too long for the pattern's own search, with a character after it.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{10000,}}+(?!\Z)")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def parts(text: str) -> Iterator[str]:
    """Cut a text where its tokens are cut anyway: around all but the last character of long white space."""
    start = 0
    for space in LONG_SPACE.finditer(text):
        yield text[start:space.start()]
        yield text[space.start():space.end() - 1]
        start = space.end() - 1
    yield text[start:]


def encoded_length(text: Column, ranks_path: str | None = None) -> Column:
    """Tokens of a text under a byte-level BPE; 0 for a null or empty one.

    ``ranks_path`` names a file of token ranks (``base64 rank`` per line),
    by default ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR.
    The file is read once here and travels with the task.
    """
    ship_by_value(sys.modules[__name__])
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoder(ranks).encode_ordinary
        return pd.Series([sum(len(encode(p)) for p in parts(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, text_column: str = "text",
                     ranks_path: str | None = None) -> DataFrame:
    """One row per length in tokens that occurs, with suffix sums.

    Columns: ``length``, ``documents`` of that length, ``longer_documents``
    and ``longer_tokens`` (strictly longer), ``total_documents``,
    ``total_tokens``, ``truncated_tokens`` (left when every document is cut at
    this length) and ``share_within`` (documents no longer than this: the
    length is the quantile of that share).  Null texts count as length 0,
    repeated rows count each time, an empty table gives an empty result.
    """
    lengths = (docs.select(encoded_length(F.col(text_column), ranks_path).alias("length"))
               .groupBy("length").agg(F.count(F.lit(1)).alias("documents")))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("length") * F.col("documents")
    zero = F.lit(0).cast("long")
    return (lengths.withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), zero))
            .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), zero))
            .withColumn("total_documents", F.sum("documents").over(everything))
            .withColumn("total_tokens", F.sum(tokens).over(everything))
            .withColumn("truncated_tokens", F.col("total_tokens") - F.col("longer_tokens")
                        + F.col("length") * F.col("longer_documents"))
            .withColumn("share_within", 1 - F.col("longer_documents") / F.col("total_documents")))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For every context limit, longer documents and the tokens left after cutting at it.

    A limit between two lengths that occur follows from the shorter one.
    Columns: ``context_limit``, ``longer_documents``, ``truncated_tokens``.
    """
    wanted = histogram.select("*", F.explode(F.lit(sorted(set(limits)))).alias("context_limit"))
    over = F.col("length") > F.col("context_limit")
    return wanted.groupBy("context_limit").agg(
        F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("longer_documents"),
        F.sum(F.least("length", "context_limit") * F.col("documents")).alias("truncated_tokens"))
