"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a null value; it must stay exactly this so keys
# match those produced by other tools over the same data.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols, null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    A null value hashes ``NULL_KEY_TOKEN`` (or ``''`` when ``null_as_empty``).
    """
    token = F.lit("" if null_as_empty else NULL_KEY_TOKEN)
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), token)
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
