"""Text cleaning.

Raw ids arrive padded with spaces or tabs, and sometimes as the four-letter
placeholder ``NULL``.  ``clean_text`` is the one rule used for every id:
strip white space of any kind at both ends, then turn the exact,
case-sensitive text ``NULL`` into a real null.  An empty string stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space (tabs, no-break and ideographic
# spaces included); ``(?U)`` switches \s to the Unicode definition.
WHITESPACE_CLASS = r"(?U)\s"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
PLACEHOLDER_NULL = "NULL"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Strip white space, then map the placeholder text ``NULL`` to null."""
    return F.nullif(strip_space(c), F.lit(PLACEHOLDER_NULL))


def keyword_key(c) -> Column:
    """Lookup key of a keyword: stripped and lower-cased.

    Composed and decomposed Unicode spellings stay different keys.
    """
    return F.lower(strip_space(c))


def blank_to_null(c) -> Column:
    """``''`` becomes null; anything else, padding included, is kept."""
    return F.nullif(_col(c), F.lit(""))
