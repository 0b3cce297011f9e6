"""Column-level helpers shared by every job.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from viewscope.functions.text import (
    blank_to_null, clean_text, keyword_key, strip_space, WHITESPACE_CLASS,
)
from viewscope.functions.dates import (
    lenient_timestamp, path_log_date, strict_date, month_number,
)
from viewscope.functions.keys import surrogate_key, NULL_KEY_TOKEN

__all__ = [
    "blank_to_null", "clean_text", "keyword_key", "strip_space", "WHITESPACE_CLASS",
    "lenient_timestamp", "path_log_date", "strict_date", "month_number",
    "surrogate_key", "NULL_KEY_TOKEN",
]
