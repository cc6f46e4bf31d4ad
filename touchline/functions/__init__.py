"""Column-level building blocks shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from touchline.functions.dates import coerce_dates, parse_match_date
from touchline.functions.ids import format_uuid, match_digest, match_id, message_key
from touchline.functions.numbers import (
    finite_or_null,
    int_or_null,
    is_bad_number,
    is_finite,
    lenient_double,
    lenient_int,
    number_text,
    safe_divide,
)
from touchline.functions.results import (
    RESULT_LABELS,
    label_codes,
    result_flag,
    result_flags,
    total_goals,
)
from touchline.functions.text import clean_text, fold_case, is_blank, strip_text

__all__ = [
    "RESULT_LABELS",
    "clean_text",
    "coerce_dates",
    "fold_case",
    "finite_or_null",
    "format_uuid",
    "int_or_null",
    "is_bad_number",
    "is_blank",
    "is_finite",
    "label_codes",
    "lenient_double",
    "lenient_int",
    "match_digest",
    "match_id",
    "message_key",
    "number_text",
    "parse_match_date",
    "result_flag",
    "result_flags",
    "safe_divide",
    "strip_text",
    "total_goals",
]
