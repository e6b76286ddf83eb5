"""Column expressions used by the cleaners, marts and exports."""

from carelake.functions.parsing import (
    MISSING_TOKENS,
    DATE_FORMATS,
    missing_to_null,
    strip_text,
    strict_int,
    lenient_int,
    parse_date,
    parse_amount,
    normalize_gender,
    capitalize,
    raw_repr,
)
from carelake.functions.calc import (
    completed_years,
    age_group,
    completion_rate,
    month_start,
    weekday_name,
    trailing_months_start,
)

__all__ = [
    "MISSING_TOKENS",
    "DATE_FORMATS",
    "missing_to_null",
    "strip_text",
    "strict_int",
    "lenient_int",
    "parse_date",
    "parse_amount",
    "normalize_gender",
    "capitalize",
    "raw_repr",
    "completed_years",
    "age_group",
    "completion_rate",
    "month_start",
    "weekday_name",
    "trailing_months_start",
]
