"""Column expressions: tolerant typing, label normalization and month masks."""

from nightledger.functions.months import day_run_mask, explode_months, mask_days
from nightledger.functions.parsing import (
    normalize_label,
    parse_date,
    parse_timestamp,
    safe_ratio,
    strip_whitespace,
    utc_date,
)

__all__ = [
    "day_run_mask",
    "explode_months",
    "mask_days",
    "normalize_label",
    "parse_date",
    "parse_timestamp",
    "safe_ratio",
    "strip_whitespace",
    "utc_date",
]
