"""Column expression helpers."""

from trialforge.functions.columns import (
    DEFAULT_RUN_TS,
    count_where,
    key60,
    lenient_date,
    nan_to_null,
    ratio,
    round_half_up,
    run_ts_literal,
    text_to_int,
    to_double,
    to_int,
    utc_date,
)

__all__ = [
    "DEFAULT_RUN_TS",
    "count_where",
    "key60",
    "lenient_date",
    "nan_to_null",
    "ratio",
    "round_half_up",
    "run_ts_literal",
    "text_to_int",
    "to_double",
    "to_int",
    "utc_date",
]
