"""Column expressions shared by the jobs (all built-in Spark functions)."""

from creditflow.functions.columns import (
    all_not_null,
    epoch_day,
    epoch_hour_start,
    is_integer_text,
    parse_integer,
    strip_one_cr,
)
from creditflow.functions.csv_fields import csv_fields, unquote_field

__all__ = [
    "all_not_null",
    "epoch_day",
    "epoch_hour_start",
    "is_integer_text",
    "parse_integer",
    "strip_one_cr",
    "csv_fields",
    "unquote_field",
]
