"""Scalar Column -> Column helpers; none of them needs a Python UDF."""

from terrace.functions.dates import date_key, month_name, month_start, weekend_flag
from terrace.functions.hashing import change_hash
from terrace.functions.money import INR_RATES, convert_currency, line_amounts, rate_lookup
from terrace.functions.parse import parse_date, parse_number, parse_quantity, parse_timestamp
from terrace.functions.records import is_json_object, is_utf8, json_fields, pack_struct
from terrace.functions.text import (
    clean_code,
    concat_fields,
    format_thousands,
    name_token,
    normalize_text,
    path_class_label,
    path_file_name,
    period_label,
    person_name,
    title_case,
)

__all__ = [
    "INR_RATES",
    "change_hash",
    "clean_code",
    "concat_fields",
    "convert_currency",
    "date_key",
    "format_thousands",
    "is_json_object",
    "is_utf8",
    "json_fields",
    "line_amounts",
    "month_name",
    "month_start",
    "name_token",
    "normalize_text",
    "pack_struct",
    "parse_date",
    "parse_number",
    "parse_quantity",
    "parse_timestamp",
    "path_class_label",
    "path_file_name",
    "period_label",
    "person_name",
    "rate_lookup",
    "title_case",
    "weekend_flag",
]
