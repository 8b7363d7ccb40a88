"""Column expressions shared by the operators; all are built-in Spark functions."""

from pitwall.functions.json_text import is_json_object, is_json_value

from pitwall.functions.parsing import (
    birthday_format,
    int_or_null,
    is_decimal_text,
    is_blank,
    is_int_text,
    parse_birthday,
    parse_date,
    strict_date,
    utc_day,
)

__all__ = [
    "birthday_format",
    "int_or_null",
    "is_decimal_text",
    "is_blank",
    "is_int_text",
    "is_json_object",
    "is_json_value",
    "parse_birthday",
    "parse_date",
    "strict_date",
    "utc_day",
]
