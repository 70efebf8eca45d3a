"""Column expression builders (all JVM-side built-ins, inside whole-stage codegen)."""

from lakeprep.functions.scalars import (
    clean_code,
    digits_to_long,
    epoch_ms_to_date,
    full_name,
    line_amount,
    parse_date,
    parse_decimal_text,
    parse_finite_number,
    parse_int_text,
    parse_iso_date,
    split_lines,
    tokens,
    trim_spaces,
    with_year_month,
)

__all__ = [
    "clean_code",
    "digits_to_long",
    "epoch_ms_to_date",
    "full_name",
    "line_amount",
    "parse_date",
    "parse_decimal_text",
    "parse_finite_number",
    "parse_int_text",
    "parse_iso_date",
    "split_lines",
    "tokens",
    "trim_spaces",
    "with_year_month",
]
