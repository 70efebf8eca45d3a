"""Scalar functions over columns.

Parsing uses ANSI-safe forms (regular-expression guards plus ``try_cast`` /
``try_to_date``) so bad input becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# ``\z`` is the very end of a text; ``$`` would also match before a last newline.
_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DMY = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def clean_code(c: Column | str) -> Column:
    """Code text trimmed of spaces and upper-cased (tabs are kept)."""
    return F.upper(F.trim(_col(c)))


def digits_to_long(c: Column | str) -> Column:
    """bigint when the value, trimmed of spaces, is only digits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def parse_int_text(c: Column | str) -> Column:
    """int from an optional sign followed by digits (already trimmed); NULL if it
    does not match or falls outside the 32-bit range."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def parse_decimal_text(c: Column | str) -> Column:
    """double from plain decimal text (optional sign, digits, optional fraction),
    trimmed of spaces; the text ``NaN`` gives NaN; anything else gives NULL
    (``1,250.00`` included)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL) | (t == F.lit("NaN")), t.try_cast("double"))


def parse_finite_number(c: Column | str) -> Column:
    """double from decimal or exponent notation; NULL for words, NaN or infinity."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def parse_date(c: Column | str, fmt: str = "dd-MM-yyyy") -> Column:
    """Date from ``dd-MM-yyyy`` text naming a real day; other text gives NULL."""
    c = _col(c)
    if fmt != "dd-MM-yyyy":
        return F.try_to_date(c, fmt)
    return F.when(c.rlike(_DMY), F.try_to_date(c, fmt))


def parse_iso_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, optionally followed by a time of day that is
    dropped; any other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def epoch_ms_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).cast("int"))


def with_year_month(df: DataFrame, date_col: str, prefix: str = "order") -> DataFrame:
    """Add ``<prefix>_year`` and ``<prefix>_month`` int columns from a date column."""
    return df.withColumns(
        {
            f"{prefix}_year": F.year(date_col).cast("int"),
            f"{prefix}_month": F.month(date_col).cast("int"),
        }
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, exactly as stored."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Quantity times unit price in exact decimal arithmetic, no discount or tax."""
    return _col(qty).cast("decimal(10,0)") * _col(price)


def split_lines(c: Column | str) -> Column:
    """Array of the lines of a text (split at each newline; empty lines kept)."""
    return F.split(_col(c), "\n", -1)


def tokens(c: Column | str) -> Column:
    """Array of single-space separated tokens; empty tokens are kept."""
    return F.split(_col(c), " ", -1)
