"""Typing of the all-text feed cells.

The feed carries every value as text.  A blank cell (``''``) and a NULL both mean
"unknown"; anything else must be a plain number or an ISO date.  Each typing
function has a matching ``*_ok`` predicate so a job can keep, reject or
quarantine a row instead of failing on the first bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A date written yyyy-MM-dd (the calendar check is done by the parser).
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY = "decimal(24,6)"
# Wide enough to floor a count written with many fraction digits exactly.
FLOOR_SOURCE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def blank_to_null(c: Column | str) -> Column:
    """``''`` becomes NULL; anything else is kept."""
    return F.nullif(_col(c), F.lit(""))


def blank_to_decimal(c: Column | str) -> Column:
    """``''``/NULL is NULL, a plain number becomes ``decimal(24,6)``, anything else NULL."""
    c = blank_to_null(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(MONEY))


def blank_to_floor_int(c: Column | str) -> Column:
    """``''``/NULL is NULL, a plain number is floored to int (``'120.7'`` is 120, ``'-0.5'`` is -1)."""
    c = blank_to_null(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.floor(c.try_cast(FLOOR_SOURCE)).try_cast("int"))


def blank_to_date(c: Column | str) -> Column:
    """``''``/NULL is NULL, a real ``yyyy-MM-dd`` calendar date becomes a date, anything else NULL."""
    c = blank_to_null(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def decimal_ok(c: Column | str) -> Column:
    """True when the cell is blank or types cleanly as a decimal."""
    return is_blank(c) | blank_to_decimal(c).isNotNull()


def floor_int_ok(c: Column | str) -> Column:
    """True when the cell is blank or types cleanly as a floored int."""
    return is_blank(c) | blank_to_floor_int(c).isNotNull()


def date_ok(c: Column | str) -> Column:
    """True when the cell is blank or is a real ``yyyy-MM-dd`` date."""
    return is_blank(c) | blank_to_date(c).isNotNull()


def plain_number_ok(c: Column | str) -> Column:
    """True when the cell is NULL, blank or a plain decimal number (text rule only)."""
    return is_blank(c) | _col(c).rlike(PLAIN_NUMBER)


def zero_if_null(c: Column | str) -> Column:
    """NULL becomes 0."""
    return F.coalesce(_col(c), F.lit(0))


def clean_money(c: Column | str) -> Column:
    """Money text to ``decimal(24,6)`` with unknown (blank or NULL) as 0."""
    return F.coalesce(blank_to_decimal(c), F.lit(0).cast(MONEY))
