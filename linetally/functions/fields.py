"""Positional TAB-separated fields and the number formats they hold.

Lines are parsed on read: trailing TABs are stripped, the rest is split on
TAB, and each field is checked against a strict pattern before it is cast.
Every check is a built-in expression, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign, ASCII digits, leading zeros allowed, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.  No inf/nan, no thousands or decimal commas, no empty text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written exactly as yyyy-mm-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Array of TAB-separated fields after removing trailing TABs.

    ``\\z`` anchors at the very end, so a line ending in CR keeps its CR.
    """
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or NULL when it is missing."""
    return F.get(fields, F.lit(index))


def integer_field(text: Column, bits: int = 64) -> Column:
    """The integer in ``text``, or NULL unless it is a strict decimal integer
    that fits the signed ``bits``-bit range."""
    target = "bigint" if bits == 64 else "int"
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(target)).cast("bigint")


def decimal_amount(text: Column) -> Column:
    """Nearest double of a space-trimmed decimal number, or NULL if malformed.

    Negative zero is read as zero, so ``-0.0`` and ``0.0`` are one amount.
    """
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def strict_date(text: Column) -> Column:
    """The date in ``text`` when it is exactly yyyy-mm-dd and a real calendar
    day, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def java_double_text(value: Column) -> Column:
    """A double printed the way the JVM prints it: shortest digits with a
    fractional part, E-notation below 1e-3 and from 1e7 (``50.0``, ``1.0E7``)."""
    return value.cast("string")
