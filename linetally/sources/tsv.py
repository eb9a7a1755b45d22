"""Typed reading of TAB-separated lines: customers, purchases and IP counts.

The layouts are positional and applied on read.  A line is split once, each
field is validated by a strict pattern, and the same expressions give both
the typed rows (valid lines) and the quarantine report (invalid lines, a
NULL line included), so the two always partition the input exactly.

* customer line: ``id TAB name [TAB ...]``; id a 64-bit integer, name as written.
* purchase line: ``id TAB amount [TAB date ...]``; amount a decimal number.
* count line:    ``ip TAB count [TAB ...]``; count a 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.fields import (
    decimal_amount,
    field,
    integer_field,
    split_fields,
    strict_date,
)

_FIELDS = "__fields"


def _with_fields(lines: DataFrame, value: str) -> DataFrame:
    # The one-element generator keeps the split from being copied into every
    # filter that Catalyst pushes below it: each line is split once.
    return lines.select("*", F.explode(F.array(split_fields(F.col(value)))).alias(_FIELDS))


def customer_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """All input columns plus ``id``, ``name`` and ``valid``."""
    df = _with_fields(lines, value)
    fields = F.col(_FIELDS)
    ident = integer_field(field(fields, 0))
    return (
        df.withColumn("id", ident)
        .withColumn("name", field(fields, 1))
        .withColumn("valid", F.coalesce((F.size(fields) >= 2) & ident.isNotNull(), F.lit(False)))
        .drop(_FIELDS)
    )


def purchase_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """All input columns plus ``id``, ``amount``, ``amount_text``, ``day`` and
    ``valid``.  ``day`` is field 2 when it is a real yyyy-mm-dd date."""
    df = _with_fields(lines, value)
    fields = F.col(_FIELDS)
    ident = integer_field(field(fields, 0))
    amount_text = field(fields, 1)
    amount = decimal_amount(amount_text)
    return (
        df.withColumn("id", ident)
        .withColumn("amount", amount)
        .withColumn("amount_text", amount_text)
        .withColumn("day", strict_date(field(fields, 2)))
        .withColumn(
            "valid",
            F.coalesce(
                (F.size(fields) >= 2) & ident.isNotNull() & amount.isNotNull(), F.lit(False)
            ),
        )
        .drop(_FIELDS)
    )


def count_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """All input columns plus ``ip``, ``cnt`` and ``valid``."""
    df = _with_fields(lines, value)
    fields = F.col(_FIELDS)
    cnt = integer_field(field(fields, 1), bits=32)
    return (
        df.withColumn("ip", field(fields, 0))
        .withColumn("cnt", cnt)
        .withColumn("valid", F.coalesce((F.size(fields) >= 2) & cnt.isNotNull(), F.lit(False)))
        .drop(_FIELDS)
    )


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Valid customer lines as ``line_id, file_name, line_no, id, name``;
    repeats are kept."""
    return (
        customer_records(lines)
        .filter("valid")
        .select("line_id", "file_name", "line_no", "id", "name")
    )


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Valid purchase lines as ``line_id, id, amount, amount_text``."""
    return (
        purchase_records(lines)
        .filter("valid")
        .select("line_id", "id", "amount", "amount_text")
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Valid count lines as ``line_id, ip, cnt``."""
    return count_records(lines).filter("valid").select("line_id", "ip", "cnt")


def _rejects(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("valid")).select(
        "line_id", "file_name", "line_no", "value"
    )


def reject_customer_lines(lines: DataFrame) -> DataFrame:
    """Customer lines that cannot be read as ``id TAB name``, unchanged."""
    return _rejects(customer_records(lines))


def reject_purchase_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines that cannot be read as ``id TAB amount``, unchanged."""
    return _rejects(purchase_records(lines))


def reject_count_lines(lines: DataFrame) -> DataFrame:
    """Count-file lines that cannot be read as ``ip TAB count``, unchanged."""
    return _rejects(count_records(lines))
