"""Approximate reports: heavy-hitter clients and words, amount quantiles.

Exact versions of these need every distinct key to meet in a shuffle; these
keep fixed-size summaries per task instead, so memory and network volume
stay bounded however many distinct clients or words there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.access_log import client_key
from linetally.operators.counting import words
from linetally.operators.sketches import approx_quantiles, heavy_hitters
from linetally.plans.sales import purchase_rows
from linetally.sources.tables import read_table


def approx_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, cnt``: clients making at least 1 % of requests.

    With 8,000 tracked clients estimates err by far less than 0.1 % of the lines; reporting at
    0.75 % keeps every client at or above 1 % and none below 0.5 %."""
    lines = read_table(spark, tables_dir, "access_lines")
    keyed = lines.select(client_key(F.col("value")).alias("client"))
    return heavy_hitters(keyed, "client", report_share=0.0075, capacity=8000)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: words making at least 0.5 % of all words.

    With 16,000 tracked words estimates err by far less than 0.05 % of the words; reporting at
    0.375 % keeps every word at or above 0.5 % and none below 0.25 %."""
    lines = read_table(spark, tables_dir, "text_lines")
    return heavy_hitters(
        words(lines, []), "word", report_share=0.00375, capacity=16000
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``quantile, amount`` for the median, 90th and 99th percentile of valid
    purchase amounts, rank error about 0.05 % of the purchases at most."""
    rows = purchase_rows(spark, tables_dir)
    return approx_quantiles(rows, "amount", [0.5, 0.9, 0.99])
