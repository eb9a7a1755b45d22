"""Load the stored line tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = (
    "access_lines",
    "text_lines",
    "customer_lines",
    "purchase_lines",
    "count_lines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.  Later projections and filters
    are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
