"""Approximate aggregates with bounded memory: heavy hitters and quantiles.

Both use Spark's own sketches: each task keeps a summary of fixed size, and only
the summaries are shuffled, whatever the number of distinct keys or the skew of
the hot one.  Summaries are merged in groups of tasks first, so that the last
merge sees at most ``MERGE_GROUPS`` of them, however many tasks there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 64


def _task_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("task_group")


def heavy_hitters(
    df: DataFrame,
    key: str,
    report_share: float,
    capacity: int,
    name: str | None = None,
) -> DataFrame:
    """``<key>, cnt``: keys whose estimated count is at least
    ``report_share`` of all rows, with the estimate as a double.

    A summary tracks ``capacity`` keys.  Choose ``report_share`` between the
    smallest share that must not be reported and the smallest that must.  Null
    keys count as rows but are never reported.
    """
    most = min(math.ceil(1 / report_share), capacity)
    summary = lambda function, column: F.call_function(function, F.col(column), F.lit(capacity)).alias("summary")
    parts = df.select(_task_group(), F.col(key).alias("key")).groupBy("task_group").agg(
        summary("approx_top_k_accumulate", "key"), F.count(F.lit(1)).alias("n")
    )
    whole = parts.agg(summary("approx_top_k_combine", "summary"), F.sum("n").alias("n"))
    top = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(most))
    return whole.select("n", F.explode(top).alias("t")).where(
        F.col("t.item").isNotNull() & (F.col("t.count") >= report_share * F.col("n"))
    ).select(F.col("t.item").alias(name or key), F.col("t.count").cast("double").alias("cnt"))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], k: int = 8192) -> DataFrame:
    """``quantile, <value>``: one row per requested quantile, each a value taken from
    the data, from KLL summaries.  With 99 % probability the rank error is about
    ``2.5 / k ** 0.94`` of the rows at most, 0.05 % for the default ``k``.  Nulls do
    not count; without values there are no rows."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    parts = df.where(F.col(value).isNotNull()).select(_task_group(), F.col(value).cast("double").alias("value")).groupBy(
        "task_group"
    ).agg(F.kll_sketch_agg_double("value", k).alias("summary"), F.count(F.lit(1)).alias("n"))
    whole = parts.agg(F.kll_merge_agg_double("summary", k).alias("summary"), F.sum("n").alias("n")).where("n > 0")
    return whole.select(F.posexplode(F.kll_sketch_get_quantile_double("summary", qs)).alias("i", value)).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col(value)
    )
