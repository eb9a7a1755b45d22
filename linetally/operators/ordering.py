"""Ordering operators: total sorts, ranked positions, top-k, and layouts.

* :func:`sort_by_count_desc` orders a count table largest first, ties by key.
* :func:`with_position` numbers the rows of a total order 1, 2, 3, ... without
  moving them to one task: rows are range-partitioned and sorted, the sorted
  table is checkpointed, and each partition's offset is the running sum of
  the (few) partition sizes.
* :func:`with_total_before` adds up what comes before each row in the same way.
* :func:`top_k` keeps the first k rows of an order with a per-task top-k
  followed by one small merge, and numbers them.
* :func:`secondary_sort` co-locates each key and sorts inside partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import work_dir

_PID = "__pid"
_MID = "__mid"


def sort_by_count_desc(df: DataFrame, key: str, count: str) -> DataFrame:
    """Order a count table by ``count`` descending, then ``key`` ascending."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def sort_by_key(df: DataFrame, key: str, *ties: str) -> DataFrame:
    """Order a report by its text key (UTF-8 byte order), then ``ties``."""
    return df.orderBy(key, *ties)


def with_position(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (unique on the rows) so that positions
    are well defined.  Work is spread over the range partitions of the sort;
    only one row per partition meets in the offset computation.
    """
    work_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    # Materialize once so partition ids and row ids are stable from here on.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off")
    )
    # One row per partition of the sort: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), _PID)
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return numbered.withColumn(
        pos, (F.col("__off") + within + 1).cast("bigint")
    ).drop(_PID, _MID, "__off")


def with_total_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows before each row in ``order``.

    The running sum is taken in the range partitions of the sort; what earlier
    partitions add up to comes from one row for each of them."""
    work_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True)
    before = lambda window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = placed.groupBy(_PID).agg(F.sum(value).alias(value))
    sums = sums.select(_PID, before(Window.orderBy(_PID)).alias("__off"))
    within = before(Window.partitionBy(_PID).orderBy(_MID))
    joined = placed.withColumn(name, within).join(F.broadcast(sums), _PID)
    return joined.withColumn(name, F.col(name) + F.col("__off")).drop(_PID, _MID, "__off")


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` (all, if fewer) with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-task top-k and a merge of at most
    k rows per task; the numbering window then sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def secondary_sort(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Put all rows of one ``key`` in one partition, sorted by key then ``order``.

    One hash exchange on the key and one local sort; a hot key stays whole
    in its partition by definition of the layout.
    """
    return df.repartition(key).sortWithinPartitions(key, *order)
