"""Shards of nearly equal bytes, by histogram sort.

Rows are ordered by a 128-bit key: a hash of the text, then one of the id.  The
places where this order is cut are found without sorting: every round counts the
exact bytes between candidate keys over all partitions and puts the next
candidates closer around each wanted cut, until every cut is within the
tolerance.  Then the rows move once, straight to their place.

Copies of a text follow each other in this order, so they share a shard unless
that would break the tolerance; a text with very many copies is cut by id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.storage import stored
from linetally.sources.tables import read_table

_HALF = 1 << 64
_KEYS = _HALF * _HALF
_ROW_BITS = 33


class Sharding(NamedTuple):
    """``shards`` get equal bytes, each cut off by at most ``tolerance`` of a
    shard.  A shard is written by as many tasks as it has ``task_bytes``."""

    shards: int = 16
    tolerance: float = 0.002
    task_bytes: int = 256 << 20


class Cut(NamedTuple):
    """Before ``key`` come ``rows`` rows of ``size`` bytes."""

    key: int
    size: int
    rows: int


def stored_bytes(text_column: str) -> Column:
    """UTF-8 bytes of a text and its end mark; a null text has only the mark."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def place_among(bounds: list[int], high: str, low: str) -> Column:
    """How many of the rising key ``bounds`` are at most the key whose halves are
    in the columns ``high`` and ``low``, by binary search."""
    halves = [",".join(str(half - _HALF // 2) for half in side) for side in zip(*[divmod(b, _HALF) for b in bounds], strict=True)]
    if not halves:
        return F.lit(0)
    highs, lows = (F.split(F.lit(text), ",").cast("array<long>") for text in halves)
    reached = lambda at: (F.get(highs, at - 1) < F.col(high)) | (
        (F.get(highs, at - 1) == F.col(high)) & (F.get(lows, at - 1) <= F.col(low)))
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & F.coalesce(reached(at + step), F.lit(False)), at + step).otherwise(at))


def _histogram(keys: DataFrame, bounds: list[int]) -> list[tuple[int, int, int, int]]:
    """Bytes, rows, and the tightest known key range, of the rows from each bound
    to the next, in order; ranges without rows are left out."""
    found = (
        keys.groupBy(place_among(bounds, "high", "low").alias("bucket"))
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"), F.min("high").alias("first"),
             F.max("high").alias("last"), F.min("low").alias("least"), F.max("low").alias("most"))
        .orderBy("bucket").collect()
    )
    edges = [0, *bounds, _KEYS]
    counted = []
    for row in found:
        start, end = (row["first"] + _HALF // 2) * _HALF, (row["last"] + _HALF // 2 + 1) * _HALF
        if row["first"] == row["last"]:
            start, end = start + row["least"] + _HALF // 2, start + row["most"] + _HALF // 2 + 1
        counted.append((row["size"], row["rows"], max(start, edges[row["bucket"]]), min(end, edges[row["bucket"] + 1])))
    return counted


def find_cuts(keys: DataFrame, targets: list[float], tolerance: float, probes: int = 16) -> list[Cut]:
    """A cut for each of the rising ``targets``, with about so many bytes before it.

    ``keys`` has ``high``, ``low`` and ``size``.  Every round is one pass over it
    and brings ``probes`` counts for each open cut to the driver.  A cut is off by
    more than ``tolerance`` bytes only where one key has more bytes than that; it
    then lies on the nearer side of that key."""
    known = {0: (0, 0)}
    wanted = set(targets)
    chosen: dict[float, int] = {}
    ranges = {(0, _KEYS)} if wanted else set()
    parts = probes * (len(wanted) + 1)
    while ranges:
        bounds = {low + (high - low) * i // parts for low, high in ranges for i in range(parts + 1)}
        size, rows, spans = 0, 0, []
        for more_size, more_rows, start, end in _histogram(keys, sorted(bounds - {0, _KEYS})):
            known[start] = (size, rows)
            spans.append((size, size + more_size, start, end))
            size, rows = size + more_size, rows + more_rows
            known[end] = (size, rows)
        ranges, parts = set(), probes
        for target in sorted(wanted):
            near = min(known, key=lambda k: (abs(known[k][0] - target), k))
            around = next((s for s in spans if s[0] < target < s[1]), None)
            if around is None or abs(known[near][0] - target) <= tolerance or around[3] - around[2] <= 1:
                chosen[target] = near
                wanted.discard(target)
            else:
                ranges.add(around[2:])
    return [Cut(chosen[target], *known[chosen[target]]) for target in targets]


def into_shards(
    df: DataFrame, sharding: Sharding = Sharding(), text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """``df`` with ``size``, ``shard`` (from 0) and ``slot``, the row's gapless place
    in its shard from 0; columns of these names are replaced.

    A partition holds rows of one shard, in order, so that writing by shard makes
    few files.  Nulls are texts and ids like others.  Rows alike in both text and
    id stay together, and an empty table stays empty."""
    names = [c for c in df.columns if c not in ("size", "shard", "slot")]
    high, low, size = F.xxhash64(text_column), F.xxhash64(id_column), stored_bytes(text_column)
    keys = stored(df.select(high.alias("high"), low.alias("low"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    tasks = max(1, -(-total // (sharding.shards * sharding.task_bytes)))
    parts = sharding.shards * tasks
    cuts = [Cut(0, 0, 0), *find_cuts(keys, [total * i / parts for i in range(1, parts)], sharding.tolerance * total / parts)]
    before = ",".join(str(cut.rows - cuts[i - i % tasks].rows) for i, cut in enumerate(cuts))
    part, in_partition = F.col("__part"), F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        df.select(*names, size.alias("size"), high.alias("__high"), low.alias("__low"))
        .withColumn("__part", place_among([cut.key for cut in cuts[1:]], "__high", "__low"))
        .repartitionById(parts, "__part")
        .sortWithinPartitions("__high", "__low")
        .select(*names, "size", F.floor(part / tasks).cast("int").alias("shard"),
                (F.get(F.split(F.lit(before), ",").cast("array<long>"), part) + in_partition).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard``: every document's
    place in 16 shards of equal bytes, with a checksum of the text found there.

    ``grown_shard`` is null, as shards of equal bytes all change with their number."""
    return into_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
