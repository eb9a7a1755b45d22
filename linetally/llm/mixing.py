"""Mixing sources to target weights, dealt over output shards.

A source is a permuted sequence of documents, cut into blocks.  Its target
decides how many whole passes over the source are taken and where the last,
partial pass stops.  The drawn blocks of all sources are dealt to the output
shards by a splitting tree: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many blocks of each source go
left.  Every shard thus gets an exact number of blocks, in proportions like
those of a random shuffle of the whole mix, although no block is ever moved
through a common place.  Inside a shard the rows are shuffled locally.

What meets on the driver is one row per source, and the top of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.storage import joinable, stored
from linetally.operators.ordering import with_position
from linetally.sources.tables import read_table

# Parts of the splitting tree that tasks split on.
SUBTREES = 1024

_SPREAD = 1 << 52


class Mixture(NamedTuple):
    """Sources in code point order, nulls last, weigh ``weights``, repeating;
    together they get ``volume`` times all words, none more than ``passes``
    times its own.  Shards and blocks hold about so many words."""

    weights: tuple[int, ...] = (5, 2, 1)
    volume: float = 1.5
    passes: int = 2
    shard_words: int = 4_000_000
    block_words: int = 250_000
    seed: int = 7


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def shared_targets(sizes: list[int], mixture: Mixture) -> list[float]:
    """Words due to each source: its share by weight, at most ``passes`` times
    its size, with what exceeds that shared again among the others."""
    weights = np.resize(np.array(mixture.weights, dtype=float), len(sizes))
    most = mixture.passes * np.array(sizes, dtype=float)
    targets = np.zeros(len(sizes))
    left, open_ = min(mixture.volume * float(sum(sizes)), float(most.sum())), np.ones(len(sizes), dtype=bool)
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (share > most)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return targets.tolist()


def _halves(quotas: np.ndarray, shards: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The quotas of the first half of the shards and of the second."""
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * (shards // 2) // shards, method="marginals")
    return drawn, quotas - drawn


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows): a tree of
    multivariate hypergeometric draws.  Columns add up to ``quotas`` and rows
    differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    left, right = _halves(quotas, shards, random)
    return np.concatenate([split_quotas(left, shards // 2, random), split_quotas(right, shards - shards // 2, random)])


def dealt_quotas(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """``source_no, shard, first, last``: which of a source's blocks, in random
    order, go to each shard.

    The driver splits the top of the tree, into ``SUBTREES`` parts at most; tasks
    split the rest, so no place holds a row for every shard and source."""
    random, nodes = np.random.default_rng(seed), [(0, shards, quotas)]
    while len(nodes) < min(SUBTREES, shards):
        split = []
        for first, count, part in nodes:
            if count == 1:
                split.append((first, count, part))
                continue
            left, right = _halves(part, count, random)
            split += [(first, count // 2, left), (first + count // 2, count - count // 2, right)]
        nodes = split
    starts = np.cumsum([part for *_, part in nodes], axis=0) - [part for *_, part in nodes]
    subtrees = spark.createDataFrame(
        [(first, count, part.tolist(), start.tolist()) for (first, count, part), start in zip(nodes, starts, strict=True)],
        "first long, shards long, quotas array<long>, starts array<long>",
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dealt = split_quotas(np.array(row["quotas"]), row["shards"], np.random.default_rng([seed, row["first"]]))
                shard, source_no = np.nonzero(dealt)
                ends = (np.cumsum(dealt, axis=0) + row["starts"])[shard, source_no]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(source_no, pa.int32()), pa.array(shard + row["first"], pa.int32()),
                     pa.array(ends - dealt[shard, source_no]), pa.array(ends - 1)],
                    ["source_no", "shard", "first", "last"])

    return subtrees.mapInArrow(deal, "source_no int, shard int, first long, last long")


def _turn(seed: int, *columns: str) -> Column:
    """A document's place in its source's permutation, from 0 to ``_SPREAD``."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_SPREAD))


def _block() -> Column:
    return F.floor(F.col("__turn") / F.lit(_SPREAD) * F.col("blocks")).cast("long")


def source_plans(docs: DataFrame, mixture: Mixture, turn: Column, size: Column, source: str) -> DataFrame:
    """One row per source: ``source, source_size, target``, the number of its
    ``blocks``, its whole ``passes``, and the ``cut`` of the last pass."""
    spark = docs.sparkSession
    light = stored(docs.select(F.col(source).alias("source"), size.alias("size"), turn.alias("__turn")))
    totals = light.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["size"] for r in totals]
    rows = []
    for k, (total, target) in enumerate(zip(totals, shared_targets(sizes, mixture), strict=True)):
        passes = int(target // total["size"]) if total["size"] else 0
        rows.append((k, total["source"], total["size"], float(target), max(1, total["size"] // mixture.block_words),
                     passes, float(target - passes * total["size"])))
    kind = light.schema["source"].dataType.simpleString()
    plans = stored(spark.createDataFrame(
        rows, f"source_no int, source {kind}, source_size long, target double, blocks long, passes int, rest double"
    ))
    placed = light.join(F.broadcast(plans), light["source"].eqNullSafe(plans["source"])).select(
        "source_no", "rest", "size", "__turn", _block().alias("block")
    )
    in_order = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        placed.groupBy("source_no", "rest", "block").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .where("before <= rest and rest < before + words")
        .select("source_no", "block", "before")
    )
    so_far = Window.partitionBy("source_no").orderBy("__turn").rangeBetween(Window.unboundedPreceding, 0)
    near = (
        placed.where("size > 0").join(F.broadcast(edge), ["source_no", "block"])
        .withColumn("through", F.col("before") + F.sum("size").over(so_far))
        .select("source_no", "__turn", F.abs(F.col("through") - F.col("rest")).alias("off"),
                (F.col("rest") - F.col("before")).alias("off_before"), (F.col("block")).alias("block"))
        .groupBy("source_no")
        .agg(F.min_by("__turn", F.struct("off", "__turn")).alias("at"), F.min("off").alias("off"),
             F.max("off_before").alias("off_before"), F.min("__turn").alias("first"))
    )
    cuts = near.select("source_no", F.when(F.col("off") < F.col("off_before"), F.col("at"))
                       .otherwise(F.col("first") - 1).alias("cut"))
    return plans.join(cuts, "source_no", "left").withColumn("cut", F.coalesce("cut", F.lit(-1)))


def _planned(
    docs: DataFrame, mixture: Mixture, id_column: str, text_column: str, source_column: str, size: Column | None
) -> tuple[DataFrame, int]:
    """``row`` (the columns of ``docs``), ``source_size, target, draws``; and the number of shards."""
    turn = _turn(mixture.seed, id_column)
    size = word_count(text_column) if size is None else size
    plans = stored(source_plans(docs, mixture, turn, size, source_column))
    last = F.when(F.col("cut") >= 0, F.floor(F.col("cut") / F.lit(_SPREAD) * F.col("blocks")) + 1).otherwise(0)
    plans = stored(plans.withColumn("partial", last.cast("long")))
    found = plans.orderBy("source_no").collect()
    quotas = np.array([r["passes"] * r["blocks"] + r["partial"] for r in found], dtype=np.int64)
    shards = max(1, round(sum(r["target"] for r in found) / mixture.shard_words))
    shares = dealt_quotas(docs.sparkSession, quotas, shards, mixture.seed)
    places = shares.select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("rank"))
    blocks = (
        plans.select("source_no", "passes", "partial", "blocks", F.explode(F.sequence(F.lit(0), "passes")).alias("pass"))
        .withColumn("count", F.when(F.col("pass") < F.col("passes"), F.col("blocks")).otherwise(F.col("partial")))
        .where("count > 0")
        .select("source_no", "pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("block"))
    )
    # All blocks are put in order at once, source after source, over many tasks.
    order = [F.col("source_no"), F.xxhash64(F.lit(mixture.seed + 1), "pass", "block"), F.col("pass"), F.col("block")]
    starts = F.array(*[F.lit(int(n)) for n in np.cumsum(quotas) - quotas]).cast("array<long>")
    blocks = (
        with_position(blocks, order, "place")
        .withColumn("rank", F.col("place") - 1 - F.get(starts, F.col("source_no")))
        .join(places, ["source_no", "rank"])
        .select("source_no", "block", F.struct("pass", "shard").alias("draw"))
        .groupBy("source_no", "block")
        .agg(F.sort_array(F.collect_list("draw")).alias("offers"))
    )
    blocks = joinable(blocks, 24 * mixture.passes + 24)
    taken = F.filter("offers", lambda o: (o["pass"] < F.col("passes")) | (F.col("__turn") <= F.col("cut")))
    # The input's columns stay in one, so that their names can't clash with these.
    planned = (
        docs.select(F.struct(*docs.columns).alias("row"), turn.alias("__turn"), F.col(source_column).alias("from"))
        .join(F.broadcast(plans), F.col("from").eqNullSafe(F.col("source")))
        .withColumn("block", _block())
        .join(blocks, ["source_no", "block"], "left")
        .select("row", "source_size", "target",
                F.coalesce(F.transform(taken, lambda o: o["shard"]), F.array().cast("array<int>")).alias("draws"))
    )
    return planned, shards


def planned_draws(
    docs: DataFrame, mixture: Mixture = Mixture(), id_column: str = "doc_id", text_column: str = "text",
    source_column: str = "source", size: Column | None = None,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``draws``, in place of columns of
    those names.  ``draws`` has the shards that take a copy of the document; it is
    empty if the mix leaves it out.

    Sources of no words take nothing.  Rows that share an id are drawn
    together, and a null source is one of its own.  Reruns agree."""
    planned, _ = _planned(docs, mixture, id_column, text_column, source_column, size)
    names = [c for c in docs.columns if c not in ("source_size", "target", "draws")]
    return planned.select(*[F.col("row")[c].alias(c) for c in names], "source_size", "target", "draws")


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), id_column: str = "doc_id", text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: a row for every copy taken, with the columns of ``docs``.
    Every shard is a partition, in random order."""
    planned, shards = _planned(docs, mixture, id_column, text_column, source_column, None)
    copies = planned.select("row", F.posexplode("draws").alias("copy", "shard"))
    shuffled = F.xxhash64(F.lit(mixture.seed + 2), F.col("row")[id_column], "copy")
    return copies.repartitionById(shards, "shard").sortWithinPartitions(shuffled).select("row.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to the size and
    target of its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return planned_draws(docs, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws"
    )
