"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its distinct word shingles.  Two permutations give
its whole MinHash signature: the first sends a shingle to a slot, the second
is a fixed permutation of the slots whose circular shifts are the hash
functions, so coordinate ``k`` is the least ``permutation[slot + k]`` over the
set.  Coordinates are cut into bands; documents that agree on a band are
candidates, and every link is confirmed on the full shingle sets.

Work stays linear in a group of copies:

* documents with equal sets are one node, whatever their number;
* in each band bucket all nodes are compared with one pivot only, the node
  that shares the most buckets with others (the common original of edited
  copies, if there is one);
* only buckets whose nodes then still belong to several components are compared
  in full, in blocks: first the signatures, then the texts of those that have a
  likely partner in another component.  A block reports one link for two
  components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.storage import joinable, stored
from linetally.llm.words import Words, blocks_of_words, mixed, run_hashes
from linetally.sources.tables import read_table

SLOT_BITS = 20
ROWS_PER_BAND = 6
# Chance that a pair at the threshold shares no band, or differs in too many
# signature bits.
MISS_RATE = 1e-6
# Members of one group that a single task compares with the group's pivot.
GROUP_SLICE = 500
# Members of a bucket that are compared with each other or another slice at once.
BLOCK_MEMBERS = 256

_SLOT_SEED = np.uint64(0x5851F42D4C957F2D)


class Likeness(NamedTuple):
    """When two documents count as near duplicates: the shingle length in
    words, and the least resemblance of their sets in percent."""

    shingle: int = 5
    percent: int = 85

    @property
    def bands(self) -> int:
        agree = (self.percent / 100) ** ROWS_PER_BAND
        return math.ceil(math.log(MISS_RATE) / math.log1p(-agree))

    @property
    def coordinates(self) -> int:
        return self.bands * ROWS_PER_BAND

    @property
    def differing_bits(self) -> int:
        """Most signature bits in which a pair at the threshold differs."""
        return self._most((1 - self.percent / 100) / 2)

    @property
    def differing_marks(self) -> int:
        """Most coordinates that differ in their last byte in such a pair."""
        return self._most((1 - self.percent / 100) * 255 / 256)

    def _most(self, chance: float) -> int:
        """The number that as many coordinates exceed with ``MISS_RATE`` at most."""
        n, tail = self.coordinates, 1.0
        for k in range(n + 1):
            tail -= math.comb(n, k) * chance**k * (1 - chance) ** (n - k)
            if tail <= MISS_RATE:
                return k
        return n


def shingle_set(words: Words, grams: np.ndarray, text: int, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text of the block; a text shorter
    than a shingle is one shingle, and one without words has none."""
    low, high = words.bounds[text], words.bounds[text + 1]
    if high - low >= length:
        return np.unique(grams[low : high - length + 1])
    return run_hashes(words.hashes[low:high], high - low) if high > low else grams[:0]


@lru_cache(maxsize=2)
def _shifted_permutations(coordinates: int) -> np.ndarray:
    """Row ``s`` holds ``permutation[s], permutation[s + 1], ...`` circularly:
    what every shifted permutation makes of slot ``s``."""
    order = np.random.default_rng(11).permutation(1 << SLOT_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([order, order[: coordinates - 1]]), coordinates
    )


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of shingle hashes."""
    table = _shifted_permutations(coordinates)
    slots = (mixed(shingles ^ _SLOT_SEED) >> np.uint64(64 - SLOT_BITS)).astype(np.intp)
    least = table[slots[:256]].min(axis=0)
    for i in range(256, len(slots), 256):
        np.minimum(least, table[slots[i : i + 256]].min(axis=0), out=least)
    return least


def _list_column(rows: list[np.ndarray], width: int) -> pa.Array:
    filled = np.array([len(r) for r in rows], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """``doc_id, row_hash, n_shingles, node, bands, bits, marks`` of every text;
    ``marks`` has the last byte of every coordinate."""
    width = like.coordinates
    factors = mixed(np.arange(1, ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    band_seeds = mixed(np.arange(101, 101 + like.bands, dtype=np.uint64))
    padding = np.zeros(-width % 64, dtype=bool)
    none = np.empty(0, dtype=np.int64)
    for batch in batches:
        counts, nodes, bands, bits, marks = [], [], [], [], []
        for words in blocks_of_words(batch.column("text"), fold_case=True):
            grams = run_hashes(words.hashes, like.shingle)
            for text in range(len(words.bounds) - 1):
                shingles = shingle_set(words, grams, text, like.shingle)
                counts.append(len(shingles))
                if not len(shingles):
                    nodes.append(None)
                    bands.append(none)
                    bits.append(none)
                    marks.append(None)
                    continue
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                nodes.append(int.from_bytes(digest, "little", signed=True))
                least = signature(shingles, width)
                keys = (least.reshape(-1, ROWS_PER_BAND).astype(np.uint64) * factors).sum(axis=1)
                bands.append(mixed(keys ^ band_seeds).view(np.int64))
                odd = np.concatenate([(least & 1).astype(bool), padding])
                bits.append(np.packbits(odd).view(np.int64))
                marks.append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_hash"),
                pa.array(counts, pa.int64()),
                pa.array(nodes, pa.int64()),
                _list_column(bands, like.bands),
                _list_column(bits, width),
                pa.array(marks, pa.binary()),
            ],
            names=["doc_id", "row_hash", "n_shingles", "node", "bands", "bits", "marks"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` of members that resemble the pivot row ahead of them."""
    pivot, group = None, None
    for batch in batches:
        groups = list(zip(*(batch.column(c).to_pylist() for c in ("pivot", "slice")), strict=True))
        nodes = batch.column("node").to_pylist()
        left, right = [], []
        for words in blocks_of_words(batch.column("text"), fold_case=True):
            grams = run_hashes(words.hashes, like.shingle)
            for text in range(len(words.bounds) - 1):
                row = words.first + text
                shingles = shingle_set(words, grams, text, like.shingle)
                if nodes[row] == groups[row][0]:
                    pivot, group = shingles, groups[row]
                elif group == groups[row]:
                    both = len(pivot) + len(shingles)
                    union = len(np.union1d(pivot, shingles))
                    if 100 * (both - union) >= like.percent * union:
                        left.append(nodes[row])
                        right.append(group[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"]
        )


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``node, pivot`` whose full shingle sets are alike, as links.

    A pivot with many partners is copied to several slices of its group, so
    no task holds more than a bounded number of members; a task streams the
    members past the pivot's set."""
    slices = pairs.groupBy("pivot").agg(
        F.ceil(F.count(F.lit(1)) / GROUP_SLICE).cast("int").alias("slices")
    )
    members = pairs.join(slices, "pivot").select(
        "pivot", F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice"), "node"
    )
    pivots = slices.select(
        "pivot", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("pivot").alias("node")
    )
    wanted = members.union(pivots).join(nodes.select("node", "first.row_hash"), "node")
    rows = texts.join(joinable(wanted), "row_hash").select("pivot", "slice", "node", "text")
    ordered = rows.repartition("pivot", "slice").sortWithinPartitions(
        "pivot", "slice", F.col("node") != F.col("pivot")
    )
    return ordered.mapInArrow(partial(_confirmed, like=like), "a long, b long").distinct()


def _alike_in_bits(a: str, b: str, most: int):
    differing = F.aggregate(
        F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n
    )
    return differing <= most


def _of_like_size(a: str, b: str, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def near_duplicates(
    docs: DataFrame, like: Likeness = Likeness(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, row_hash`` for every row of ``docs``.

    Documents are linked when their sets of word shingles (A-Z read as a-z)
    resemble each other by at least ``like.percent``; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that
    bears it.  A null text, or one without words, has no shingle and stays
    alone.  Rows may repeat an id: each row is judged by its own text, and of
    linked rows with the same smallest id one is kept.  A null id never names a
    component; rows without an id are linked like others, and one of them is kept
    where no linked row has an id.  ``row_hash`` is ``xxhash64`` of id and text;
    equal rows share their verdict.  Other columns of ``docs`` are not read.
    """
    hashed = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("row_hash"),
    )
    sketches = stored(
        hashed.mapInArrow(
            partial(_sketches, like=like),
            "doc_id long, row_hash long, n_shingles long, node long, bands array<long>, bits array<long>, marks binary",
        )
    )
    # The row that stands for others: the one with the least id, if any has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")).alias("first")
    nodes = stored(
        sketches.where("node is not null")
        .groupBy("node")
        .agg(first, F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
             F.first("bits").alias("bits"), F.first("marks").alias("marks"))
    )
    texts = _each_row_once(hashed.select("row_hash", "text"), sketches)
    labels = _linked(nodes, texts, like)
    named = (
        nodes.select("node", "first")
        .join(labels, "node", "left")
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    named = named.join(least, "component").select("node", "least")
    return sketches.select("doc_id", "row_hash", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("row_hash") == F.col("least.row_hash"), F.lit(True)).alias("kept"),
        "row_hash",
    )


def _each_row_once(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """``rows`` without repetitions of a ``row_hash``; ``hashes`` has those of all rows."""
    again = joinable(hashes.groupBy("row_hash").count().where("count > 1").select("row_hash"))
    if again.isEmpty():
        return rows
    repeated = rows.join(again, "row_hash", "left_semi").dropDuplicates(["row_hash"])
    return rows.join(again, "row_hash", "left_anti").unionByName(repeated)


def without_near_duplicates(
    docs: DataFrame, like: Likeness = Likeness(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of every near-duplicate component, the one
    with the smallest id, and one of every repeated row."""
    judged = stored(near_duplicates(docs, like, id_column, text_column).select("row_hash", "kept"))
    spare = joinable(judged.where("not kept").select("row_hash").distinct())
    rows = docs.withColumn("row_hash", F.xxhash64(id_column, text_column))
    kept = _each_row_once(rows.join(spare, "row_hash", "left_anti"), judged.where("kept"))
    return kept.select(*docs.columns)


def _linked(nodes: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """``node, component`` of the nodes that are linked to another."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("fill")).where("fill > 1")
    members = stored(buckets.join(shared, "bucket"))
    company = members.groupBy("node").agg(F.sum("fill").alias("company"))
    members = stored(
        members.join(nodes.select("node", "size", "bits").join(company, "node"), "node")
        .select("bucket", "node", "size", "bits", "company")
    )
    pivots = (
        members.groupBy("bucket")
        .agg(F.max(F.struct("company", "node", "size", "bits")).alias("top"))
        .select("bucket", F.col("top.node").alias("pivot"), F.col("top.size").alias("pivot_size"),
                F.col("top.bits").alias("pivot_bits"))
    )
    near_pivot = (
        members.join(pivots, "bucket")
        .where((F.col("node") != F.col("pivot")) & _of_like_size("size", "pivot_size", like.percent))
        .where(_alike_in_bits("bits", "pivot_bits", like.differing_bits))
        .select("node", "pivot")
        .distinct()
    )
    links = stored(_verified(stored(near_pivot), nodes, texts, like))
    labels = components(links)
    apart = (
        members.join(pivots.select("bucket", "pivot"), "bucket").where("node <> pivot")
        .join(labels, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("component"))
    )
    more = stored(_compared(apart, nodes, texts, like))
    return components(links.union(more)) if not more.isEmpty() else labels


def _compared(members: DataFrame, nodes: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """Links between the components ``a, b`` that meet in a bucket.

    ``members`` has ``bucket, node, component``.  A bucket of one component has
    nothing left to find.  The others are compared inside tasks, a slice of the
    bucket with another at a time, and no pair leaves its task but one link for
    two components."""
    open_ = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("slices"),
    ).where("low <> high")
    slice_, other = F.pmod(F.xxhash64("node"), "slices").cast("int"), F.sequence(F.lit(0), F.col("slices") - 1)
    block = ["bucket", "left", "right"]
    signed = (
        members.join(open_.select("bucket", "slices"), "bucket")
        .select("bucket", "node", "component", slice_.alias("slice"), F.explode(other).alias("other"))
        .select("bucket", F.least("slice", "other").alias("left"), F.greatest("slice", "other").alias("right"),
                "node", "component")
        .join(nodes.select("node", "marks", "first.row_hash"), "node")
        .repartition(*block).sortWithinPartitions(*block)
    )
    schema = "bucket long, left int, right int, node long, component long, row_hash long"
    likely = signed.select(*block, "node", "component", "row_hash", "marks").mapInArrow(
        partial(_with_likely_partner, like=like), schema
    )
    rows = texts.join(joinable(likely), "row_hash").select(*block, "component", "text")
    return rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(
        partial(_crossed, like=like), "a long, b long"
    ).distinct()


def _with_likely_partner(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Members of a block whose signature is like that of one in another component."""
    block, parts = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "left", "right")], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if parts and not np.array_equal(keys[low], block):
                yield from _likely(parts, like)
                parts = []
            block = keys[low]
            parts.append(batch.slice(low, high - low))
    if parts:
        yield from _likely(parts, like)


def _likely(parts: list[pa.RecordBatch], like: Likeness) -> list[pa.RecordBatch]:
    members = pa.Table.from_batches(parts)
    marks = np.frombuffer(b"".join(members["marks"].to_pylist()), dtype=np.uint8).reshape(-1, like.coordinates)
    owners = members["component"].to_numpy()
    likely = np.zeros(len(owners), dtype=bool)
    for low in range(0, len(owners), 256):
        some = slice(low, low + 256)
        differing = np.zeros((len(owners[some]), len(owners)), dtype=np.int16)
        for mine, theirs in zip(marks[some].T, marks.T):
            differing += mine[:, None] != theirs
        likely[some] = ((differing <= like.differing_marks) & (owners[some, None] != owners)).any(axis=1)
    return members.drop_columns(["marks"]).filter(pa.array(likely)).combine_chunks().to_batches()


def _crossed(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Links between components, for every run of rows of one block."""
    block, sets, owners = None, [], []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("bucket", "left", "right")), strict=True))
        components_ = batch.column("component").to_pylist()
        for words in blocks_of_words(batch.column("text"), fold_case=True):
            grams = run_hashes(words.hashes, like.shingle)
            for text in range(len(words.bounds) - 1):
                row = words.first + text
                if keys[row] != block:
                    yield _linked_components(sets, owners, like)
                    block, sets, owners = keys[row], [], []
                sets.append(shingle_set(words, grams, text, like.shingle))
                owners.append(components_[row])
    yield _linked_components(sets, owners, like)


def _linked_components(sets: list[np.ndarray], owners: list[int], like: Likeness) -> pa.RecordBatch:
    """One link for any two of the ``owners`` that have sets alike.

    The sizes of all intersections are a matrix product of the incidence of
    shingles that occur more than once, taken some thousands at a time."""
    owner = np.array(owners, dtype=np.int64)
    found = np.empty((0, 2), dtype=np.int64)
    if len(np.unique(owner)) > 1:
        sizes = np.array([len(s) for s in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(place, kind="stable")
        place, row = place[order], row[order]
        for low in range(0, int(place[-1]) + 1, 4096):
            start, stop = np.searchsorted(place, [low, low + 4096])
            held = np.zeros((len(sets), 4096), dtype=np.float32)
            held[row[start:stop], place[start:stop] - low] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        alike = (100 * common >= like.percent * union) & (owner[:, None] < owner[None, :])
        left, right = np.nonzero(alike)
        found = np.unique(np.stack([owner[left], owner[right]], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, sets
    alike by 85 percent or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
