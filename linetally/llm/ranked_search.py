"""Ranked search over texts, by Block-Max MaxScore.

The index is a table with a row for each segment, some thousands of documents.
A segment keeps for every term the documents that hold it, in compressed blocks,
each with its highest frequency.  Documents are numbered by length, so the first
of a block is its shortest, and both together bound the score of the whole block.

A search goes through the segments in tasks and keeps the best documents of each
query.  Once these are found, terms whose bounds together can't reach them are
not essential: only the other terms bring up candidates.  Of the rest, a block is
decompressed only if its bound can still lift one of the candidates far enough.
Every task hands on its best documents, which are ranked together at the end.

Scores are whole numbers, so results do not depend on the order of documents:
``weight * (10**9 * tf // (1000 * tf + 8 * norm))`` summed over the query's
terms, where ``norm`` grows with the document's length and ``weight`` falls with
the number of documents that hold the term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.words import blocks_of_words
from linetally.session import fresh_path
from linetally.sources.tables import read_table

SEGMENT_TERMS = 3_000_000
BLOCK_POSTINGS = 64
# Texts of queries searched for at once; more are searched for in several passes.
PASS_BYTES = 64 << 20

INDEX_SCHEMA = (
    "documents int, tokens long, ids array<long>, lengths array<int>, terms array<long>, frequencies array<int>, "
    "block_first array<int>, block_most array<int>, block_at array<int>, postings binary"
)
_NO_ID = 2**63 - 1

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_TERMS = np.ones(256, dtype=bool)
_BETWEEN_TERMS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 as bytes of 7 bits, the lowest first, with the eighth bit
    set on all but a number's last byte; and the place after each number."""
    values = values.astype(np.int64)
    sizes = 1 + sum((values >> (7 * more) > 0).astype(np.int64) for more in range(1, 5))
    ends = np.cumsum(sizes)
    data = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for place in range(int(sizes.max(initial=0))):
        have = sizes > place
        bits = values[have] >> (7 * place) & 127
        data[(ends - sizes)[have] + place] = bits | np.where(sizes[have] > place + 1, 128, 0)
    return data, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`packed` put into ``data``."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    values = (data[starts] & 127).astype(np.int64)
    sizes = ends - starts
    for place in range(1, int(sizes.max(initial=0))):
        have = sizes > place
        values[have] |= (data[starts[have] + place] & 127).astype(np.int64) << (7 * place)
    return values


def _segment(ids: list[np.ndarray], counts: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """An index row for documents, given their numbers of terms and, document after
    document, the terms' hashes."""
    ids, counts, terms = np.concatenate(ids), np.concatenate(counts), np.concatenate(hashes).view(np.int64)
    by_length = np.argsort(counts, kind="stable")
    number = np.empty(len(ids), dtype=np.int64)
    number[by_length] = np.arange(len(ids))
    documents = np.repeat(number, counts)
    order = np.argsort(documents, kind="stable")
    order = order[np.argsort(terms[order], kind="stable")]
    terms, documents = terms[order], documents[order]
    fresh = np.ones(len(terms), dtype=bool)
    fresh[1:] = (terms[1:] != terms[:-1]) | (documents[1:] != documents[:-1])
    at = np.flatnonzero(fresh)
    often = np.diff(at, append=len(terms))
    terms, documents = terms[at], documents[at]
    opens = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    frequencies = np.diff(opens, append=len(terms))
    in_list = np.arange(len(terms)) - np.repeat(opens, frequencies)
    blocks = np.flatnonzero(in_list % BLOCK_POSTINGS == 0)
    steps = np.diff(documents, prepend=0)
    steps[opens] = 0
    data, ends = packed(np.stack([steps, often], axis=1).ravel())
    block_at = np.concatenate([[0], ends[2 * blocks[1:] - 1], [len(data)]])
    row = {
        "documents": len(ids), "tokens": int(counts.sum()), "ids": ids[by_length], "lengths": counts[by_length],
        "terms": terms[opens], "frequencies": frequencies, "block_first": documents[blocks],
        "block_most": np.maximum.reduceat(often, blocks), "block_at": block_at, "postings": data.tobytes(),
    }
    kinds = {"ids": pa.int64(), "terms": pa.int64()}
    arrays = [pa.array([row["documents"]], pa.int32()), pa.array([row["tokens"]], pa.int64())]
    for name in list(row)[2:-1]:
        values = pa.array(row[name].astype(np.int64)).cast(kinds.get(name, pa.int32()))
        arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.RecordBatch.from_arrays([*arrays, pa.array([row["postings"]], pa.binary())], list(row))


def build_index(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The search index of whole texts, to be stored as a table.

    Texts without a term, null ones too, can't be found and have no entry.
    Repeated rows are separate documents, and a null id comes back as null."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, hashes, size = [], [], [], 0
        for batch in batches:
            numbers = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for words in blocks_of_words(batch.column(1), True, _BETWEEN_TERMS):
                count = np.diff(words.bounds)
                some = count > 0
                ids.append(numbers[words.first : words.first + len(count)][some])
                counts.append(count[some])
                hashes.append(words.hashes)
                size += len(words.hashes)
                if size >= SEGMENT_TERMS:
                    yield _segment(ids, counts, hashes)
                    ids, counts, hashes, size = [], [], [], 0
        if size:
            yield _segment(ids, counts, hashes)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(index, INDEX_SCHEMA)


class Query(NamedTuple):
    """The ``weights`` of a query's distinct ``terms``, repeats counted in."""

    terms: np.ndarray
    weights: np.ndarray


class _Segment:
    """A row of the index, ready to be searched."""

    def __init__(self, row: dict, documents: int, tokens: int):
        array = lambda name: row[name].values.to_numpy(zero_copy_only=False).astype(np.int64)
        self.ids, self.terms, self.frequencies = array("ids"), array("terms"), array("frequencies")
        self.block_first, self.block_at = array("block_first"), array("block_at")
        self.norms = 25 + 75 * array("lengths") * documents // tokens
        self.data = np.frombuffer(row["postings"].as_buffer(), dtype=np.uint8)
        blocks = -(-self.frequencies // BLOCK_POSTINGS)
        self.list_at = np.concatenate([[0], np.cumsum(blocks)])
        self.block_bound = _impact(array("block_most"), self.norms[self.block_first])
        self.list_bound = np.maximum.reduceat(self.block_bound, self.list_at[:-1])

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms are here, and where."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        return here, at[here]

    def read(self, first: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts in runs of blocks of ``counts`` postings each."""
        starts, ends = self.block_at[first], self.block_at[last]
        data = np.concatenate([self.data[a:b] for a, b in zip(starts, ends, strict=True)])
        steps, often = unpacked(data).reshape(-1, 2).T
        documents = np.cumsum(steps)
        opens = np.cumsum(counts) - counts
        documents += np.repeat(self.block_first[first] - documents[opens], counts)
        return documents, _impact(often, self.norms[documents])

    def best(self, query: Query, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the ``k`` best, all that
        score ``least`` or more among them."""
        here, lists = self.find(query.terms)
        weights = query.weights[here]
        order = np.argsort(self.list_bound[lists] * weights)
        lists, weights = lists[order], weights[order]
        reach = np.cumsum(self.list_bound[lists] * weights)
        others = int(np.searchsorted(reach, least))
        if others == len(lists):
            return self.ids[:0], self.ids[:0]
        scores = np.zeros(len(self.ids), dtype=np.int64)
        chosen = lists[others:]
        documents, impacts = self.read(self.list_at[chosen], self.list_at[chosen + 1], self.frequencies[chosen])
        np.add.at(scores, documents, impacts * np.repeat(weights[others:], self.frequencies[chosen]))
        found = np.flatnonzero(scores)
        for place in range(others - 1, -1, -1):
            if len(found) > k:
                least = max(least, int(np.partition(scores[found], -k)[-k]))
            found = found[scores[found] + reach[place] >= least]
            if not len(found):
                break
            self._add(scores, found, lists[place], weights[place], least - (reach[place - 1] if place else 0))
        found = found[scores[found] >= max(least, 1)]
        return self.ids[found], scores[found]

    def _add(self, scores: np.ndarray, found: np.ndarray, term: int, weight: int, needed: int) -> None:
        """Add a term's part to the scores of the documents ``found``, except where
        the bound of its block shows that they stay below ``needed``."""
        first, last = self.list_at[term], self.list_at[term + 1]
        block = first + np.searchsorted(self.block_first[first:last], found, "right") - 1
        block_ok = block >= first
        worth = block_ok & (scores[found] + self.block_bound[block] * weight >= needed)
        if not worth.any():
            return
        blocks = np.unique(block[worth])
        counts = np.minimum(self.frequencies[term] - (blocks - first) * BLOCK_POSTINGS, BLOCK_POSTINGS)
        documents, impacts = self.read(blocks, blocks + 1, counts)
        at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
        match = documents[at] == found
        scores[found[match]] += impacts[at[match]] * weight


def _impact(often: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * often // (1000 * often + 8 * norms)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks_of_words(batch.column(1), True, _BETWEEN_TERMS):
            count = len(words.bounds) - 1
            values = pa.array(words.hashes.view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, count), lists], ["item", "terms"])


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the rising ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            held = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            match = terms[at] == held
            np.add.at(total, at[match], batch.column(1).flatten().to_numpy(zero_copy_only=False)[match])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "documents"])

    partial = index.select("terms", "frequencies").mapInArrow(count, "place long, documents long")
    found = np.zeros(len(terms), dtype=np.int64)
    for place, documents in partial.groupBy("place").agg(F.sum("documents")).collect():
        found[place] = documents
    return found


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _search_pass(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Best documents of the queries ``items`` (``item, text``) in every task."""
    rows = items.mapInArrow(_terms_of, "item long, terms array<long>").where(F.size("terms") > 0).collect()
    totals = index.agg(F.sum("documents"), F.sum("tokens")).first()
    schema = "item long, doc_id long, score long"
    if not rows or not totals[0]:
        return index.sparkSession.createDataFrame([], schema)
    documents, tokens = totals
    vocabulary = np.unique(np.concatenate([np.array(row["terms"], dtype=np.int64) for row in rows]))
    holding = _document_frequencies(index, vocabulary)
    weights = np.array([term_weight(documents, int(n)) for n in holding])
    queries = []
    for row in rows:
        terms, repeats = np.unique(np.array(row["terms"], dtype=np.int64), return_counts=True)
        queries.append((row["item"], Query(terms, repeats * weights[np.searchsorted(vocabulary, terms)])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = _Segment({name: batch.column(name)[row] for name in batch.schema.names}, documents, tokens)
                for place, (_, query) in enumerate(queries):
                    ids, scores = best[place]
                    more, points = segment.best(query, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(more):
                        best[place] = _first(np.concatenate([ids, more]), np.concatenate([scores, points]), k)
        items = np.repeat([item for item, _ in queries], [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate(side) for side in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    columns = [c for c in index.columns if c not in ("documents", "tokens")]
    return index.select(*columns).mapInArrow(search, schema)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, query_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """``<item_column>, rank, doc_id, score``: the ``k`` best documents of every query.

    Only documents that hold a term of the query are found; equal scores go by
    rising id, null ids last.  Repeated rows of ``queries`` count once, but an id
    with several texts is searched for with each.  Queries pass through the driver
    and to every task, as many at a time as ``PASS_BYTES`` allows."""
    asked = queries.select(F.col(item_column).alias("name"), F.col(query_column).alias("text")).distinct()
    asked = asked.withColumn("item", F.xxhash64("name", "text"))
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for number in range(passes):
        part = asked.where(F.pmod("item", F.lit(passes)) == number).select("item", "text")
        results = _search_pass(index, part, k)
        found = results if found is None else found.unionByName(results)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.drop("text"), "item").select(F.col("name").alias(item_column), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ten documents most like each benchmark
    item, from an index of all documents that is stored first."""
    path = fresh_path(spark, "search-index")
    build_index(read_table(spark, tables_dir, "documents")).write.parquet(path)
    return search_index(spark.read.parquet(path), read_table(spark, tables_dir, "benchmark"))
