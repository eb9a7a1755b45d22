"""Removal of passages that already occur in an earlier document.

A window is a fixed number of consecutive words, hashed by Rabin-Karp.  A
window that also occurs in a document with a smaller id is repeated, and
repeated windows merge into maximal intervals, which are cut.

Most windows of a corpus occur once, so they are sifted before they are
counted.  Every half-length run of words is hashed too, and each window is
filed under the least of its half runs, its anchor.  Equal windows have equal
anchors; a window can be repeated only if its anchor occurs in two documents.
Neighbouring windows mostly share an anchor, so the sifting moves a tenth of
the rows that counting every window would, and misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.storage import stored
from linetally.llm.words import blocks_of_words, run_hashes, sliding_minimum
from linetally.sources.tables import read_table

WINDOW = 50
# An anchor that occurs more often has the rows of its windows dealt over so many tasks.
COMMON_RUNS = 1000
COMMON_PARTS = 64

_NO_ID = 2**63 - 1
_KEY, _AT, _SPANS = "__row", "__document", "__spans"


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _anchored_runs(batches: Iterator[pa.RecordBatch], window: int, text: str) -> Iterator[pa.RecordBatch]:
    """Runs of windows of a document that share an anchor."""
    half = (window + 1) // 2
    for batch in batches:
        keys = batch.column(_KEY).to_numpy(zero_copy_only=False)
        ids = batch.column(_AT).to_numpy(zero_copy_only=False)
        for words in blocks_of_words(batch.column(text)):
            anchors = sliding_minimum(run_hashes(words.hashes, half), window - half + 1)
            if not len(anchors):
                continue
            owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            whole = owner[: len(anchors)] == owner[window - 1 :]
            fresh = np.ones(len(anchors), dtype=bool)
            fresh[1:] = (anchors[1:] != anchors[:-1]) | (owner[1 : len(anchors)] != owner[: len(anchors) - 1])
            fresh[1:] |= ~whole[:-1]
            begins = np.flatnonzero(fresh & whole)
            stops = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole) + 1
            texts = owner[begins]
            yield pa.RecordBatch.from_arrays(
                [
                    _int64(anchors[begins]),
                    pa.array(keys[words.first + texts]),
                    pa.array(ids[words.first + texts]),
                    pa.array((begins - words.bounds[texts]).astype(np.int32)),
                    pa.array((stops - begins).astype(np.int32)),
                ],
                names=["anchor", _KEY, _AT, "start", "length"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int, text: str, side: str) -> Iterator[pa.RecordBatch]:
    """``window, common, __row, __document, place`` of the windows in a text's spans
    that are flagged for ``side``."""
    for batch in batches:
        keys = batch.column(_KEY).to_numpy(zero_copy_only=False)
        ids = batch.column(_AT).to_numpy(zero_copy_only=False)
        spans = batch.column(_SPANS)
        for words in blocks_of_words(batch.column(text)):
            hashes = run_hashes(words.hashes, window)
            places, owners, common = [], [], []
            for i in range(len(words.bounds) - 1):
                for span in spans[words.first + i].as_py() or ():
                    if span[side]:
                        places.append(np.arange(span["start"], span["start"] + span["length"]) + words.bounds[i])
                        owners.append(np.full(span["length"], i))
                        common.append(np.full(span["length"], span["common"]))
            if not places:
                continue
            at, owner = np.concatenate(places), np.concatenate(owners)
            yield pa.RecordBatch.from_arrays(
                [
                    _int64(hashes[at]),
                    pa.array(np.concatenate(common)),
                    pa.array(keys[words.first + owner]),
                    pa.array(ids[words.first + owner]),
                    pa.array((at - words.bounds[owner]).astype(np.int32)),
                ],
                names=["window", "common", _KEY, _AT, "place"],
            )


def _cut(batches: Iterator[pa.RecordBatch], window: int, text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows with the words of repeated windows cut out of their texts."""
    for batch in batches:
        texts = batch.column(text)
        kept, counts, removed = [], [], []
        places = batch.column("__places")
        for words in blocks_of_words(texts):
            data = words.data.tobytes()
            for i in range(len(words.bounds) - 1):
                low, high = words.bounds[i], words.bounds[i + 1]
                row = words.first + i
                counts.append(int(high - low))
                repeated = places[row].values
                if repeated is None or not len(repeated):
                    removed.append(0)
                    kept.append(texts[row].as_py())
                    continue
                edges = np.zeros(high - low + 1, dtype=np.int64)
                at = repeated.to_numpy(zero_copy_only=False)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                parts, done = [], int(words.offsets[i])
                for first, after in zip(turns[::2], turns[1::2], strict=True):
                    parts.append(data[done : words.starts[low + first]])
                    done = int(words.starts[low + after] if low + after < high else words.offsets[i + 1])
                parts.append(data[done : words.offsets[i + 1]])
                kept.append(b"".join(parts).decode())
        columns = {n: batch.column(n) for n in names if n in batch.schema.names}
        columns |= {text: pa.array(kept, pa.string()), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the words that a repeated window covers.

    A window of ``window`` words is repeated if the same words also start in
    a document with a smaller id; all windows are judged on the input.  The
    text keeps its other words and the white space before them.  The columns
    ``n_words`` (of the whole text) and ``n_removed`` are added, in place of
    any of those names.  A null text stays null and has no words; a text
    shorter than a window is never cut.  Rows that share an id do not repeat
    each other, and a row without an id counts as later than all others.
    """
    rows = docs.drop("n_words", "n_removed").withColumns({
        _KEY: F.xxhash64(id_column, text_column),
        _AT: F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)),
    })
    runs = rows.select(_KEY, _AT, text_column).mapInArrow(
        partial(_anchored_runs, window=window, text=text_column),
        f"anchor long, {_KEY} long, {_AT} long, start int, length int",
    )
    # Stored first, so that no aggregate stands between a shuffle and the join:
    # only then can adaptive execution split the runs of a very common anchor.
    shared = stored(_owners(runs, "anchor"))
    spans = (
        runs.join(shared, "anchor")
        .groupBy(_KEY)
        .agg(F.collect_list(F.struct("start", "length", (F.col(_AT) < F.col("last")).alias("earlier"),
                                     (F.col(_AT) > F.col("least")).alias("later"),
                                     (F.col("runs") > COMMON_RUNS).alias("common"))).alias(_SPANS))
    )
    # All three joins on the row's key take the same columns and the same kind
    # of join, so that the texts are shuffled once, whatever their number.
    spotted = rows.join(stored(spans).hint("merge"), _KEY)
    schema = f"window long, common boolean, {_KEY} long, {_AT} long, place int"
    earlier = spotted.mapInArrow(partial(_windows, window=window, text=text_column, side="earlier"), schema)
    later = spotted.mapInArrow(partial(_windows, window=window, text=text_column, side="later"), schema)
    # The windows of a common anchor meet their owner in many tasks, not in one.
    parts = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(COMMON_PARTS - 1))).otherwise(F.array(F.lit(0)))
    part = F.when(F.col("common"), F.pmod(F.xxhash64(_KEY, "place"), F.lit(COMMON_PARTS))).otherwise(0).cast("int")
    owners = earlier.groupBy("window", "common").agg(F.min(_AT).alias("least"))
    places = (
        later.withColumn("part", part)
        .join(owners.select("window", "least", F.explode(parts).alias("part")), ["window", "part"])
        .where(F.col(_AT) > F.col("least"))
        .groupBy(_KEY)
        .agg(F.collect_set("place").alias("__places"))
    )
    names = [*docs.drop("n_words", "n_removed").columns, "n_words", "n_removed"]
    schema = docs.drop("n_words", "n_removed").schema.add("n_words", "long").add("n_removed", "long")
    return rows.join(places.hint("merge"), _KEY, "left").mapInArrow(
        partial(_cut, window=window, text=text_column, names=names), schema
    )


def _owners(runs: DataFrame, key: str) -> DataFrame:
    """Keys that occur in more than one document, with the first and last, and how
    often they occur."""
    owners = runs.groupBy(key).agg(F.min(_AT).alias("least"), F.max(_AT).alias("last"), F.count(F.lit(1)).alias("runs"))
    return owners.where("least < last")


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document's
    passages, and a digest of the words that stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256")
    )
