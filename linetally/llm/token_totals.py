"""Token totals by source, language and tokenizer, kept up to date by deltas.

A change says what a document was and what it is now: an insert has no text
before, a delete none after, a revision has both.  A batch of changes becomes a
few signed sums, written as one folder of the totals' store; the totals are the
sum of all folders.  A batch is written aside and takes its name by a rename,
and a name that is taken is left alone, so a batch that is delivered or retried
more than once counts once.  One writer at a time may commit to a store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.token_codec import REMEMBERED_FOR_COUNTS, codec_of, texts_of, vocabulary_text
from linetally.session import hadoop_path

KEYS = ("source", "lang", "tokenizer")
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def _token_changes(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    codec = codec_of(definition.value, REMEMBERED_FOR_COUNTS)
    for batch in batches:
        before, after = batch.column("before"), batch.column("after")
        had, has = before.is_valid().to_pylist(), after.is_valid().to_pylist()
        old = [len(codec.encode(t)) for t in texts_of(before)]
        new = [len(codec.encode(t)) for t in texts_of(after)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("source"), batch.column("lang"),
             pa.array([b - a for a, b in zip(had, has)], pa.int64()),
             pa.array([b - a for a, b in zip(old, new)], pa.int64())],
            names=["source", "lang", "documents", "tokens"],
        )


def token_deltas(changes: DataFrame, tokenizer: str, vocabulary: str | None = None) -> DataFrame:
    """Signed sums of ``changes`` (``source, lang, before, after``): documents
    and tokens that each source and language gained or lost.  Null sources and
    languages are keys of their own; a change with neither text adds nothing."""
    run = partial(_token_changes, definition=vocabulary_text(changes.sparkSession, vocabulary))
    counted = changes.select("source", "lang", "before", "after").mapInArrow(
        run, "source string, lang string, documents long, tokens long"
    )
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )


def commit_batch(
    store: str, batch: str, changes: DataFrame, tokenizer: str, vocabulary: str | None = None
) -> bool:
    """Adds a batch of changes to the totals in ``store``; false if a batch of
    that name is there already."""
    if not re.fullmatch(r"[A-Za-z0-9.-]+", batch):
        raise ValueError(f"a batch name has letters, digits, '.' and '-' only, not {batch!r}")
    spark = changes.sparkSession
    files, final = hadoop_path(spark, f"{store}/batch={batch}")
    if files.exists(final):
        return False
    aside = f"{store}/_pending-{uuid.uuid4().hex}"
    token_deltas(changes, tokenizer, vocabulary).coalesce(1).write.parquet(aside)
    if not files.rename(hadoop_path(spark, aside)[1], final):
        raise OSError(f"the batch {batch!r} could not be committed to {store}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` after all batches; a key
    that has lost everything is left out.  A store without batches has no totals."""
    files, folders = hadoop_path(spark, f"{store}/batch=*")
    if not files.globStatus(folders):
        return spark.createDataFrame([], _SUMS)
    batches = spark.read.schema(_SUMS).option("basePath", store).parquet(f"{store}/batch=*")
    return batches.groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    ).where("documents <> 0 or tokens <> 0")
