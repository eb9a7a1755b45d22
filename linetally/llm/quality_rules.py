"""Quality rules whose cutoffs are chosen under a bound on false rejections.

Each rule rejects a document when one of its rates exceeds a cutoff.  The
cutoffs are chosen per stratum (language) on labelled documents, in two halves.
One half proposes: it adds the cutoff that tells the most bad documents from
good ones, step by step, so that each step rejects what the one before did and
more.  The other half tests the steps in this order: a step may be used only if
an exact binomial test shows that all its rules together reject less than
``RiskLimit.rate`` of the stratum's good documents.  The first step that fails
ends the sequence, which keeps the test level without dividing it by the steps;
it is divided by the number of strata.  So with probability ``1 -
RiskLimit.level`` the promise holds in every stratum.  A stratum with too few
labels to prove anything gets no cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linetally.llm.storage import joinable, stored
from linetally.llm.words import blocks_of_words, run_hashes
from linetally.sources.tables import read_table

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: What each rule measures, and the cutoffs that it may get.
RULES = {
    "symbols": ("n_symbols / n_words", (0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6)),
    "repeated words": ("n_repeat_words / n_words", (0.05, 0.1, 0.15, 0.2, 0.25)),
    "repeated lines": ("n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.4, 0.5, 0.7)),
    "capitals": ("n_capitals / word_chars", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "word length": ("word_chars / n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
}


class RiskLimit(NamedTuple):
    """All rules together may reject at most ``rate`` of a stratum's good
    documents; that may fail in any stratum with probability ``level`` at most.
    Rejecting a good document costs as much as keeping ``good_weight`` bad."""

    rate: float = 0.02
    level: float = 0.05
    good_weight: int = 10


def _repeated_words(grams: np.ndarray) -> int:
    """Words covered by windows that occur twice or more."""
    if len(grams) < 2:
        return 0
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(grams, twice))
    edges = np.zeros(len(grams) + REPEAT_WINDOW, dtype=np.int64)
    edges[at] += 1
    edges[at + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _counted(batches: Iterator[pa.RecordBatch], text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    symbol, capital = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    capital[ord("A") : ord("Z") + 1] = True
    for batch in batches:
        rows = []
        for words in blocks_of_words(batch.column(text)):
            grams = run_hashes(words.hashes, REPEAT_WINDOW)
            leads = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(symbol[words.data])])
            capitals = np.concatenate([[0], np.cumsum(capital[words.data])])
            letters = np.concatenate([[0], np.cumsum(leads[words.ends] - leads[words.starts])])
            data = words.data.tobytes()
            for i in range(len(words.bounds) - 1):
                low, high = words.bounds[i], words.bounds[i + 1]
                start, end = words.offsets[i], words.offsets[i + 1]
                lines = [x for x in data[start:end].split(b"\n") if x.strip(WHITE_SPACE)]
                rows.append((
                    high - low,
                    letters[high] - letters[low],
                    symbols[end] - symbols[start],
                    len(lines) - len(set(lines)),
                    _repeated_words(grams[low : max(low, high - REPEAT_WINDOW + 1)]),
                    len(lines),
                    capitals[end] - capitals[start],
                ))
        table = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS))
        columns = {n: batch.column(n) for n in batch.schema.names}
        columns |= {n: pa.array(np.ascontiguousarray(table[:, k])) for k, n in enumerate(COUNTS)}
        yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` for every whole text, in place
    of columns of those names.  A null text counts as empty: all zero."""
    docs = docs.drop(*COUNTS)
    schema = StructType([*docs.schema.fields, *(StructField(n, LongType()) for n in COUNTS)])
    return docs.mapInArrow(partial(_counted, text=text_column, names=schema.names), schema)


def base_failed() -> Column:
    """Too short, or more than three tenths of it repeats itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rejects_at_most(rejected: int, good: int, rate: float, level: float) -> bool:
    """Whether ``rejected`` of ``good`` proves, by the exact binomial test at
    ``level``, that the true rate is below ``rate``."""
    if good == 0 or rejected >= rate * good:
        return False
    k = np.arange(1, rejected + 1)
    terms = np.concatenate([[0.0], np.cumsum(np.log((good - k + 1) / k * rate / (1 - rate)))])
    top = terms.max()
    tail = good * math.log1p(-rate) + top + math.log(np.exp(terms - top).sum())
    return tail <= math.log(level)


def _proposed(passed: np.ndarray, good: np.ndarray, bad: np.ndarray, limit: RiskLimit) -> list[dict[int, int]]:
    """Growing sets of cutoffs, each as rule number to cutoff number.

    ``passed`` says, for each kind of document, how many cutoffs of each rule it
    exceeds; ``good`` and ``bad`` how many documents of the kind there are."""
    steps, cutoffs, rejected, best = [], {}, np.zeros(len(passed), dtype=bool), 0
    while True:
        found = None
        for rule, (_, values) in enumerate(RULES.values()):
            for number in range(cutoffs.get(rule, len(values) + 1) - 1, 0, -1):
                over = rejected | (passed[:, rule] >= number)
                lost = int(good[over].sum())
                gain = int(bad[over].sum()) - limit.good_weight * lost
                # Half of what is allowed leaves room for chance in the other labels.
                if gain > best and 2 * lost <= limit.rate * good.sum():
                    found, best = (rule, number, over), gain
        if found is None:
            return steps
        rule, number, rejected = found
        cutoffs = cutoffs | {rule: number}
        steps.append(cutoffs)


def _chosen(group: pa.Table, limit: RiskLimit, level: float) -> pa.Table:
    """The proven cutoffs of one stratum."""
    passed = np.array(group["passed"].to_pylist())
    proposes, good, bad = (group[name].to_numpy() for name in ("proposes", "good", "bad"))
    proven = {}
    for cutoffs in _proposed(passed, good * proposes, bad * proposes, limit):
        over = np.any([passed[:, rule] >= number for rule, number in cutoffs.items()], axis=0)
        if not rejects_at_most(int(good[over & ~proposes].sum()), int(good[~proposes].sum()), limit.rate, level):
            break
        proven = cutoffs
    rules = list(RULES)
    return pa.table({
        "stratum": pa.array([group["stratum"][0].as_py()] * len(proven), group.schema.field("stratum").type),
        "rule": pa.array([rules[rule] for rule in proven], pa.string()),
        "cutoff": pa.array([RULES[rules[rule]][1][number - 1] for rule, number in proven.items()], pa.float64()),
    })


def _rates() -> dict[str, Column]:
    return {rule: F.coalesce(F.expr(f"try_divide({a}, {b})"), F.lit(0.0))
            for rule, (a, b) in ((r, m[0].split(" / ")) for r, m in RULES.items())}


def calibrated_cutoffs(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit(), stratum_column: str = "lang"
) -> DataFrame:
    """``stratum, cutoffs`` (rule to cutoff) from all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of repeated
    labels the lowest counts, and null labels do not.  Documents that fail
    the base rules are not part of the holdout."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("__mark"))
    counted = with_counts(docs.select("doc_id", "text", F.col(stratum_column).alias("stratum"))
                          .join(joinable(marks), "doc_id"))
    passed = F.array(*(
        sum(((rate > c).cast("int") for c in RULES[rule][1]), F.lit(0)) for rule, rate in _rates().items()
    ))
    tally = stored(
        counted.where(~base_failed())
        .groupBy("stratum", passed.alias("passed"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"))
        .agg(F.count_if(F.col("__mark") > 0).alias("good"), F.count_if(F.col("__mark") <= 0).alias("bad"))
    )
    level = limit.level / max(tally.select("stratum").distinct().count(), 1)
    chosen = tally.groupBy("stratum").applyInArrow(
        lambda group: _chosen(group, limit, level),
        tally.select("stratum").schema.add("rule", "string").add("cutoff", "double"),
    )
    return chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def with_quality_verdict(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit(), stratum_column: str = "lang"
) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail the base rules or exceed a
    cutoff of their stratum.  A null stratum is one of its own; a stratum
    without labels has no cutoffs.  Columns of those names are replaced."""
    cutoffs = joinable(calibrated_cutoffs(docs, labels, limit, stratum_column), 64 * len(RULES))
    cutoffs = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs"))
    within = F.lit(True)
    for rule, rate in _rates().items():
        within &= rate <= F.coalesce(F.col("__cutoffs")[rule], F.lit(math.inf))
    judged = with_counts(docs.drop("base_failed", "kept"))
    return (
        judged.join(cutoffs, F.col(stratum_column).eqNullSafe(F.col("__stratum")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("__stratum", "__cutoffs")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document, with cutoffs calibrated
    on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_quality_verdict(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept"
    )
