"""I-Match fingerprints over randomised lexicon subsets.

The lexicon is the corpus's terms within a band of inverse document frequency:
words that are neither everywhere nor rare.  A text's distinct lexicon terms
are sorted and each falls into one of ``SUBSETS`` random subsets of the
lexicon; every subset's terms are hashed together.  An edit changes only the
subsets that its terms fall into, so the share of equal hashes tells how alike
two texts are.

So that a subset holds a term or so whatever the text's length, a long text
uses thinner subsets: each level halves them.  A fingerprint has the hashes of
its own level and of the next, by which texts of neighbouring levels compare.
One more hash is of all lexicon terms of the text, so a difference in the terms
that the thinner subsets leave out shows too.

All of it is built-in expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import joinable

#: Band of document frequency, as shares of all documents.
RAREST, COMMONEST = 0.001, 0.1
SUBSETS = 64
# A level keeps at most this many terms, half a term for each subset.
LEVEL_TERMS = SUBSETS // 2


def terms(text: str | Column) -> Column:
    """Distinct lower-case words of a text, as hashes; punctuation separates."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.coalesce(F.transform(F.array_distinct(words), lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def lexicon(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``term`` of every lexicon term, ready to be joined.

    The terms of a document are on average a few hundred, and each lexicon
    term is in a thousandth of the documents at least; so the lexicon has at
    most a thousand times as many terms as an average document, however large
    the corpus is."""
    found = (
        docs.select(F.explode(terms(text_column)).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    )
    total = docs.count()
    return joinable(found.where(
        F.col("documents").between(RAREST * total, max(COMMONEST * total, 1))
    ).select("term"))


def _subset_hashes(terms: str) -> Column:
    """Hashes of the subsets that hold any of ``terms``; the last six bits name
    the subset."""
    subset = lambda t: F.shiftrightunsigned(t, 40).bitwiseAND(F.lit(SUBSETS - 1))
    return F.transform(
        F.array_distinct(F.transform(terms, subset)),
        lambda s: F.xxhash64(F.filter(terms, lambda t: subset(t) == s)).bitwiseAND(F.lit(-SUBSETS)).bitwiseOR(s),
    )


def with_fingerprints(texts: DataFrame, known: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The rows of ``texts`` with a fingerprint ``level, own, next, every`` in place of
    each text column (``columns``: text column to new column).

    ``known`` is the result of :func:`lexicon`.  A text without lexicon terms,
    or null, is hashed as a whole.  Equal texts have equal fingerprints.  Terms
    come back to their row by an aggregate on the other columns, which moves no
    data if ``texts`` is partitioned by one of them already."""
    names = [c for c in texts.columns if c not in columns]
    # The first entry of each list is the whole text's hash.
    lists = F.array(*(F.concat(F.array(F.xxhash64(c)), terms(c)) for c in columns))
    offered = (
        texts.withColumn("__row", F.monotonically_increasing_id())
        .select("__row", *names, F.posexplode(lists).alias("__text", "__terms"))
        .select("__row", *names, "__text", F.posexplode("__terms").alias("__place", "term"))
    )
    met = offered.join(known.withColumn("__known", F.lit(True)), "term", "left").where("__known or __place = 0")
    gathered = met.groupBy("__row", *names).agg(*(
        F.struct(
            F.collect_list(F.when((F.col("__text") == k) & (F.col("__place") > 0), F.col("term"))).alias("known"),
            F.max(F.when((F.col("__text") == k) & (F.col("__place") == 0), F.col("term"))).alias("whole"),
        ).alias(f"__{n}") for k, n in enumerate(columns.values())
    ))
    chosen = gathered.select(*names, *(
        F.when(F.size(f"__{n}.known") > 0, F.sort_array(f"__{n}.known")).otherwise(F.array(f"__{n}.whole"))
        .alias(f"__{n}") for n in columns.values()
    ))
    level = lambda n: F.greatest(F.lit(0), F.ceil(F.log2(F.size(f"__{n}") / F.lit(LEVEL_TERMS)))).cast("int")
    for step in (
        lambda n: {f"__{n}_level": level(n)},
        lambda n: {f"__{n}_share": F.pow(F.lit(2), F.col(f"__{n}_level")).cast("long")},
        # Each level has half of the terms of the level before.
        lambda n: {f"__{n}_own": F.filter(f"__{n}", lambda t: F.pmod(F.shiftright(t, 8), f"__{n}_share") == 0)},
        lambda n: {f"__{n}_next": F.filter(f"__{n}_own", lambda t: F.pmod(F.shiftright(t, 8), 2 * F.col(f"__{n}_share")) == 0)},
    ):
        chosen = chosen.withColumns({k: v for n in columns.values() for k, v in step(n).items()})
    return chosen.select(*names, *(
        F.struct(F.col(f"__{n}_level").alias("level"), _subset_hashes(f"__{n}_own").alias("own"),
                 _subset_hashes(f"__{n}_next").alias("next"), F.xxhash64(f"__{n}").alias("every")).alias(n)
        for n in columns.values()
    ))


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint in one line: its level and its sorted hashes in hex."""
    line = lambda part: F.array_join(F.transform(F.sort_array(F.col(f"{fingerprint}.{part}")), lambda h: F.lower(F.hex(h))), ".")
    every = F.lower(F.hex(f"{fingerprint}.every"))
    return F.concat_ws(":", F.col(f"{fingerprint}.level").cast("string"), line("own"), line("next"), every)


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the subsets that either text has terms in,
    from 0 to 1.  Texts whose levels differ by more than one have nothing
    alike.  Only texts with the same lexicon terms reach 1: where all subsets
    are equal but other terms differ, one more unequal subset is counted."""
    levels = F.col(f"{a}.level") - F.col(f"{b}.level")
    left = F.when(levels < 0, F.col(f"{a}.next")).otherwise(F.col(f"{a}.own"))
    right = F.when(levels > 0, F.col(f"{b}.next")).otherwise(F.col(f"{b}.own"))
    subsets = lambda hashes: F.transform(hashes, lambda h: h.bitwiseAND(F.lit(SUBSETS - 1)))
    either = F.size(F.array_union(subsets(left), subsets(right)))
    equal = F.size(F.array_intersect(left, right))
    unseen = (equal == either) & (F.col(f"{a}.every") != F.col(f"{b}.every"))
    return F.when((F.abs(levels) > 1) | (either == 0), 0.0).otherwise(equal / (either + unseen.cast("int")))


def edit_comparison(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """How like a text's fingerprint is to that of its edited version and to
    that of another text.  ``texts`` has ``doc_id, text, edited, next``, and
    may have a column that it is partitioned by; the lexicon comes from all of
    ``docs``."""
    measured = texts.select(
        "*", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    marked = with_fingerprints(measured, lexicon(docs), {"text": "a", "edited": "b", "next": "c"})
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text("a").alias("fingerprint"),
        fingerprint_text("b").alias("edited_fingerprint"), likeness("a", "b").alias("near_edited"),
        likeness("a", "c").alias("near_next"),
    )
