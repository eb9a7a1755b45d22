"""Word statistics over stored text lines.

A token is a maximal run of characters other than space, TAB, LF, CR and
FF.  A word is a token lower-cased by the full Unicode mapping with one
trailing ``,`` ``.`` or ``!`` removed; the empty word (from a lone ``.``)
counts like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import normalize_word, token_array
from linetally.operators.counting import (
    positioned_words,
    tokens,
    word_counts,
    words,
)
from linetally.operators.joins import lookup_join
from linetally.operators.ordering import top_k, with_position
from linetally.session import fresh_path
from linetally.sources.sinks import write_table
from linetally.sources.tables import read_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, token``: every token of every line, in order."""
    return tokens(text_lines(spark, tables_dir), ["line_id"])


def normalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word``: the normalized word of every token."""
    return positioned_words(text_lines(spark, tables_dir), ["line_id"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of each word over all lines."""
    return word_counts(text_lines(spark, tables_dir))


def word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, word, cnt``: every word ranked by count descending, then word."""
    counts = word_count(spark, tables_dir)
    ranked = with_position(counts, [F.col("cnt").desc(), F.col("word").asc()], "pos")
    return ranked.select("pos", "word", "cnt")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words."""
    counts = word_count(spark, tables_dir)
    ranked = top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "cnt")


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_path, word, cnt``: occurrences of each word within each document."""
    per_doc = words(text_lines(spark, tables_dir), ["doc_path"])
    return per_doc.groupBy("doc_path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, docs, cnt``: documents containing each word and its total count.

    Counting per (document, word) first leaves one row per pair, so the
    second aggregate sees each document at most once per word.
    """
    per_doc = word_count_per_document(spark, tables_dir)
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("cnt").alias("cnt")
    )


def document_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_path, word, weight``: a word's share of its document, times the
    logarithm of how rare the word is among documents (TF-IDF).  A word that
    every document has weighs 0."""
    stored = fresh_path(spark, "document-words")
    word_count_per_document(spark, tables_dir).write.parquet(stored)
    counts = spark.read.parquet(stored)
    documents = text_lines(spark, tables_dir).agg(F.count_distinct("doc_path")).first()[0]
    lengths = counts.groupBy("doc_path").agg(F.sum("cnt").alias("tokens"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    weight = F.col("cnt") / F.col("tokens") * F.log(F.lit(documents) / F.col("docs"))
    return lookup_join(lookup_join(counts, lengths, "doc_path"), spread, "word").select(
        "doc_path", "word", weight.alias("weight")
    )


def line_index(lines: DataFrame) -> DataFrame:
    """``word, doc_path, line_nos``: the lines of each document that hold a word, in
    order.  Lists are made per word and document, so a word that all documents
    have never meets in one place."""
    places = words(lines, ["doc_path", "line_no"])
    return places.groupBy("word", "doc_path").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, doc_path, line_nos``: where each word occurs, stored as a table in
    the order of words, so that a search reads few files, and returned as stored."""
    path = fresh_path(spark, "line-index")
    index = line_index(text_lines(spark, tables_dir))
    write_table(index.repartitionByRange("word", "doc_path").sortWithinPartitions("word", "doc_path"), path)
    return spark.read.parquet(path)


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """``word, next_word, cnt``: how often two words follow each other in a line."""
    line = F.transform(token_array(F.col("value")), normalize_word)
    found = lines.select(F.explode(F.array(line)).alias("w")).where(F.size("w") > 1)
    pairs = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("next_word"))
    return found.select(F.inline(pairs)).toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, next_word, cnt, lift``: pairs of neighbouring words, with how many times
    more often they occur than they would by chance."""
    stored = fresh_path(spark, "word-pairs")
    neighbour_counts(text_lines(spark, tables_dir)).write.parquet(stored)
    pairs = spark.read.parquet(stored)
    total = pairs.agg(F.sum("cnt")).first()[0] or 0
    starts = pairs.groupBy("word").agg(F.sum("cnt").alias("a"))
    ends = pairs.groupBy("next_word").agg(F.sum("cnt").alias("b"))
    lift = F.col("cnt") * F.lit(float(total)) / (F.col("a").cast("double") * F.col("b"))
    return lookup_join(lookup_join(pairs, starts, "word"), ends, "next_word").select("word", "next_word", "cnt", lift.alias("lift"))


# Expected results in DuckDB SQL over the ``text_lines`` table.  DuckDB's
# lower() maps a final capital sigma to a medial one and a dotted capital I
# to a plain i, so both are rewritten to their full-mapping forms first.
WORDS_CTE_SQL = r"""
WITH toks AS (
  SELECT line_id, doc_path, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM text_lines),
tokens AS (
  SELECT line_id, doc_path, line_no, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM toks),
lowered AS (
  SELECT *, lower(regexp_replace(replace(token, 'İ', 'i̇'),
                                 '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS low FROM tokens),
words AS (
  SELECT line_id, doc_path, line_no, pos,
         CASE WHEN right(low, 1) IN (',', '.', '!') THEN left(low, length(low) - 1)
              ELSE low END AS word
  FROM lowered)
"""
TOKENIZE_WORDS_SQL = WORDS_CTE_SQL + "SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM tokens"
NORMALIZE_WORDS_SQL = WORDS_CTE_SQL + "SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM words"
WORD_COUNT_SQL = WORDS_CTE_SQL + "SELECT word, count(*) AS cnt FROM words GROUP BY word"
WORD_RANKING_SQL = (
    WORDS_CTE_SQL
    + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
"""
)
TOP_WORDS_SQL = (
    WORDS_CTE_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
ORDER BY cnt DESC, word LIMIT 100
"""
)
WORD_COUNT_PER_DOCUMENT_SQL = (
    WORDS_CTE_SQL + "SELECT doc_path, word, count(*) AS cnt FROM words GROUP BY 1, 2"
)
WORD_DOCUMENT_FREQUENCY_SQL = (
    WORDS_CTE_SQL
    + "SELECT word, count(DISTINCT doc_path) AS docs, count(*) AS cnt FROM words GROUP BY word"
)
DOCUMENT_WORD_WEIGHTS_SQL = (
    WORDS_CTE_SQL
    + """
, counts AS (SELECT doc_path, word, count(*) AS c FROM words GROUP BY 1, 2)
SELECT doc_path, word, c / sum(c) OVER (PARTITION BY doc_path)
       * ln((SELECT count(DISTINCT doc_path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
)
INVERTED_INDEX_SQL = (
    WORDS_CTE_SQL
    + "SELECT word, doc_path, list_sort(list(DISTINCT line_no)) AS line_nos FROM words GROUP BY word, doc_path"
)
WORD_COLLOCATIONS_SQL = (
    WORDS_CTE_SQL
    + """
, pairs AS (
  SELECT a.word, b.word AS next_word, count(*) AS cnt
  FROM words a JOIN words b ON b.line_id = a.line_id AND b.pos = a.pos + 1 GROUP BY 1, 2)
SELECT word, next_word, cnt, cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY word)
       * CAST(sum(cnt) OVER (PARTITION BY next_word) AS DOUBLE)) AS lift
FROM pairs
"""
)
