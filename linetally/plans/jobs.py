"""The seven batch jobs as path-to-path functions: read folders, compute, write.

Each job reads folders of text files, computes its table with the operators
of this package, orders it, and writes ``key TAB value`` text part files.
Because the final ``orderBy`` range-partitions the rows, part files hold
consecutive key ranges: reading them in name order gives the whole output in
order without squeezing it through one task.  Where many lines can share a
sort key, a unique line id is added as the last key so that even a hot key's
lines are spread over several ranges.

Lines that cannot be parsed are written to a quarantine folder with their
file and line number instead of failing the job: the folder that is named, or
``<output>-rejected``.  Jobs that replace an
earlier result refuse an output path that overlaps any input.  What a job stores
between its steps is deleted when it ends, also after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.fields import java_double_text
from linetally.operators.counting import client_counts, word_counts
from linetally.operators.joins import (
    join_broadcast_lookup,
    join_distinct_sales,
    join_sorted_sales,
    kept,
)
from linetally.operators.keyed import customer_lookup
from linetally.operators.ordering import sort_by_count_desc
from linetally.session import scratch_folder
from linetally.sources import tsv
from linetally.sources.sequence_file import read_sequence_file, write_sequence_file
from linetally.sources.sinks import guard_output, write_table, write_tsv
from linetally.sources.text_files import placed_lines, read_lines, read_numbered_lines, with_line_numbers


def _file_records(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame], scratch: str
) -> DataFrame:
    """What ``parse`` makes of every line under ``path``, with ``file_name``,
    ``line_no`` and a ``line_id``.  The text is read and parsed once and its
    records stored in ``scratch``, since a job needs them for its result, its
    rejects and the line numbers."""
    numbered = with_line_numbers(kept(parse(placed_lines(spark, path)), scratch), scratch)
    return numbered.withColumnsRenamed({"pos": "line_id", "file": "file_name"})


def quarantine_of(output_path: str, quarantine_path: str | None) -> str:
    """Where a job's invalid lines go: next to its output, if not told."""
    return quarantine_path or output_path.rstrip("/") + "-rejected"


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count each normalized word of the text files under ``input_path`` and
    write ``word TAB count`` lines ordered by word.  Fails if the output
    exists."""
    counts = word_counts(read_lines(spark, input_path))
    write_tsv(counts.orderBy("word").select("word", "cnt"), output_path)


def ip_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count access log lines per client and write ``client TAB count`` lines
    ordered by client text.  Fails if the output exists."""
    counts = client_counts(read_lines(spark, input_path))
    write_tsv(counts.orderBy("client").select("client", "cnt"), output_path)


def ip_count_desc_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Rewrite every valid ``ip TAB count`` line of earlier count files,
    ordered by count descending then ip; no re-aggregation.  Invalid lines go
    to ``quarantine_path`` with their file and line number."""
    quarantine = quarantine_of(output_path, quarantine_path)
    guard_output(spark, quarantine, [input_path, output_path])
    with scratch_folder(spark, "count-lines") as scratch:
        records = _file_records(spark, input_path, tsv.count_records, scratch)
        rejects = records.filter(~F.col("valid")).select("file_name", "line_no", "value")
        write_table(rejects, quarantine, overwrite=False)
        valid = records.filter("valid")
        ordered = valid.orderBy(F.col("cnt").desc(), F.col("ip").asc(), F.col("line_id").asc())
        write_tsv(ordered.select("ip", "cnt"), output_path)


def ip_count_ranked_job(
    spark: SparkSession, input_path: str, intermediate_path: str, output_path: str
) -> None:
    """Two stages: count log lines per client into a SequenceFile at
    ``intermediate_path``, then read it back and write clients ranked by
    count.  A failure of the first stage stops the job before the second."""
    counts = client_counts(read_lines(spark, input_path))
    write_sequence_file(counts, intermediate_path, "client", "cnt")
    stored = read_sequence_file(spark, intermediate_path, "client", "cnt")
    write_tsv(sort_by_count_desc(stored, "client", "cnt"), output_path)


def _sales_inputs(
    spark: SparkSession,
    customers_path: str,
    purchases_path: str,
    output_path: str,
    quarantine_path: str | None,
    scratch: str,
) -> tuple[DataFrame, DataFrame]:
    guard_output(spark, output_path, [customers_path, purchases_path])
    customers = _file_records(spark, customers_path, tsv.customer_records, scratch)
    purchases = _file_records(spark, purchases_path, tsv.purchase_records, scratch)
    quarantine = quarantine_of(output_path, quarantine_path)
    guard_output(spark, quarantine, [customers_path, purchases_path, output_path])
    rejects = customers.filter(~F.col("valid")).select(
        F.lit("customer").alias("source"), "file_name", "line_no", "value"
    ).unionByName(
        purchases.filter(~F.col("valid")).select(
            F.lit("purchase").alias("source"), "file_name", "line_no", "value"
        )
    )
    write_table(rejects, quarantine, overwrite=True)
    lookup = customer_lookup(customers.filter("valid"))
    return purchases.filter("valid"), lookup


def sales_distinct_join_job(
    spark: SparkSession,
    customers_path: str,
    purchases_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Each customer's distinct amounts with the customer name (``''`` when
    unknown), written as ``name TAB amount`` ordered by id then amount,
    replacing earlier output."""
    with scratch_folder(spark, "sales-lines") as scratch:
        purchases, lookup = _sales_inputs(
            spark, customers_path, purchases_path, output_path, quarantine_path, scratch
        )
        rows = join_distinct_sales(purchases, lookup, folder=scratch).orderBy("id", "amount")
        out = rows.select("name", java_double_text(F.col("amount")).alias("amount"))
        write_tsv(out, output_path, overwrite=True, inputs=[customers_path, purchases_path])


def sales_sorted_join_job(
    spark: SparkSession,
    customers_path: str,
    purchases_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Every purchase of a known customer as ``name TAB amount-as-written``,
    ordered by id, amount, then amount text, replacing earlier output."""
    with scratch_folder(spark, "sales-lines") as scratch:
        purchases, lookup = _sales_inputs(
            spark, customers_path, purchases_path, output_path, quarantine_path, scratch
        )
        # line_id breaks ties only to let the range partitioner split a hot
        # customer's identical lines; the written text is the same either way.
        rows = join_sorted_sales(purchases, lookup, scratch).orderBy(
            "id", "amount", "amount_text", "line_id"
        )
        out = rows.select("name", "amount_text")
        write_tsv(out, output_path, overwrite=True, inputs=[customers_path, purchases_path])


def sales_lookup_join_job(
    spark: SparkSession,
    purchases_path: str,
    customers_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> None:
    """Every purchase with its customer name from a small lookup read from
    ``customers_path`` (``NotName`` when unknown), written as
    ``name TAB amount`` ordered by name then amount, replacing earlier output."""
    with scratch_folder(spark, "sales-lines") as scratch:
        purchases, lookup = _sales_inputs(
            spark, customers_path, purchases_path, output_path, quarantine_path, scratch
        )
        rows = join_broadcast_lookup(purchases, lookup, folder=scratch).orderBy("name", "amount", "line_id")
        out = rows.select("name", java_double_text(F.col("amount")).alias("amount"))
        write_tsv(out, output_path, overwrite=True, inputs=[customers_path, purchases_path])


def read_job_output(spark: SparkSession, output_path: str) -> DataFrame:
    """``line_no, line``: the written lines of a job, numbered in order."""
    return read_numbered_lines(spark, output_path).select(
        F.col("pos").alias("line_no"), F.col("value").alias("line")
    )
