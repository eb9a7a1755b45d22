"""Reports over earlier per-IP count files (``ip TAB count`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counting import client_counts
from linetally.operators.ordering import sort_by_count_desc
from linetally.session import fresh_path
from linetally.sources import tsv
from linetally.sources.sinks import write_table
from linetally.sources.tables import read_table


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines")


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, ip, cnt`` for each valid count line.  Invalid lines are
    stored in a quarantine table."""
    reject_count_lines(spark, tables_dir)
    return tsv.parse_count_lines(count_lines(spark, tables_dir))


def reject_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, value`` of every count line that is not
    ``ip TAB count``, stored as a quarantine table and returned as stored."""
    rejected = tsv.reject_count_lines(count_lines(spark, tables_dir))
    path = fresh_path(spark, "quarantine-counts")
    write_table(rejected, path)
    return spark.read.parquet(path)


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, cnt, files``: summed counts per ip over all runs and the number
    of files it appears in."""
    rows = tsv.count_records(count_lines(spark, tables_dir)).filter("valid")
    return rows.groupBy("ip").agg(
        F.sum("cnt").alias("cnt"), F.count_distinct("file_name").alias("files")
    )


def sort_counts_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, cnt``: every valid count line ordered by count descending, then
    ip; no re-aggregation, so an ip from several files appears several times."""
    rows = tsv.parse_count_lines(count_lines(spark, tables_dir)).select("ip", "cnt")
    return sort_by_count_desc(rows, "ip", "cnt")


def count_differences(access_lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``client, logged, filed``: clients whose number of log lines differs from what
    count files state in all (``ip, cnt``), null on the side that lacks them."""
    logged = client_counts(access_lines).withColumnRenamed("cnt", "logged")
    filed = counts.groupBy(F.col("ip").alias("client")).agg(F.sum("cnt").alias("filed"))
    return logged.join(filed, "client", "full").where(~F.col("logged").eqNullSafe(F.col("filed")))


def count_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, logged, filed``: every client whose earlier counts disagree with the
    access log.  Count lines that can't be read are stored as quarantine."""
    reject_count_lines(spark, tables_dir)
    counts = tsv.parse_count_lines(count_lines(spark, tables_dir))
    return count_differences(read_table(spark, tables_dir, "access_lines"), counts)


# Expected results in DuckDB SQL over ``count_lines``: strip trailing TABs,
# split on TAB, count = strict 32-bit integer in field 1.
COUNT_LINES_CTE_SQL = r"""
WITH split AS (
  SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM count_lines),
counts AS (
  SELECT line_id, file_name, line_no, value, f[1] AS ip,
         CASE WHEN len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$')
              THEN TRY_CAST(f[2] AS INTEGER) END AS cnt
  FROM split)
"""
PARSE_COUNT_LINES_SQL = (
    COUNT_LINES_CTE_SQL + "SELECT line_id, ip, CAST(cnt AS BIGINT) AS cnt FROM counts WHERE cnt IS NOT NULL"
)
REJECT_COUNT_LINES_SQL = (
    COUNT_LINES_CTE_SQL + "SELECT line_id, file_name, line_no, value FROM counts WHERE cnt IS NULL"
)
MERGE_COUNT_FILES_SQL = (
    COUNT_LINES_CTE_SQL
    + "SELECT ip, sum(cnt) AS cnt, count(DISTINCT file_name) AS files FROM counts "
    + "WHERE cnt IS NOT NULL GROUP BY ip"
)
SORT_COUNTS_DESC_SQL = (
    COUNT_LINES_CTE_SQL + "SELECT ip, CAST(cnt AS BIGINT) AS cnt FROM counts WHERE cnt IS NOT NULL"
)
COUNT_RECONCILIATION_SQL = (
    COUNT_LINES_CTE_SQL
    + """
, logged AS (SELECT split_part(value, ' ', 1) AS client, count(*) AS logged FROM access_lines GROUP BY 1),
filed AS (SELECT ip AS client, CAST(sum(cnt) AS BIGINT) AS filed FROM counts WHERE cnt IS NOT NULL GROUP BY 1)
SELECT client, logged, filed FROM logged FULL JOIN filed USING (client) WHERE logged IS DISTINCT FROM filed
"""
)
