"""Customer and purchase reports over the stored TAB-separated lines.

Customer lines give ``id TAB name``; per id the line with the greatest
``(file_name, line_no)`` wins.  Purchase lines give ``id TAB amount``.  Lines
that do not parse are left out of every report here and listed by the
``reject_*`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import joins
from linetally.operators.joins import lookup_join, size_checked_broadcast
from linetally.operators.keyed import customer_lookup, distinct_per_key, union_tagged
from linetally.operators.ordering import secondary_sort, with_position
from linetally.session import fresh_path, work_dir
from linetally.sources import tsv
from linetally.sources.sinks import read_version, write_table, write_version
from linetally.sources.tables import read_table


def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid customer lines: ``line_id, file_name, line_no, id, name``."""
    return tsv.parse_customer_lines(read_table(spark, tables_dir, "customer_lines"))


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase lines: ``line_id, id, amount, amount_text``."""
    return tsv.parse_purchase_lines(read_table(spark, tables_dir, "purchase_lines"))


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name``: the customer lookup, one row per id."""
    return customer_lookup(customer_rows(spark, tables_dir))


def parse_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, id, name`` for every valid customer
    line, repeats kept; the name keeps quotes, spaces and case.  Invalid lines
    are stored in a quarantine table."""
    reject_customer_lines(spark, tables_dir)
    return customer_rows(spark, tables_dir)


def parse_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, amount, amount_text`` for every valid purchase line;
    ``amount_text`` is the amount field exactly as written.  Invalid lines are
    stored in a quarantine table."""
    reject_purchase_lines(spark, tables_dir)
    return purchase_rows(spark, tables_dir)


def reject_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, value`` of every customer line that is
    not ``id TAB name``, stored as a quarantine table and returned as stored."""
    rejected = tsv.reject_customer_lines(read_table(spark, tables_dir, "customer_lines"))
    path = fresh_path(spark, "quarantine-customers")
    write_table(rejected, path)
    return spark.read.parquet(path)


def reject_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, value`` of every purchase line that is
    not ``id TAB amount``, stored as a quarantine table and returned as stored."""
    rejected = tsv.reject_purchase_lines(read_table(spark, tables_dir, "purchase_lines"))
    path = fresh_path(spark, "quarantine-purchases")
    write_table(rejected, path)
    return spark.read.parquet(path)


def customer_lookup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name``: the customer lookup (latest valid line per id), stored as
    the newest version of the work folder's ``customer-lookup`` table and returned
    as stored."""
    folder = f"{work_dir(spark)}/customer-lookup"
    write_version(lookup(spark, tables_dir), folder)
    return read_version(spark, folder)


def distinct_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, amount``: each amount once per customer id."""
    return distinct_per_key(purchase_rows(spark, tables_dir), "id", "amount")


def union_tagged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tag, line_id, id, name, amount``: valid customer lines tagged
    ``name`` and valid purchase lines tagged ``sale``, duplicates kept."""
    names = customer_rows(spark, tables_dir).select("line_id", "id", "name")
    sales = purchase_rows(spark, tables_dir).select("line_id", "id", "amount")
    out = union_tagged({"name": names, "sale": sales})
    return out.select("tag", "line_id", "id", "name", "amount")


def purchases_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, amount, amount_text`` laid out so each id sits in one partition,
    sorted by id, amount, then amount text."""
    rows = purchase_rows(spark, tables_dir).select("id", "amount", "amount_text")
    return secondary_sort(rows, "id", "amount", "amount_text")


def join_distinct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, amount``: distinct amounts per id, name ``''`` if unknown."""
    return joins.join_distinct_sales(
        purchase_rows(spark, tables_dir), lookup(spark, tables_dir)
    )


def join_sorted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, name, amount_text``: purchases of known customers."""
    joined = joins.join_sorted_sales(
        purchase_rows(spark, tables_dir), lookup(spark, tables_dir)
    )
    return joined.select("line_id", "id", "name", "amount_text")


def join_broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, name, amount``: every purchase, ``NotName`` if unknown."""
    return joins.join_broadcast_lookup(
        purchase_rows(spark, tables_dir), lookup(spark, tables_dir)
    )


def customer_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, purchases, amounts, total`` per id with a valid purchase.

    Purchases are aggregated per id before the join, so the join sees one
    row per customer rather than one per purchase.
    """
    per_id = purchase_rows(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("amount").alias("amounts"),
        F.sum("amount").alias("total"),
    )
    joined = lookup_join(per_id, lookup(spark, tables_dir), "id", "left")
    return joined.select("id", "name", "purchases", "amounts", "total")


def customer_ranking_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, name, purchases``: names ranked by purchase count (unknown ids
    pooled as ``NotName``; equal names of different ids pooled)."""
    per_id = purchase_rows(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("purchases")
    )
    named = lookup_join(per_id, lookup(spark, tables_dir), "id", "left")
    per_name = named.groupBy(F.coalesce("name", F.lit("NotName")).alias("name")).agg(
        F.sum("purchases").alias("purchases")
    )
    ranked = with_position(
        per_name, [F.col("purchases").desc(), F.col("name").asc()], "pos"
    )
    return ranked.select("pos", "name", "purchases")


def unmatched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, amount``: valid purchases whose id has no customer."""
    ids = customer_rows(spark, tables_dir).select("id").distinct()
    rows = purchase_rows(spark, tables_dir)
    return rows.join(size_checked_broadcast(ids), "id", "left_anti").select(
        "line_id", "id", "amount"
    )


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name``: customers with no valid purchase, with their current name."""
    bought = purchase_rows(spark, tables_dir).select("id").distinct()
    return lookup_join(lookup(spark, tables_dir), bought, "id", "left_anti").select(
        "id", "name"
    )


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, lines, names, name`` for ids on two or more valid lines: line
    count, number of distinct names, and the winning name."""
    rows = customer_rows(spark, tables_dir)
    stats = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("name").alias("names"),
        F.max_by("name", F.struct("file_name", "line_no")).alias("name"),
    )
    return stats.filter(F.col("lines") >= 2).select("id", "lines", "names", "name")


def purchases_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, purchases, total`` per purchase date (NULL when the date field
    is missing or not a real yyyy-mm-dd date)."""
    records = tsv.purchase_records(read_table(spark, tables_dir, "purchase_lines"))
    return (
        records.filter("valid")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total"))
    )


def refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, purchases, purchase_total, refunds, refund_total``: number and sum
    of positive amounts next to those of negative ones; zeros are on neither side."""
    amount = F.col("amount")
    return purchase_rows(spark, tables_dir).where(amount != 0).groupBy("id").agg(
        F.count_if(amount > 0).alias("purchases"),
        F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("purchase_total"),
        F.count_if(amount < 0).alias("refunds"),
        F.sum(F.when(amount < 0, amount).otherwise(0.0)).alias("refund_total"),
    )


def customer_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, name, first_file, first_line, last_file, last_line``: every name
    that a customer id was given, and where it was stated first and last."""
    place = F.struct("file_name", "line_no")
    names = customer_rows(spark, tables_dir).groupBy("id", "name").agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    return names.select(
        "id", "name", F.col("first.file_name").alias("first_file"), F.col("first.line_no").alias("first_line"),
        F.col("last.file_name").alias("last_file"), F.col("last.line_no").alias("last_line"),
    )


def customer_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cohort, week, customers``: of the customers who first purchased in the
    week ``cohort``, how many did so in ``week``.  Weeks are named by their
    Monday; refunds and undated purchases do not count."""
    dated = tsv.purchase_records(read_table(spark, tables_dir, "purchase_lines")).where(
        "valid and amount > 0 and day is not null"
    )
    weeks = dated.select("id", F.trunc("day", "week").alias("week"))
    active = weeks.groupBy("id").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    return active.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(
        F.count(F.lit(1)).alias("customers")
    )


# Expected results in DuckDB SQL over ``customer_lines`` and ``purchase_lines``.
# The fragments restate the line grammar: strip trailing TABs, split on TAB,
# strict integer id, strict decimal amount, last (file_name, line_no) wins.
PARSED_LINES_CTE_SQL = r"""
WITH cust_split AS (
  SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM customer_lines),
customers AS (
  SELECT line_id, file_name, line_no, value,
         CASE WHEN len(f) >= 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
              THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         f[2] AS name
  FROM cust_split),
valid_customers AS (SELECT * FROM customers WHERE id IS NOT NULL),
lookup AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM valid_customers) WHERE rn = 1),
pur_split AS (
  SELECT *, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM purchase_lines),
purchases0 AS (
  SELECT line_id, file_name, line_no, value,
         CASE WHEN len(f) >= 2 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
              THEN TRY_CAST(f[1] AS BIGINT) END AS id,
         f[2] AS amount_text,
         CASE WHEN len(f) >= 2 AND regexp_matches(trim(f[2]),
                   '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS amount0,
         CASE WHEN len(f) >= 3 AND regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(f[3] AS DATE) END AS day
  FROM pur_split),
purchases AS (
  SELECT *, CASE WHEN amount0 = 0 THEN 0.0 ELSE amount0 END AS amount FROM purchases0),
valid_purchases AS (SELECT * FROM purchases WHERE id IS NOT NULL AND amount IS NOT NULL)
"""
PARSE_CUSTOMER_LINES_SQL = (
    PARSED_LINES_CTE_SQL + "SELECT line_id, file_name, line_no, id, name FROM valid_customers"
)
PARSE_PURCHASE_LINES_SQL = (
    PARSED_LINES_CTE_SQL + "SELECT line_id, id, amount, amount_text FROM valid_purchases"
)
REJECT_CUSTOMER_LINES_SQL = (
    PARSED_LINES_CTE_SQL + "SELECT line_id, file_name, line_no, value FROM customers WHERE id IS NULL"
)
REJECT_PURCHASE_LINES_SQL = (
    PARSED_LINES_CTE_SQL
    + "SELECT line_id, file_name, line_no, value FROM purchases "
    + "WHERE id IS NULL OR amount IS NULL"
)
CUSTOMER_LOOKUP_SQL = PARSED_LINES_CTE_SQL + "SELECT id, name FROM lookup"
DISTINCT_AMOUNTS_SQL = PARSED_LINES_CTE_SQL + "SELECT DISTINCT id, amount FROM valid_purchases"
UNION_TAGGED_SOURCES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT 'name' AS tag, line_id, id, name, CAST(NULL AS DOUBLE) AS amount FROM valid_customers
UNION ALL
SELECT 'sale', line_id, id, CAST(NULL AS VARCHAR), amount FROM valid_purchases
"""
)
PURCHASES_SECONDARY_SORT_SQL = (
    PARSED_LINES_CTE_SQL + "SELECT id, amount, amount_text FROM valid_purchases"
)
JOIN_DISTINCT_SALES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT s.id, coalesce(l.name, '') AS name, s.amount
FROM (SELECT DISTINCT id, amount FROM valid_purchases) s LEFT JOIN lookup l USING (id)
"""
)
JOIN_SORTED_SALES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT p.line_id, p.id, l.name, p.amount_text FROM valid_purchases p JOIN lookup l USING (id)
"""
)
JOIN_BROADCAST_LOOKUP_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT p.line_id, p.id, coalesce(l.name, 'NotName') AS name, p.amount
FROM valid_purchases p LEFT JOIN lookup l USING (id)
"""
)
CUSTOMER_PURCHASE_TOTALS_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT p.id, l.name, count(*) AS purchases, count(DISTINCT p.amount) AS amounts,
       sum(p.amount) AS total
FROM valid_purchases p LEFT JOIN lookup l USING (id) GROUP BY p.id, l.name
"""
)
CUSTOMER_RANKING_BY_PURCHASES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT row_number() OVER (ORDER BY purchases DESC, name) AS pos, name, purchases FROM (
  SELECT coalesce(l.name, 'NotName') AS name, count(*) AS purchases
  FROM valid_purchases p LEFT JOIN lookup l USING (id) GROUP BY 1)
"""
)
UNMATCHED_PURCHASES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT line_id, id, amount FROM valid_purchases
WHERE id NOT IN (SELECT id FROM valid_customers)
"""
)
CUSTOMERS_WITHOUT_PURCHASES_SQL = (
    PARSED_LINES_CTE_SQL
    + "SELECT id, name FROM lookup WHERE id NOT IN (SELECT id FROM valid_purchases)"
)
DUPLICATE_CUSTOMER_IDS_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT c.id, count(*) AS lines, count(DISTINCT c.name) AS names, any_value(l.name) AS name
FROM valid_customers c JOIN lookup l USING (id) GROUP BY c.id HAVING count(*) >= 2
"""
)
PURCHASES_PER_DAY_SQL = (
    PARSED_LINES_CTE_SQL
    + "SELECT day, count(*) AS purchases, sum(amount) AS total FROM valid_purchases GROUP BY day"
)
REFUND_TOTALS_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT id, count(*) FILTER (amount > 0) AS purchases,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS purchase_total,
       count(*) FILTER (amount < 0) AS refunds,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS refund_total
FROM valid_purchases WHERE amount <> 0 GROUP BY id
"""
)
CUSTOMER_NAME_HISTORY_SQL = (
    PARSED_LINES_CTE_SQL
    + """
SELECT id, name, first.f AS first_file, first.l AS first_line, last.f AS last_file, last.l AS last_line
FROM (SELECT id, name, min({'f': file_name, 'l': line_no}) AS first, max({'f': file_name, 'l': line_no}) AS last
      FROM valid_customers GROUP BY id, name)
"""
)
