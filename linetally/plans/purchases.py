"""Jobs over dated purchases: refunds matched to what they reverse, and scores that
compare customers with each other.

A line is used if its customer id, amount and date can all be read.  Negative
amounts are refunds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.joins import lookup_join
from linetally.operators.ordering import with_total_before
from linetally.plans.sales import PARSED_LINES_CTE_SQL
from linetally.session import fresh_path
from linetally.sources import tsv
from linetally.sources.sinks import write_table
from linetally.sources.tables import read_table

# Up to this amount sums are added as decimals, so they don't depend on their order.
_EXACT_LIMIT = 1e15


def dated_purchases(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, id, amount, day`` of lines with a real date."""
    records = tsv.purchase_records(lines).where("valid and day is not null")
    return records.select("line_id", "file_name", "line_no", "id", "amount", "day")


def matched_refunds(lines: DataFrame) -> DataFrame:
    """``line_id, id, amount, refund_date, purchase_line_id`` for every refund: it takes
    the latest purchase of the same customer and amount that is not from a later day
    and not yet taken, if there is one.

    Purchases and refunds of a customer and amount are the steps up and down of a
    count.  A refund takes the purchase that last brought the count to where the
    refund finds it, which is the step before it on the same level.  The count runs
    within a day, from what earlier days add up to, and every level is a group of
    its own, so a busy customer is spread over many tasks."""
    stored = fresh_path(lines.sparkSession, "refund-steps")
    refund = F.col("amount") < 0
    steps = dated_purchases(lines).where("amount <> 0")
    steps.withColumn("refund", refund).withColumn("size", F.abs("amount")).write.parquet(stored)
    steps = lines.sparkSession.read.parquet(stored)
    group = ["id", "size"]
    refunded = steps.where("refund").select(*group).distinct()
    steps = lookup_join(steps, refunded, group, "left_semi")
    days = steps.groupBy(*group, "day").agg(F.count_if(~F.col("refund")).alias("bought"), F.count_if("refund").alias("returned"))
    net = F.sum(F.col("bought") - F.col("returned")).over(
        Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.select(*group, "day", (F.coalesce(net, F.lit(0))).alias("before"), "bought")
    place = ["file_name", "line_no", "line_id"]
    number = F.row_number().over(Window.partitionBy(*group, "day", "refund").orderBy(*place))
    # A day's purchases come before its refunds, which may take any of them.
    level = F.col("before") + F.when(F.col("refund"), F.col("bought") - F.col("number") + 1).otherwise(F.col("number"))
    levels = steps.withColumn("number", number).join(days, [*group, "day"]).withColumn("level", level)
    earlier = F.lag(F.when(~F.col("refund"), F.col("line_id"))).over(
        Window.partitionBy(*group, "level").orderBy("day", "refund", *place)
    )
    return levels.withColumn("purchase_line_id", earlier).where("refund").select(
        "line_id", "id", "amount", F.col("day").alias("refund_date"), "purchase_line_id"
    )


def refund_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, id, amount, refund_date, purchase_line_id``: each refund with the
    purchase that it reverses, null where none is left, stored as a table and
    returned as stored."""
    path = fresh_path(spark, "refund-audit")
    write_table(matched_refunds(read_table(spark, tables_dir, "purchase_lines")), path)
    return spark.read.parquet(path)


def customer_scores(lines: DataFrame) -> DataFrame:
    """``id, last_day, purchases, total, recency, frequency, monetary`` for every
    customer with a purchase.  A score of 1 to 5 says in which fifth of all customers
    it stands by latest day, number of purchases and their total.

    Customers with equal values are counted together, so no task sees all of them."""
    stored = fresh_path(lines.sparkSession, "customer-totals")
    amount = F.col("amount")
    exact = F.sum(F.when(amount < _EXACT_LIMIT, amount).cast("decimal(28,10)"))
    total = F.when(F.max(amount) < _EXACT_LIMIT, F.round(exact, 2).cast("double")).otherwise(F.round(F.sum(amount), 2))
    dated_purchases(lines).where("amount > 0").groupBy("id").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("purchases"), total.alias("total")
    ).write.parquet(stored)
    customers = lines.sparkSession.read.parquet(stored)
    count = customers.count()
    scored = customers
    for value, score in (("last_day", "recency"), ("purchases", "frequency"), ("total", "monetary")):
        values = customers.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
        fifth = F.floor(F.col("smaller") * 5 / F.lit(max(count, 1))).cast("int") + 1
        values = with_total_before(values, [F.col(value)], "n", "smaller").select(value, fifth.alias(score))
        scored = lookup_join(scored, values, value)
    return scored.select("id", "last_day", "purchases", "total", "recency", "frequency", "monetary")


def spending_changes(lines: DataFrame, days: int = 14) -> DataFrame:
    """``id, recent, before, change`` for customers with a purchase in the latest
    ``days`` days of the table or in as many before: what each spent in both, and the
    difference, rounded to two decimals.  Refunds count against their customer."""
    dated = dated_purchases(lines)
    last = dated.agg(F.max("day")).first()[0]
    age = F.datediff(F.lit(last).cast("date"), "day")
    spent = lambda from_, to: F.round(F.coalesce(F.sum(F.when((age >= from_) & (age < to), F.col("amount"))), F.lit(0.0)), 2)
    totals = dated.where(age < 2 * days).groupBy("id").agg(spent(0, days).alias("recent"), spent(days, 2 * days).alias("before"))
    return totals.withColumn("change", F.round(F.col("recent") - F.col("before"), 2))


def customer_spending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, recent, before, change``: how each customer's spending of the latest two
    weeks departs from that of the two weeks before."""
    return spending_changes(read_table(spark, tables_dir, "purchase_lines"))


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, last_day, purchases, total, recency, frequency, monetary``: customers
    scored for targeted offers, stored as a table and returned as stored."""
    path = fresh_path(spark, "customer-segments")
    write_table(customer_scores(read_table(spark, tables_dir, "purchase_lines")), path)
    return spark.read.parquet(path)


# Expected scores in DuckDB SQL over the ``purchase_lines`` table.
CUSTOMER_SEGMENTS_SQL = (
    PARSED_LINES_CTE_SQL
    + """
, totals AS (
  SELECT id, max(day) AS last_day, count(*) AS purchases,
         CAST(round(sum(CAST(amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total
  FROM valid_purchases WHERE amount > 0 AND day IS NOT NULL GROUP BY id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM totals
"""
)
CUSTOMER_SPENDING_CHANGES_SQL = (
    PARSED_LINES_CTE_SQL
    + """
, aged AS (
  SELECT id, amount, (SELECT max(day) FROM valid_purchases) - day AS age FROM valid_purchases WHERE day IS NOT NULL),
totals AS (
  SELECT id, round(coalesce(sum(amount) FILTER (age < 14), 0), 2) AS recent,
         round(coalesce(sum(amount) FILTER (age >= 14), 0), 2) AS before
  FROM aged WHERE age < 28 GROUP BY id)
SELECT id, recent, before, round(recent - before, 2) AS change FROM totals
"""
)
