"""The access log as stored tables: typed requests by day, and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.access_log import STAMP_FORMAT, utc_day, well_formed_access_line
from linetally.plans.logs import REQUESTS_CTE_SQL, STAMP_SQL, access_lines, request_lines
from linetally.session import fresh_path

TYPED_COLUMNS = (
    "line_id", "client", "user_name", "event_time", "method", "path", "proto", "status", "bytes", "referer", "agent",
)
RAW_COLUMNS = ("log_file", "arrived_at", "value")
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def typed_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with the fields of a combined-log line in ``TYPED_COLUMNS``, its UTC
    ``day``, and its ``outcome``, ``accepted`` or ``quarantined``.

    A line is accepted if it is well-formed, its stamp a real date and time and its
    bytes a 64-bit number.  Other lines have null fields and keep their text in
    ``value``, ``log_file`` and ``arrived_at``, which are null in accepted ones."""
    # A well-formed line has single spaces up to its quoted last two fields.
    fields = F.when(well_formed_access_line(F.col("value")), F.split("value", " ", 11))
    parts = lines.select("*", F.explode(F.array(fields)).alias("f"))
    field = lambda index: F.get("f", F.lit(index))
    quoted = F.split(field(10), '"', -1)
    stamp = F.concat_ws(" ", F.substring(field(3), 2, 99), F.substring(field(4), 1, 5))
    sent = F.when(field(9) == "-", F.lit(0).cast("long")).otherwise(field(9).try_cast("long"))
    accepted = F.col("event_time").isNotNull() & F.col("bytes").isNotNull()
    typed = parts.select(
        "line_id", "log_file", "arrived_at", "value", field(0).alias("client"), field(2).alias("user_name"),
        F.when(F.col("f").isNotNull(), F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))).alias("event_time"),
        F.substring(field(5), 2, 1 << 30).alias("method"), field(6).alias("path"), F.substring(field(7), F.lit(1), F.char_length(field(7)) - 1).alias("proto"),
        field(8).cast("int").alias("status"), sent.alias("bytes"), F.get(quoted, F.lit(1)).alias("referer"),
        F.get(quoted, F.lit(3)).alias("agent"),
    ).withColumn("accepted", accepted)
    kept = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in TYPED_COLUMNS[1:]]
    raw = [F.when(~F.col("accepted"), F.col(c)).alias(c) for c in RAW_COLUMNS]
    outcome = F.when(F.col("accepted"), ACCEPTED).otherwise(QUARANTINED).alias("outcome")
    return typed.select("line_id", *kept, *raw, outcome).withColumn("day", utc_day(F.col("event_time")))


def store_access_table(lines: DataFrame, folder: str) -> None:
    """Store log lines under ``folder``: accepted ones as a table partitioned by UTC
    event day in ``outcome=accepted``, all others in ``outcome=quarantined``.

    Lines are parsed once.  Rebalancing gathers a day's rows into files of the
    advised size, so a quiet day has one file and a busy day several."""
    typed = typed_access_lines(lines).hint("rebalance", "outcome", "day")
    typed.write.partitionBy("outcome", "day").parquet(folder)


def read_access_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed lines with their ``day``, by which a reader can pick partitions."""
    return spark.read.parquet(folder).where(F.col("outcome") == ACCEPTED).select(*TYPED_COLUMNS, "day")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, log_file, arrived_at, value`` of the lines that were not accepted."""
    return spark.read.parquet(folder).where(F.col("outcome") == QUARANTINED).select("line_id", *RAW_COLUMNS)


def access_log_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log as a typed table partitioned by UTC event day, returned as
    stored; lines that are not well-formed go to the quarantine beside it."""
    folder = fresh_path(spark, "access-table")
    store_access_table(access_lines(spark, tables_dir), folder)
    return read_access_table(spark, folder).drop("day")


def dead_links(lines: DataFrame) -> DataFrame:
    """``path, referer, requests, clients, last_seen``: pages that are gone (status 404
    or 410) with the page that led to them, for well-formed lines that name one.

    Requests are counted per client first, so no link's clients meet in one place."""
    gone = typed_access_lines(lines).where(F.col("status").isin(404, 410) & ~F.col("referer").isin("", "-"))
    per_client = gone.groupBy("path", "referer", "client").agg(
        F.count(F.lit(1)).alias("requests"), F.max("event_time").alias("last_seen")
    )
    return per_client.groupBy("path", "referer").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"), F.max("last_seen").alias("last_seen")
    )


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, referer, requests, clients, last_seen``: links to pages that are gone, so
    that the pages with the links can be mended."""
    return dead_links(access_lines(spark, tables_dir))


def traffic_summaries(lines: DataFrame, precision: int = 14) -> DataFrame:
    """``day, status_class, requests, clients``: a row per UTC event day and class of
    HTTP status, ``clients`` being a mergeable sketch of the distinct clients whose
    relative error is about ``1.04 / sqrt(2 ** precision)``."""
    status_class = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    # Sketches leave out empty texts, but the empty client counts like any other.
    client = F.concat(F.lit(" "), "client")
    return request_lines(lines).groupBy(utc_day(F.col("event_time")).alias("day"), status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg(client, F.lit(precision)).alias("clients")
    )


def combined_traffic(summaries: DataFrame) -> DataFrame:
    """``day, status_class, requests, clients`` per day and class, per day, per class
    and overall (null where all are taken together), from stored summaries."""
    return summaries.cube("day", "status_class").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients"),
    )


def traffic_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, status_class, requests, clients``: requests and the estimated number of
    distinct clients, at every level from summaries that are stored first."""
    path = fresh_path(spark, "traffic-summaries")
    traffic_summaries(access_lines(spark, tables_dir)).write.parquet(path)
    return combined_traffic(spark.read.parquet(path))


# Expected results in DuckDB SQL over the ``access_lines`` table.
_LINE_SQL = (
    r"^([^ \t]+) [^ \t]+ ([^ \t]+) (" + STAMP_SQL
    + r') "([^ \t]+) ([^ \t]+) ([^ \t]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"\z'
)
ACCESS_LOG_TABLE_SQL = f"""
WITH parts AS (
  SELECT line_id, regexp_extract(value, '{_LINE_SQL}',
           ['client', 'user_name', 'stamp', 'method', 'path', 'proto', 'status', 'bytes', 'referer', 'agent']) AS p
  FROM access_lines WHERE regexp_matches(value, '{_LINE_SQL}')),
typed AS (
  SELECT *, try_strptime(substr(p.stamp, 2, length(p.stamp) - 2), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         CASE WHEN p.bytes = '-' THEN 0 ELSE TRY_CAST(p.bytes AS BIGINT) END AS sent FROM parts)
SELECT line_id, p.client, p.user_name, ts AT TIME ZONE 'UTC' AS event_time, p.method, p.path, p.proto,
       CAST(p.status AS INTEGER) AS status, sent AS bytes, p.referer, p.agent
FROM typed WHERE ts IS NOT NULL AND sent IS NOT NULL
"""
BROKEN_LINKS_SQL = f"""
SELECT path, referer, count(*) AS requests, count(DISTINCT client) AS clients, max(event_time) AS last_seen
FROM ({ACCESS_LOG_TABLE_SQL}) WHERE status IN (404, 410) AND referer NOT IN ('', '-') GROUP BY path, referer
"""
# The exact number of clients, which the job estimates.
TRAFFIC_SUMMARY_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT day, (status // 100) || 'xx' AS status_class, count(*) AS requests, CAST(count(DISTINCT client) AS DOUBLE) AS clients
FROM requests GROUP BY CUBE (1, 2)
"""
)
