"""Web access log reports: requests per client, per day, per status, per path.

The client of a line is the text before its first space; every line counts,
malformed or not.  Reports about time or requests first read the first
``[dd/Mon/yyyy:HH:MM:SS +hhmm]`` stamp (converted to UTC) and the
``"METHOD PATH PROTO" STATUS BYTES`` that follows it, and leave out lines
that do not have them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.access_log import (
    client_key,
    has_request,
    request_columns,
    stamp_time,
    utc_day,
    utc_hour_start,
    well_formed_access_line,
    with_located,
)
from linetally.operators.counting import client_counts
from linetally.operators.ordering import sort_by_count_desc, sort_by_key, top_k
from linetally.session import fresh_path
from linetally.sources.sinks import write_table
from linetally.sources.tables import read_table

# A session ends when nothing came for so many seconds.
INACTIVITY_S = 1800


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def extract_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, client`` for every log line."""
    lines = access_lines(spark, tables_dir)
    return lines.select("line_id", client_key(F.col("value")).alias("client"))


def ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, cnt``: log lines per client; counts sum to the line count."""
    return client_counts(access_lines(spark, tables_dir))


def ip_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, cnt`` ordered by count descending, then client: counting and
    ranking in one plan with no intermediate file."""
    return sort_by_count_desc(ip_count(spark, tables_dir), "client", "cnt")


def ip_count_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, cnt`` ordered by client text (so ``10.1`` precedes ``9.1``)."""
    return sort_by_key(ip_count(spark, tables_dir), "client")


def top_clients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, client, cnt``: the ``k`` busiest clients."""
    counts = ip_count(spark, tables_dir)
    ranked = top_k(counts, [F.col("cnt").desc(), F.col("client").asc()], k)
    return ranked.select("rank", "client", "cnt")


def client_count_per_log_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_file, client, cnt``: lines per client within each log file."""
    lines = access_lines(spark, tables_dir)
    return (
        lines.select("log_file", client_key(F.col("value")).alias("client"))
        .groupBy("log_file", "client")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def timed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a readable stamp: adds ``client``, ``event_time`` (UTC) and
    ``located`` (the stamp and any request after it, for
    :func:`request_lines`).  The line is scanned by one regular expression."""
    return (
        with_located(lines)
        .withColumn("event_time", stamp_time(F.col("located")))
        .filter(F.col("event_time").isNotNull())
        .withColumn("client", client_key(F.col("value")))
    )


def request_lines(lines: DataFrame) -> DataFrame:
    """Timed lines whose stamp is followed by a readable request: adds
    ``method, path, proto, status, bytes``."""
    timed = timed_lines(lines).filter(has_request(F.col("located")))
    return timed.withColumns(request_columns(F.col("located")))


def requests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, requests``: lines per UTC day of event time (late lines count
    on their event day)."""
    timed = timed_lines(access_lines(spark, tables_dir))
    return timed.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def requests_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``status, requests, bytes`` over lines with a readable request."""
    req = request_lines(access_lines(spark, tables_dir))
    return req.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )


def bytes_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, requests, bytes`` over lines with a readable request."""
    req = request_lines(access_lines(spark, tables_dir))
    return req.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )


def top_paths(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``rank, path, requests``: the ``k`` most requested paths, as written."""
    req = request_lines(access_lines(spark, tables_dir))
    per_path = req.groupBy("path").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k(per_path, [F.col("requests").desc(), F.col("path").asc()], k)
    return ranked.select("rank", "path", "requests")


def distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, clients``: exact number of distinct clients per UTC day.

    Distinct (day, client) pairs are formed first with a partial aggregate,
    then counted per day; no day's clients are gathered in one place.
    """
    timed = timed_lines(access_lines(spark, tables_dir))
    pairs = timed.select(utc_day(F.col("event_time")).alias("day"), "client").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("clients"))


def approx_distinct_clients_per_day(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """``day, clients``: HyperLogLog++ estimate of distinct clients per day.

    Each task keeps a fixed-size sketch per day and only sketches are
    shuffled.  With ``rsd`` = 1 % a 5 % error is five standard deviations.
    """
    timed = timed_lines(access_lines(spark, tables_dir))
    return timed.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("client", rsd).cast("double").alias("clients")
    )


def late_access_lines(
    spark: SparkSession, tables_dir: str, max_delay_s: int = 3600
) -> DataFrame:
    """``line_id, client, event_time, arrived_at, delay_s`` for lines that
    reached the store more than ``max_delay_s`` seconds after their event."""
    timed = timed_lines(access_lines(spark, tables_dir))
    delay = F.floor(
        (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("event_time")))
        / F.lit(1_000_000)
    ).cast("bigint")
    return (
        timed.withColumn("delay_s", delay)
        .filter(F.col("delay_s") > max_delay_s)
        .select("line_id", "client", "event_time", "arrived_at", "delay_s")
    )


def dedupe_access_log(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: its earliest copy (least ``arrived_at``,
    then ``line_id``) and ``copies``.  ``min_by`` and ``count`` are partial
    aggregates, so a text repeated many times is reduced inside each task."""
    first = F.min_by(
        F.struct("line_id", "log_file", "arrived_at"), F.struct("arrived_at", "line_id")
    )
    # The aggregate sorts by its keys; a 64-bit hash of the text in front
    # makes most comparisons one number instead of a long common prefix
    # (lines start alike).  Groups are unchanged: the hash is of the text.
    return (
        lines.groupBy(F.xxhash64("value").alias("text_hash"), "value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("first.line_id", "first.log_file", "first.arrived_at", "value", "copies")
    )


def dedupe_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, log_file, arrived_at, value, copies``: the deduplicated log
    (earliest copy of each distinct line), stored as a table and returned as
    stored."""
    deduped = dedupe_access_log(access_lines(spark, tables_dir))
    path = fresh_path(spark, "deduped-access-log")
    write_table(deduped, path)
    return spark.read.parquet(path)


def rejected_access_lines(lines: DataFrame) -> DataFrame:
    """``line_id, log_file, value`` of lines that are not well-formed
    combined-log lines."""
    return lines.filter(~well_formed_access_line(F.col("value"))).select(
        "line_id", "log_file", "value"
    )


def reject_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, log_file, value`` of every line that is not a well-formed
    combined-log line, stored as a quarantine table and returned as stored."""
    rejected = rejected_access_lines(access_lines(spark, tables_dir))
    path = fresh_path(spark, "quarantine-access")
    write_table(rejected, path)
    return spark.read.parquet(path)


def hourly_client_counts(lines: DataFrame) -> DataFrame:
    """``hour, client, cnt``: lines per client per UTC event hour."""
    timed = timed_lines(lines)
    return timed.groupBy(
        utc_hour_start(F.col("event_time")).alias("hour"), "client"
    ).agg(F.count(F.lit(1)).alias("cnt"))


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, status_class, requests``: requests per UTC event hour and class
    of HTTP status (``4xx``); late lines count in the hour of their event."""
    req = request_lines(access_lines(spark, tables_dir))
    status_class = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    return req.groupBy(
        utc_hour_start(F.col("event_time")).alias("hour"), status_class.alias("status_class")
    ).agg(F.count(F.lit(1)).alias("requests"))


def activity_slots(lines: DataFrame, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``client, slot, first, last, n``: the first and last second with a request and
    the number of requests, per client and slot of ``inactivity_s`` seconds."""
    second = F.unix_seconds("event_time")
    return (
        timed_lines(lines)
        .groupBy("client", F.floor(second / inactivity_s).alias("slot"))
        .agg(F.min(second).alias("first"), F.max(second).alias("last"), F.count(F.lit(1)).alias("n"))
    )


def sessions_of_slots(slots: DataFrame, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``client, session_start, requests, duration_s`` put together from the slots of
    :func:`activity_slots` with the same ``inactivity_s``."""
    in_order = Window.partitionBy("client").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    return (
        slots.withColumn("opens", F.when(pause < inactivity_s, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("client", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"))
        .select("client", F.timestamp_seconds("first").alias("session_start"), "requests",
                (F.col("last") - F.col("first")).alias("duration_s"))
    )


def client_sessions(lines: DataFrame, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``client, session_start, requests, duration_s``: each client's requests,
    split where nothing came for ``inactivity_s`` seconds or more.

    Lines are first reduced to one row per client and slot of that length.
    Requests within a slot are always of one session, so only slots are put in
    order, and a busy client has no more of them than a quiet one."""
    return sessions_of_slots(activity_slots(lines, inactivity_s), inactivity_s)


def sessions_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, session_start, requests, duration_s``: sessions that end after
    30 minutes without a request, in event time."""
    return client_sessions(access_lines(spark, tables_dir))


def client_peaks(lines: DataFrame, window_s: int = 60, block_s: int = 3600) -> DataFrame:
    """``client, requests, peak_start``: the most requests of each client in any
    ``window_s`` seconds, and the earliest second from which they are counted.

    Requests are counted per second first.  A client's seconds are cut into
    blocks that also hold the start of the next one, so that a busy client is
    worked on in many places."""
    block = lambda second: F.floor(second / block_s)
    second = F.col("second")
    seconds = (
        timed_lines(lines).groupBy("client", F.unix_seconds("event_time").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("block", F.explode(F.array_distinct(F.array(block(second), block(second - window_s + 1)))))
    )
    ahead = Window.partitionBy("client", "block").orderBy("second").rangeBetween(0, window_s - 1)
    return (
        seconds.withColumn("requests", F.sum("n").over(ahead))
        .where(F.col("block") == block(second))
        .groupBy("client")
        .agg(F.max(F.struct("requests", (-second).alias("before"))).alias("peak"))
        .select("client", "peak.requests", F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"))
    )


def client_peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, requests, peak_start``: each client's largest burst within any
    60 seconds, which totals hide."""
    return client_peaks(access_lines(spark, tables_dir))


def sampled_ip_count(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """``client, sampled, cnt, stderr``: per-client line counts estimated
    from a Bernoulli sample of the log at ``fraction``, scaled by
    ``1/fraction``, with the estimate's standard error
    ``sqrt(sampled * (1 - fraction)) / fraction``.

    Sampling is done per task before any shuffle, so the aggregation sees
    only the sampled rows."""
    sample = access_lines(spark, tables_dir).sample(
        withReplacement=False, fraction=fraction, seed=seed
    )
    return (
        sample.select(client_key(F.col("value")).alias("client"))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("sampled"))
        .withColumn("cnt", F.col("sampled") / F.lit(fraction))
        .withColumn(
            "stderr", F.sqrt(F.col("sampled") * F.lit(1.0 - fraction)) / F.lit(fraction)
        )
    )


# Expected results in DuckDB SQL over the ``access_lines`` table.  The
# fragments restate the line grammar above: client = text before the first
# space; stamp = first [dd/Mon/yyyy:HH:MM:SS +hhmm]; request = what follows it.
STAMP_SQL = (
    r"\[[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/"
    r"[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]"
)
_SQL_REQUEST = r'^ "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: |\z)'
REQUESTS_CTE_SQL = f"""
WITH stamped AS (
  SELECT *, split_part(value, ' ', 1) AS client,
         regexp_extract(value, '(?s)({STAMP_SQL})(.*)', 1) AS stamp,
         regexp_extract(value, '(?s)({STAMP_SQL})(.*)', 2) AS rest
  FROM access_lines),
timed AS (
  SELECT *, try_strptime(substr(stamp, 2, length(stamp) - 2), '%d/%b/%Y:%H:%M:%S %z')
            AS ts
  FROM stamped WHERE stamp <> ''),
valid_timed AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM timed WHERE ts IS NOT NULL),
requests AS (
  SELECT *, regexp_extract(rest, '{_SQL_REQUEST}', 2) AS path,
         TRY_CAST(regexp_extract(rest, '{_SQL_REQUEST}', 4) AS INTEGER) AS status,
         CASE WHEN regexp_extract(rest, '{_SQL_REQUEST}', 5) = '-' THEN 0
              ELSE TRY_CAST(regexp_extract(rest, '{_SQL_REQUEST}', 5) AS BIGINT) END AS bytes
  FROM valid_timed WHERE regexp_matches(rest, '{_SQL_REQUEST}'))
"""

EXTRACT_CLIENT_IP_SQL = (
    "SELECT line_id, split_part(value, ' ', 1) AS client FROM access_lines"
)
CLIENT_COUNTS_SQL = (
    "SELECT split_part(value, ' ', 1) AS client, count(*) AS cnt "
    "FROM access_lines GROUP BY 1"
)
TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, client) AS INTEGER) AS rank, client, cnt
FROM ({CLIENT_COUNTS_SQL}) c ORDER BY cnt DESC, client LIMIT 10
"""
CLIENT_COUNT_PER_LOG_FILE_SQL = (
    "SELECT log_file, split_part(value, ' ', 1) AS client, count(*) AS cnt "
    "FROM access_lines GROUP BY 1, 2"
)
REQUESTS_PER_DAY_SQL = (
    REQUESTS_CTE_SQL + "SELECT day, count(*) AS requests FROM valid_timed GROUP BY day"
)
REQUESTS_PER_STATUS_SQL = (
    REQUESTS_CTE_SQL
    + "SELECT status, count(*) AS requests, sum(bytes) AS bytes FROM requests GROUP BY status"
)
BYTES_PER_CLIENT_SQL = (
    REQUESTS_CTE_SQL
    + "SELECT client, count(*) AS requests, sum(bytes) AS bytes FROM requests GROUP BY client"
)
TOP_PATHS_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM (SELECT path, count(*) AS requests FROM requests GROUP BY path)
ORDER BY requests DESC, path LIMIT 20
"""
)
DISTINCT_CLIENTS_PER_DAY_SQL = (
    REQUESTS_CTE_SQL
    + "SELECT day, count(DISTINCT client) AS clients FROM valid_timed GROUP BY day"
)
LATE_ACCESS_LINES_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT line_id, client, ts AT TIME ZONE 'UTC' AS event_time,
       arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_s
FROM valid_timed
WHERE floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) > 3600
"""
)
DEDUPE_ACCESS_LINES_SQL = """
SELECT line_id, log_file, arrived_at AT TIME ZONE 'UTC' AS arrived_at, value, copies FROM (
  SELECT line_id, log_file, arrived_at, value,
         count(*) OVER (PARTITION BY value) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS rn
  FROM access_lines) WHERE rn = 1
"""
REJECT_ACCESS_LINES_SQL = (
    "SELECT line_id, log_file, value FROM access_lines WHERE NOT coalesce(regexp_matches(value, '"
    + r"^[^ \t]+ [^ \t]+ [^ \t]+ "
    + STAMP_SQL
    + r' "[^ \t]+ [^ \t]+ [^ \t]+" [0-9]{3} (?:[0-9]+|-) "[^"]*" "[^"]*"\z'
    + "'), false)"
)
HOURLY_CLIENT_COUNTS_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, client, count(*) AS cnt
FROM valid_timed GROUP BY 1, 2
"""
)
STATUS_BY_HOUR_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, (status // 100) || 'xx' AS status_class,
       count(*) AS requests
FROM requests GROUP BY 1, 2
"""
)
SESSIONS_PER_CLIENT_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT client, min(ts) AT TIME ZONE 'UTC' AS session_start, count(*) AS requests,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS duration_s
FROM (
  SELECT client, ts, sum(opens) OVER (PARTITION BY client ORDER BY ts) AS session FROM (
    SELECT client, ts, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY client ORDER BY ts)
                                 < 1800000000 THEN 0 ELSE 1 END AS opens
    FROM valid_timed))
GROUP BY client, session
"""
)
CLIENT_PEAK_MINUTE_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT client, requests, min(ts) AT TIME ZONE 'UTC' AS peak_start FROM (
  SELECT client, ts, n AS requests, max(n) OVER (PARTITION BY client) AS most FROM (
    SELECT client, ts, count(*) OVER (PARTITION BY client ORDER BY epoch_us(ts)
                                      RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
    FROM valid_timed))
WHERE requests = most GROUP BY client, requests
"""
)
