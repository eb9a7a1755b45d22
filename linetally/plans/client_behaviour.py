"""What clients did one request after another: what worked before an error, guessed
passwords, visits at the same time, pages that follow each other.

These reports need each client's requests in order of event time.  A busy client
has too many for one task, so its time is cut into blocks of an hour.  What a
block must know of the time around it is first reduced to one row per client and
block, and only those few rows are put in order for the whole client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.access_log import utc_day
from linetally.plans.logs import (
    INACTIVITY_S,
    REQUESTS_CTE_SQL,
    SESSIONS_PER_CLIENT_SQL,
    access_lines,
    client_sessions,
    dedupe_access_log,
    request_lines,
    timed_lines,
)
from linetally.session import fresh_path
from linetally.sources.sinks import write_table

BLOCK_S = 3600
_BLOCK = ["client", "block"]


def _seconds(requests: DataFrame, *columns: str) -> DataFrame:
    second = F.unix_seconds("event_time")
    return requests.select("client", second.alias("second"), F.floor(second / BLOCK_S).alias("block"), *columns)


def successes_before_errors(lines: DataFrame) -> DataFrame:
    """``line_id, client, error_time, success_time, success_path`` for every request
    with a status from 500 to 599: the client's latest one from 200 to 299 in an
    earlier second, null if there is none.  Of several in that second the one with
    the greatest ``line_id`` counts."""
    status = F.col("status")
    requests = _seconds(request_lines(lines), "line_id", "path", "status").where(
        status.between(200, 299) | status.between(500, 599)
    )
    success = F.when(status < 300, F.struct("second", "line_id", "path"))
    earlier = Window.partitionBy(*_BLOCK).orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    errors = requests.withColumn("success", F.max(success).over(earlier)).where(status >= 500)
    blocks_before = Window.partitionBy("client").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = requests.groupBy(*_BLOCK).agg(F.max(success).alias("latest")).select(
        *_BLOCK, F.max("latest").over(blocks_before).alias("carried")
    )
    found = errors.join(blocks, _BLOCK).withColumn("success", F.coalesce("success", "carried"))
    return found.select(
        "line_id", "client", F.timestamp_seconds("second").alias("error_time"),
        F.timestamp_seconds("success.second").alias("success_time"), F.col("success.path").alias("success_path"),
    )


def last_success_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, client, error_time, success_time, success_path``: for each server
    error, what last worked for the same client."""
    return successes_before_errors(access_lines(spark, tables_dir))


def admissions_after_refusals(lines: DataFrame, refusals: int = 3, within_s: int = 600) -> DataFrame:
    """``client, admitted_at, first_refused_at, refused``: times at which a client was
    admitted (status 200 to 299) after at least ``refusals`` refusals (401 or 403)
    in the ``within_s`` seconds before, with no admission since the last of them.

    Requests are first counted per client and second.  A second also goes to the
    next block if that one looks back on it."""
    status = F.col("status")
    refused, admitted = status.isin(401, 403), status.between(200, 299)
    block = lambda second: F.floor(second / BLOCK_S)
    second = F.col("second")
    seconds = (
        _seconds(request_lines(lines), "status").where(refused | admitted)
        .groupBy("client", "second")
        .agg(F.count_if(refused).alias("refused"), F.max(admitted).alias("admitted"))
        .withColumn("block", F.explode(F.array_distinct(F.array(block(second), block(second + within_s)))))
    )
    before = Window.partitionBy(*_BLOCK).orderBy("second").rangeBetween(-within_s, -1)
    refused_second, admitted_second = F.when(F.col("refused") > 0, second), F.when(F.col("admitted"), second)
    return (
        seconds.select(
            "client", "second", "block", "admitted", F.sum("refused").over(before).alias("refused"),
            F.min(refused_second).over(before).alias("first"), F.max(refused_second).over(before).alias("last"),
            F.max(admitted_second).over(before).alias("admitted_before"),
        )
        .where((F.col("block") == block(second)) & F.col("admitted") & (F.col("refused") >= refusals)
               & ~F.coalesce(F.col("admitted_before") > F.col("last"), F.lit(False)))
        .select("client", F.timestamp_seconds("second").alias("admitted_at"),
                F.timestamp_seconds("first").alias("first_refused_at"), "refused")
    )


def admitted_after_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, admitted_at, first_refused_at, refused``: clients refused at least
    three times and then admitted within ten minutes, a sign of guessed passwords."""
    return admissions_after_refusals(access_lines(spark, tables_dir))


def open_session_peaks(sessions: DataFrame) -> DataFrame:
    """``hour, sessions, peak_start``: the most ``sessions`` (``session_start,
    duration_s``) open in one second of each hour, and the first such second.

    Starts and ends become steps of a count, summed per second first.  The count
    runs over the seconds of an hour in that hour's task, from what all earlier
    hours add up to; only one row per hour is put in order in one place."""
    start = F.unix_seconds("session_start")
    end = start + F.col("duration_s")
    hours = F.sequence(F.floor(start / 3600), F.floor(end / 3600))
    # A step of 0 marks the start of every hour into which a session lasts.
    steps = F.concat(
        F.array(F.struct(start.alias("second"), F.lit(1).alias("step")),
                F.struct((end + 1).alias("second"), F.lit(-1).alias("step"))),
        F.transform(F.slice(hours, 2, F.size(hours)), lambda h: F.struct((h * 3600).alias("second"), F.lit(0).alias("step"))),
    )
    seconds = sessions.select(F.inline(steps)).groupBy("second").agg(F.sum("step").alias("step")).withColumn(
        "hour", F.floor(F.col("second") / 3600)
    )
    hours_before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    at_start = seconds.groupBy("hour").agg(F.sum("step").alias("step")).select(
        "hour", F.coalesce(F.sum("step").over(hours_before), F.lit(0)).alias("open")
    )
    so_far = Window.partitionBy("hour").orderBy("second")
    running = seconds.withColumn("step", F.sum("step").over(so_far)).join(at_start, "hour")
    count = F.col("open") + F.col("step")
    return (
        running.groupBy("hour").agg(F.max(F.struct(count.alias("sessions"), (-F.col("second")).alias("before"))).alias("peak"))
        .where("peak.sessions > 0")
        .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "peak.sessions",
                F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"))
    )


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, sessions, peak_start``: the most client sessions open at the same
    moment in each UTC hour, for capacity planning."""
    return open_session_peaks(client_sessions(access_lines(spark, tables_dir)))


def day_differences(visits: DataFrame) -> DataFrame:
    """``day, other_day, clients`` for any two days of ``visits`` (``day, client``):
    how many clients came on the one and not on the other.

    Clients who came on the same days are counted together first, so what is
    compared day by day are the distinct sets of days, not the clients."""
    days = [row["day"] for row in visits.select("day").distinct().orderBy("day").collect()]
    sets = visits.groupBy("client").agg(F.sort_array(F.collect_set("day")).alias("days"))
    sets = sets.groupBy("days").agg(F.count(F.lit(1)).alias("n"))
    every_day = F.split(F.lit(",".join(map(str, days))), ",").cast("array<date>")
    pairs = sets.select("n", "days", F.explode("days").alias("day")).select(
        "n", "days", "day", F.explode(every_day).alias("other_day")
    )
    missed = F.when(F.array_contains("days", F.col("other_day")), 0).otherwise(F.col("n"))
    return pairs.where("day <> other_day").groupBy("day", "other_day").agg(F.sum(missed).alias("clients"))


def client_day_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, other_day, clients``: clients with a line on ``day`` and none on
    ``other_day``, exact, for every two UTC days that have lines."""
    timed = timed_lines(access_lines(spark, tables_dir))
    return day_differences(timed.select(utc_day(F.col("event_time")).alias("day"), "client"))


def next_pages(lines: DataFrame, inactivity_s: int = INACTIVITY_S) -> DataFrame:
    """``path, next_path, cnt``: how often a page follows another in a visit;
    ``next_path`` is ``''`` where the visit ends.  A visit ends before a pause of
    ``inactivity_s`` seconds or more.  Redelivered lines are dropped first."""
    stored = fresh_path(lines.sparkSession, "requests-in-order")
    order: list[str | Column] = ["second", "arrived_at", "line_id"]
    _seconds(request_lines(dedupe_access_log(lines)), "arrived_at", "line_id", "path").write.parquet(stored)
    requests = lines.sparkSession.read.parquet(stored)
    in_block = Window.partitionBy(*_BLOCK).orderBy(*order)
    following = F.lead(F.struct("second", "path")).over(in_block)
    blocks = requests.groupBy(*_BLOCK).agg(F.min(F.struct(*order, "path")).alias("first")).select(
        *_BLOCK, F.lead("first").over(Window.partitionBy("client").orderBy("block")).alias("later")
    )
    later = F.struct(F.col("later.second").alias("second"), F.col("later.path").alias("path"))
    steps = requests.withColumn("next", following).join(blocks, _BLOCK).withColumn("next", F.coalesce("next", later))
    same_visit = F.col("next.second") - F.col("second") < inactivity_s
    return steps.groupBy("path", F.when(same_visit, F.col("next.path")).otherwise("").alias("next_path")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def click_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, next_path, cnt``: which page follows which in the clients' visits, or
    ends them, stored as a table and returned as stored."""
    path = fresh_path(spark, "click-paths")
    write_table(next_pages(access_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


# Expected results in DuckDB SQL over the ``access_lines`` table.
LAST_SUCCESS_BEFORE_ERROR_SQL = (
    REQUESTS_CTE_SQL
    + """
SELECT e.line_id, e.client, e.ts AT TIME ZONE 'UTC' AS error_time, s.s.ts AT TIME ZONE 'UTC' AS success_time,
       s.s.path AS success_path
FROM requests e LEFT JOIN (
  SELECT e.line_id, max({'ts': s.ts, 'line_id': s.line_id, 'path': s.path}) AS s
  FROM requests e JOIN requests s ON s.client = e.client AND s.ts < e.ts
  WHERE e.status // 100 = 5 AND s.status // 100 = 2 GROUP BY e.line_id) s USING (line_id)
WHERE e.status // 100 = 5
"""
)
ADMITTED_AFTER_REFUSALS_SQL = (
    REQUESTS_CTE_SQL
    + """
, admitted AS (SELECT DISTINCT client, ts FROM requests WHERE status // 100 = 2),
refused AS (SELECT client, ts FROM requests WHERE status IN (401, 403)),
found AS (
  SELECT a.client, a.ts, min(r.ts) AS first, max(r.ts) AS last, count(*) AS refused
  FROM admitted a JOIN refused r ON r.client = a.client AND r.ts < a.ts AND r.ts >= a.ts - INTERVAL 600 SECOND
  GROUP BY a.client, a.ts HAVING count(*) >= 3)
SELECT client, ts AT TIME ZONE 'UTC' AS admitted_at, first AT TIME ZONE 'UTC' AS first_refused_at, refused
FROM found f WHERE NOT EXISTS (
  SELECT 1 FROM admitted a WHERE a.client = f.client AND a.ts > f.last AND a.ts < f.ts)
"""
)
PEAK_OPEN_SESSIONS_SQL = f"""
WITH sessions AS ({SESSIONS_PER_CLIENT_SQL}),
bounds AS (
  SELECT CAST(epoch(session_start) AS BIGINT) AS s, CAST(epoch(session_start) AS BIGINT) + duration_s AS e FROM sessions),
hours AS (SELECT DISTINCT unnest(range(s // 3600, e // 3600 + 1)) AS hour FROM bounds),
candidates AS (
  SELECT s // 3600 AS hour, s AS second FROM bounds UNION SELECT hour, hour * 3600 FROM hours),
counted AS (
  SELECT hour, second, count(*) AS open FROM candidates JOIN bounds ON s <= second AND e >= second GROUP BY 1, 2)
SELECT make_timestamp(hour * 3600000000) AS hour, max(open) AS sessions,
       make_timestamp(arg_max(second, open * 10000000000 - second) * 1000000) AS peak_start
FROM counted GROUP BY hour
"""
CLIENT_DAY_DIFFERENCES_SQL = (
    REQUESTS_CTE_SQL
    + """
, visits AS (SELECT DISTINCT day, client FROM valid_timed),
days AS (SELECT DISTINCT day FROM visits)
SELECT a.day, b.day AS other_day, count(*) FILTER (o.client IS NULL) AS clients
FROM visits a JOIN days b ON a.day <> b.day LEFT JOIN visits o ON o.day = b.day AND o.client = a.client
GROUP BY a.day, b.day
"""
)
CLICK_PATH_JOB_SQL = (
    REQUESTS_CTE_SQL
    + """
, firsts AS (
  SELECT * FROM requests WHERE line_id IN (
    SELECT arg_min(line_id, {'a': arrived_at, 'l': line_id}) FROM access_lines GROUP BY value)),
steps AS (
  SELECT path, ts, lead(path) OVER w AS next_path, lead(ts) OVER w AS next_ts
  FROM firsts WINDOW w AS (PARTITION BY client ORDER BY ts, arrived_at, line_id))
SELECT path, CASE WHEN next_ts - ts < INTERVAL 1800 SECOND THEN next_path ELSE '' END AS next_path, count(*) AS cnt
FROM steps GROUP BY 1, 2
"""
)
