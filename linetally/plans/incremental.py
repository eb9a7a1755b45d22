"""Keep a running per-client request count table up to date, one day at a time.

The store is a folder of numbered versions.  Version ``v`` holds the count
table (``client, cnt, last_day``) and the list of days applied so far, and
becomes visible only when its commit marker is written, after both parts.
Applying a day reads the latest committed version, merges that day's counts
into it with one aggregate over their union, and writes the next version.

* Rerun: days already in the applied set are skipped, so applying the same
  input again changes nothing.
* Resume: a run stopped mid-write leaves a version without a marker; it is
  ignored, and the next run continues from the next unapplied day.
* Scale: the unapplied days are counted per (day, client) in one scan of
  the log, and each day then rewrites a table with one row per client, not
  per request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.access_log import client_key
from linetally.session import fresh_path, hadoop_path
from linetally.sources.tables import read_table

COMMIT_MARKER = "_COMMITTED"
APPLIED_DAYS = "applied_days.txt"
_DAY_IN_PATH = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_TABLE_SCHEMA = "client string, cnt bigint, last_day date"


def arrival_day(log_file):
    """Arrival day of a log file: the first folder named ``yyyy-mm-dd`` on its path."""
    return F.regexp_extract(log_file, _DAY_IN_PATH, 1).try_cast("date")


def _versions(spark: SparkSession, store: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers) found in ``store``."""
    fs, root = hadoop_path(spark, store)
    if not fs.exists(root):
        return [], []
    every, committed = [], []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            number = int(name[2:])
            every.append(number)
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                committed.append(number)
    return sorted(every), sorted(committed)


def _version_path(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/v={number:08d}"


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, set]:
    """(count table, applied days) of the latest committed version."""
    _, committed = _versions(spark, store)
    if not committed:
        return spark.createDataFrame([], _TABLE_SCHEMA), set()
    path = _version_path(store, committed[-1])
    table = spark.read.schema(_TABLE_SCHEMA).parquet(f"{path}/table")
    listed = _read_text(spark, f"{path}/{APPLIED_DAYS}").split()
    return table, {dt.date.fromisoformat(d) for d in listed}


def merge_day(table: DataFrame, day_counts: DataFrame, day) -> DataFrame:
    """Add one day's ``client, cnt`` to the table; new clients are inserted.

    A union and one aggregate (map-side combined) rather than a join: counts
    add up, and ``last_day`` is the latest day seen, even if an older day is
    applied after newer ones.
    """
    batch = day_counts.select(
        "client", "cnt", F.lit(day).cast("date").alias("last_day")
    )
    return (
        table.select("client", "cnt", "last_day")
        .unionByName(batch)
        .groupBy("client")
        .agg(F.sum("cnt").alias("cnt"), F.max("last_day").alias("last_day"))
    )


def commit_version(
    spark: SparkSession, store: str, table: DataFrame, applied: set
) -> DataFrame:
    """Write ``table`` and the applied days as the next version, then its
    commit marker; returns the table as stored."""
    every, _ = _versions(spark, store)
    path = _version_path(store, (every[-1] + 1) if every else 1)
    table.write.parquet(f"{path}/table")
    days = "\n".join(d.isoformat() for d in sorted(applied)) + "\n"
    _write_text(spark, f"{path}/{APPLIED_DAYS}", days)
    _write_text(spark, f"{path}/{COMMIT_MARKER}", "")
    return spark.read.schema(_TABLE_SCHEMA).parquet(f"{path}/table")


def daily_client_counts(lines: DataFrame, skip_days: set) -> DataFrame:
    """``day, client, cnt`` for every arrival day not in ``skip_days``, in one
    scan of ``lines``."""
    keyed = lines.select(
        arrival_day(F.col("log_file")).alias("day"),
        client_key(F.col("value")).alias("client"),
    ).filter(F.col("day").isNotNull())
    if skip_days:
        keyed = keyed.filter(~F.col("day").isin(sorted(skip_days)))
    return keyed.groupBy("day", "client").agg(F.count(F.lit(1)).alias("cnt"))


def _store_undated(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Add the lines of undated files that ``folder`` does not have yet."""
    undated = lines.filter(arrival_day(F.col("log_file")).isNull()).select("log_file", "value").distinct()
    files, path = hadoop_path(spark, folder)
    if files.exists(path):
        earlier = spark.read.schema("log_file string, value string").parquet(folder)
        same = undated["log_file"].eqNullSafe(earlier["log_file"]) & undated["value"].eqNullSafe(earlier["value"])
        undated = undated.join(earlier, same, "left_anti")
    undated.write.mode("append").parquet(folder)


def upsert_daily_counts(
    spark: SparkSession, lines: DataFrame, store: str
) -> DataFrame:
    """Apply every not yet applied arrival day of ``lines`` in date order and
    return the stored table.  Lines of files without a day on their path
    belong to no day; they go to ``<store>-undated``, each text once for its file,
    however often the upsert runs.

    The unapplied days are counted per client in one scan and written as a
    table partitioned by day under the work folder; the list of days comes
    from that small table, and each day then reads only its own partition
    and is merged and committed as its own version.
    """
    table, applied = read_store(spark, store)
    staged = fresh_path(spark, "pending-day-counts")
    daily_client_counts(lines, applied).write.partitionBy("day").parquet(staged)
    per_day = spark.read.schema("client string, cnt bigint, day date").parquet(staged)
    _store_undated(spark, lines, f"{store.rstrip('/')}-undated")
    pending = sorted(r["day"] for r in per_day.select("day").distinct().collect())
    for day in pending:
        # Partition pruning: each day reads only its own folder.
        merged = merge_day(table, per_day.filter(F.col("day") == F.lit(day)), day)
        applied = applied | {day}
        table = commit_version(spark, store, merged, applied)
    return table


def incremental_ip_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, cnt, last_day`` after merging every arrival day of the
    access log into a new store, one day at a time."""
    lines = read_table(spark, tables_dir, "access_lines")
    store = fresh_path(spark, "client-count-store")
    return upsert_daily_counts(spark, lines, store)


# Expected result in DuckDB SQL over ``access_lines``.
INCREMENTAL_IP_COUNT_UPSERT_SQL = r"""
SELECT split_part(value, ' ', 1) AS client, count(*) AS cnt,
       max(CAST(regexp_extract(log_file, '^logs/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE))
         AS last_day
FROM access_lines GROUP BY 1
"""
