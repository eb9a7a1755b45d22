"""The daily upsert store: totals, reruns, and resuming after a stop."""

import datetime as dt

import pytest

from linetally.plans import incremental
from linetally.plans.incremental import read_store, upsert_daily_counts


def log_rows(spark):
    # Made-up log lines, three arrival days.
    rows = [
        (1, "logs/2026-03-01/node0001.access.log", "a x"),
        (2, "logs/2026-03-01/node0002.access.log", "b y"),
        (3, "logs/2026-03-02/node0001.access.log", "a z"),
        (4, "logs/2026-03-02/node0001.access.log", ""),
        (5, "logs/2026-03-03/node0003.access.log", "a q"),
        (6, "logs/2026-03-03/node0003.access.log", "c q"),
    ]
    return spark.createDataFrame(rows, "line_id long, log_file string, value string")


def table_of(df):
    return sorted(tuple(r) for r in df.collect())


EXPECTED = [
    ("", 1, dt.date(2026, 3, 2)),
    ("a", 3, dt.date(2026, 3, 3)),
    ("b", 1, dt.date(2026, 3, 1)),
    ("c", 1, dt.date(2026, 3, 3)),
]


def test_upsert_all_days_and_rerun_is_noop(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = log_rows(spark)
    assert table_of(upsert_daily_counts(spark, lines, store)) == EXPECTED
    assert table_of(upsert_daily_counts(spark, lines, store)) == EXPECTED
    _, applied = read_store(spark, store)
    assert applied == {dt.date(2026, 3, d) for d in (1, 2, 3)}


def test_days_are_found_anywhere_on_the_path(spark, tmp_path):
    rows = [(f"{prefix}2026-03-01/n.log", "a x") for prefix in ("", "logs/", "bucket/logs/")] + [("n.log", "b y")]
    store = str(tmp_path / "store")
    table = upsert_daily_counts(spark, spark.createDataFrame(rows, "log_file string, value string"), store)
    assert table_of(table) == [("a", 3, dt.date(2026, 3, 1))]
    assert [r.value for r in spark.read.parquet(f"{store}-undated").collect()] == ["b y"]
    more = [*rows, ("n.log", "c z"), (None, None)]
    for _ in range(2):
        upsert_daily_counts(spark, spark.createDataFrame(more, "log_file string, value string"), store)
    assert {r.value for r in spark.read.parquet(f"{store}-undated").collect()} == {"b y", "c z", None}
    assert spark.read.parquet(f"{store}-undated").count() == 3


def test_resume_after_stop(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    lines = log_rows(spark)
    commit = incremental.commit_version

    def stop_after_one_day(*args):
        if read_store(spark, store)[1]:
            raise InterruptedError
        return commit(*args)

    monkeypatch.setattr(incremental, "commit_version", stop_after_one_day)
    with pytest.raises(InterruptedError):
        upsert_daily_counts(spark, lines, store)
    monkeypatch.setattr(incremental, "commit_version", commit)
    assert table_of(read_store(spark, store)[0]) == [("a", 1, dt.date(2026, 3, 1)), ("b", 1, dt.date(2026, 3, 1))]
    # A version left without its commit marker, as after a crash mid-write.
    (tmp_path / "store" / "v=00000099" / "table").mkdir(parents=True)
    assert table_of(upsert_daily_counts(spark, lines, store)) == EXPECTED


def test_older_day_applied_later_keeps_latest_day(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = log_rows(spark)
    only_third = lines.filter(lines.log_file.startswith("logs/2026-03-03/"))
    upsert_daily_counts(spark, only_third, store)
    assert table_of(upsert_daily_counts(spark, lines, store)) == EXPECTED
