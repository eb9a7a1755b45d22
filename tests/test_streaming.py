"""Streaming counts on made-up log files landing in a folder."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException

from linetally.streaming import named_purchases
from linetally.streaming.counts import (
    ACCESS_LINE_SCHEMA,
    STORED_LINE_SCHEMA,
    client_count_updates,
    hourly_client_counts_final,
    read_line_stream,
    start_append_query,
    start_update_query,
)
from linetally.streaming.named_purchases import read_named_purchases, start_purchase_naming
from linetally.streaming.sessions import read_sessions, session_slot_updates
from linetally.streaming.sinks import read_latest


def access_batch(spark, rows):
    return spark.createDataFrame(rows, ACCESS_LINE_SCHEMA)


def line(ip, stamp):
    """A made-up combined-log line for the tests."""
    return f'{ip} - - [{stamp} +0000] "GET / HTTP/1.1" 200 1 "-" "-"'


def land(spark, df, landing, name):
    df.coalesce(1).write.parquet(f"{landing}-aside/{name}")
    for i, part in enumerate(glob.glob(f"{landing}-aside/{name}/part-*")):
        os.rename(part, f"{landing}/{name}-{i}.parquet")


def test_restart_counts_each_row_once(spark, tmp_path):
    # Made-up log lines landing in three files.
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    at = dt.datetime(2026, 3, 1)
    batches = [
        [(1, "f", 0, "a x", at), (2, "f", 1, "b x", at)],
        [(3, "f", 2, "a y", at), (4, "f", 3, "", at)],
        [(5, "f", 4, "a z", at)],
    ]
    for i, rows in enumerate(batches):
        land(spark, access_batch(spark, rows), str(landing), f"b{i}")
        stream = read_line_stream(spark, str(landing), ACCESS_LINE_SCHEMA)
        start_update_query(
            client_count_updates(stream), sink, ckpt, available_now=True
        ).awaitTermination()
    stream = read_line_stream(spark, str(landing), ACCESS_LINE_SCHEMA)
    start_update_query(client_count_updates(stream), sink, ckpt, available_now=True).awaitTermination()
    got = dict(read_latest(spark, sink, "client string, cnt bigint", ["client"], ["cnt"]).collect())
    assert got == {"a": 3, "b": 1, "": 1}


def test_watermark_finalizes_hours_and_drops_late_rows(spark, tmp_path):
    landing = tmp_path / "wm"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "wm-sink"), str(tmp_path / "wm-ckpt")
    at = dt.datetime(2026, 3, 2)
    stream = read_line_stream(spark, str(landing), ACCESS_LINE_SCHEMA)
    query = start_append_query(hourly_client_counts_final(stream, "1 hour"), sink, ckpt)
    try:
        land(spark, access_batch(spark, [
            (1, "f", 0, line("a", "01/Mar/2026:10:05:00"), at),
            (2, "f", 1, line("a", "01/Mar/2026:10:50:00"), at),
        ]), str(landing), "b0")
        query.processAllAvailable()
        land(spark, access_batch(spark, [(3, "f", 2, line("b", "01/Mar/2026:13:00:00"), at)]),
             str(landing), "b1")
        query.processAllAvailable()
        # Late by more than the allowed hour: dropped.
        land(spark, access_batch(spark, [(4, "f", 3, line("a", "01/Mar/2026:10:30:00"), at),
                                         (5, "f", 4, line("c", "01/Mar/2026:16:00:00"), at)]),
             str(landing), "b2")
        query.processAllAvailable()
        land(spark, access_batch(spark, [(6, "f", 5, line("c", "01/Mar/2026:18:00:00"), at)]),
             str(landing), "b3")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(
        (r.hour, r.client, r.cnt)
        for r in spark.read.parquet(sink).select("hour", "client", "cnt").collect()
    )
    assert got[0] == (dt.datetime(2026, 3, 1, 10), "a", 2)
    assert (dt.datetime(2026, 3, 1, 13), "b", 1) in got
    assert all(c != 3 for _, _, c in got)


def test_purchase_lookup_stream_names_and_quarantines(spark, tmp_path):
    from linetally.operators.keyed import customer_lookup
    from linetally.streaming.counts import STORED_LINE_SCHEMA
    from linetally.streaming.lookup import NAMED_SCHEMA, REJECT_SCHEMA, start_purchase_lookup
    from linetally.streaming.sinks import read_appended

    # Made-up customers and purchase lines.
    customers = customer_lookup(spark.createDataFrame(
        [(1, "a.tsv", 1, "Ann"), (1, "b.tsv", 1, "Ann B"), (2, "a.tsv", 2, "Bob")],
        "id long, file_name string, line_no long, name string",
    ))
    landing = tmp_path / "purchases"
    landing.mkdir()
    named, rejects, ckpt = (str(tmp_path / n) for n in ("named", "rejects", "ckpt"))
    stream = read_line_stream(spark, str(landing), STORED_LINE_SCHEMA)
    query = start_purchase_lookup(stream, customers, named, rejects, ckpt)
    try:
        batches = [
            [(1, "p", 1, "1\t10.50\t2026-03-01"), (2, "p", 2, "id\tamount\tdate")],
            [(3, "p", 3, "9\t-0.0"), (4, "p", 4, "2\tN/A"), (5, "p", 5, "2\t3")],
        ]
        for i, rows in enumerate(batches):
            land(spark, spark.createDataFrame(rows, STORED_LINE_SCHEMA), str(landing), f"p{i}")
            query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in read_appended(spark, named, NAMED_SCHEMA).collect())
    assert got == [(1, 1, "Ann B", 10.5), (3, 9, "NotName", 0.0), (5, 2, "Bob", 3.0)]
    bad = sorted(r.line_id for r in read_appended(spark, rejects, REJECT_SCHEMA).collect())
    assert bad == [2, 4]


def test_replayed_batch_is_published_once(spark, tmp_path):
    from linetally.streaming.sinks import per_batch_writer, read_appended

    sink = str(tmp_path / "replay")
    write = per_batch_writer(sink)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "client string, cnt long")
    write(batch, 0)
    write(spark.createDataFrame([("a", 3)], "client string, cnt long"), 1)
    write(spark.createDataFrame([("a", 3)], "client string, cnt long"), 1)
    got = sorted(tuple(r) for r in read_appended(spark, sink, "client string, cnt long").collect())
    assert got == [("a", 1), ("a", 3), ("b", 2)]
    latest = read_latest(spark, sink, "client string, cnt long", ["client"], ["cnt"])
    assert dict(latest.collect()) == {"a": 3, "b": 2}


def test_snapshot_replaces_old_batches_for_readers(spark, tmp_path):
    from linetally.streaming.sinks import compact_latest, per_batch_writer

    sink, schema = str(tmp_path / "counts"), "client string, cnt long"
    for n, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)], [("a", 4)]]):
        per_batch_writer(sink)(spark.createDataFrame(rows, schema), n)
        if n in (2, 3):
            compact_latest(spark, sink, schema, ["client"], ["cnt"])
    compact_latest(spark, sink, schema, ["client"], ["cnt"])
    latest = read_latest(spark, sink, schema, ["client"], ["cnt"])
    assert dict(latest.collect()) == {"a": 4, "b": 2, "c": 1}
    assert {f.split("/")[-2] for f in latest.inputFiles()} == {"through=2", "batch=000000000003"}


def test_late_lines_extend_join_and_open_sessions(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    at = dt.datetime(2026, 3, 2)
    stamp = lambda minute: (at + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S")
    # Minutes of made-up requests of one client, in the order of their arrival.
    arrivals = [[100, 160], [131], [0, 185], [29, 120]]
    # First minute, requests and seconds of the sessions after each arrival.
    expected = [
        {(100, 1, 0), (160, 1, 0)},
        {(100, 1, 0), (131, 2, 29 * 60)},
        {(0, 1, 0), (100, 1, 0), (131, 3, 54 * 60)},
        {(0, 2, 29 * 60), (100, 5, 85 * 60)},
    ]
    for i, minutes in enumerate(arrivals):
        rows = [(i * 10 + k, "f", k, line("a", stamp(m)), at) for k, m in enumerate(minutes)]
        land(spark, access_batch(spark, rows), str(tmp_path / "landing"), f"b{i}")
        stream = read_line_stream(spark, str(tmp_path / "landing"), ACCESS_LINE_SCHEMA)
        start_update_query(session_slot_updates(stream), str(tmp_path / "sink"), str(tmp_path / "ckpt"),
                           available_now=True, state_partitions=2).awaitTermination()
        sessions = read_sessions(spark, str(tmp_path / "sink")).collect()
        assert {((r.session_start - at).seconds // 60, r.requests, r.duration_s) for r in sessions} == expected[i]


def test_purchases_are_renamed_and_a_failed_batch_is_repeated(spark, tmp_path, monkeypatch):
    folders = {name: tmp_path / name for name in ("customers", "purchases")}
    for folder in folders.values():
        folder.mkdir()

    def arrive(kind, name, rows):
        land(spark, spark.createDataFrame(rows, STORED_LINE_SCHEMA), str(folders[kind]), name)

    def run():
        streams = [read_line_stream(spark, str(folders[kind]), STORED_LINE_SCHEMA) for kind in ("customers", "purchases")]
        start_purchase_naming(*streams, str(tmp_path / "sink"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        return sorted(map(tuple, read_named_purchases(spark, str(tmp_path / "sink")).collect()))

    arrive("purchases", "p0", [(1, "p", 1, "7\t2.5"), (2, "p", 2, "8\t1"), (3, "p", 3, "bad")])
    assert run() == [(1, 7, "NotName", 2.5), (2, 8, "NotName", 1.0)]
    arrive("customers", "c0", [(10, "b", 1, "7\tAda"), (11, "b", 1, "9\tEve")])
    assert run() == [(1, 7, "Ada", 2.5), (2, 8, "NotName", 1.0)]
    # An older line that comes later does not rename; a newer one does.
    arrive("customers", "c1", [(12, "a", 9, "7\tOld"), (13, "b", 1, "8\tBob")])
    arrive("purchases", "p1", [(4, "p", 4, "9\t-3")])
    publish = named_purchases.batch_folder

    def fail_before_naming(folder, batch_id):
        if folder.endswith("/named"):
            raise InterruptedError
        return publish(folder, batch_id)

    monkeypatch.setattr(named_purchases, "batch_folder", fail_before_naming)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(named_purchases, "batch_folder", publish)
    assert run() == [(1, 7, "Ada", 2.5), (2, 8, "Bob", 1.0), (4, 9, "Eve", -3.0)]
    arrive("customers", "c2", [(14, "c", 1, "7\tAda B.")])
    assert run()[0] == (1, 7, "Ada B.", 2.5)
