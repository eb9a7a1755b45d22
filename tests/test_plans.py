"""Physical plans: scans read only the columns a query needs, counts combine
map-side before the shuffle, and no row-at-a-time Python enters the plans."""

import os
import re

from linetally.plans import logs, sales, text


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan):
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_scans_read_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert read_schemas(executed(logs.ip_count(spark, folder))) == ["struct<value:string>"]
    assert read_schemas(executed(text.word_count(spark, folder))) == ["struct<value:string>"]
    # The lookup is stored before the join, so the join plan scans only the
    # purchases; the lookup's own plan scans only what it needs.
    joined = executed(sales.join_broadcast_lookup(spark, folder))
    assert read_schemas(joined) == ["struct<line_id:bigint,value:string>"]
    assert "BroadcastHashJoin" in joined
    assert read_schemas(executed(sales.lookup(spark, folder))) == [
        "struct<file_name:string,line_no:bigint,value:string>"
    ]


def test_counts_aggregate_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for df in (logs.ip_count(spark, folder), text.word_count(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan
        assert "Python" not in plan


def test_sessions_and_peaks_of_made_up_lines(spark):
    from linetally.plans.logs import client_peaks, client_sessions

    # Made-up log lines: 29:59 apart, then exactly 30 minutes apart.
    times = ["10:00:10", "10:30:09", "11:00:09", "11:00:50", "11:01:08", "11:01:09"]
    rows = [(f'a - - [01/Mar/2026:{t} +0000] "GET / HTTP/1.1" 200 1 "-" "-"',) for t in reversed(times)]
    lines = spark.createDataFrame(rows, "value string")
    sessions = client_sessions(lines).orderBy("session_start").collect()
    assert [(r.requests, r.duration_s) for r in sessions] == [(2, 1799), (4, 60)]
    peak = client_peaks(lines).first()
    assert (peak.requests, peak.peak_start.strftime("%M:%S")) == (3, "00:09")


def test_retention_matches_a_plain_count(spark, tmp_path):
    from linetally.plans.sales import customer_retention_by_week

    # Made-up purchases; 2026-03-02 is a Monday.
    values = ["1\t5\t2026-03-02", "1\t5\t2026-03-08", "1\t2\t2026-03-09", "2\t1\t2026-03-03",
              "2\t-1\t2026-03-10", "3\t1\t2026-03-10", "3\t1", "x\t1\t2026-03-10"]
    table = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(values)],
                                  "line_id long, file_name string, line_no long, value string")
    table.write.parquet(str(tmp_path / "purchase_lines.parquet"))
    got = {(str(r.cohort), str(r.week), r.customers) for r in customer_retention_by_week(spark, str(tmp_path)).collect()}
    assert got == {("2026-03-02", "2026-03-02", 2), ("2026-03-02", "2026-03-09", 1), ("2026-03-09", "2026-03-09", 1)}
