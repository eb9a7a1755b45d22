"""Whole jobs on small folders, checked line by line in written order."""

import os

import pytest

from linetally.plans import jobs
from linetally.session import work_dir
from linetally.sources.sinks import OutputPathError


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def stored_files(spark):
    """Files under the session's work folder, checkpoints included."""
    return {os.path.join(root, name) for root, _, names in os.walk(work_dir(spark).removeprefix("file:")) for name in names}


def lines_of(spark, out):
    return [r.line for r in jobs.read_job_output(spark, out).orderBy("line_no").collect()]


def test_ip_count_desc_job_orders_by_count(spark, tmp_path):
    # Made-up counts: every client has as many lines as its name has letters, with
    # leading zeros, so equal counts and counts of different length occur.
    names = ["delta", "a", "gamma", "bb", "epsilon-twelve", "cc", "a"]
    made = [f"{name}\t{'0' * (i % 3)}{len(name)}" for i, name in enumerate(names)]
    write(tmp_path / "counts" / "run-1", "\n".join(made[:4]) + "\nno tab 5\n")
    write(tmp_path / "counts" / "run-2", "\n".join(["\t-4", *made[4:]]) + "\n")
    out, rejects = str(tmp_path / "out"), str(tmp_path / "rejects")
    jobs.ip_count_desc_job(spark, str(tmp_path / "counts"), out, rejects)
    assert lines_of(spark, out) == [f"{name}\t{len(name)}" for name in sorted(names, key=lambda n: (-len(n), n))] + ["\t-4"]
    assert [(r.line_no, r.value) for r in spark.read.parquet(rejects).collect()] == [(5, "no tab 5")]


def test_jobs_leave_nothing_in_the_work_folder(spark, tmp_path, monkeypatch):
    write(tmp_path / "customers" / "a", "1\tAda\n")
    write(tmp_path / "purchases" / "a", "1\t2.5\nbad\n")
    write(tmp_path / "counts" / "a", "h\t2\n")
    folders = [str(tmp_path / name) for name in ("customers", "purchases")]
    before = stored_files(spark)
    jobs.ip_count_desc_job(spark, str(tmp_path / "counts"), str(tmp_path / "ranked"))
    jobs.sales_distinct_join_job(spark, *folders, str(tmp_path / "distinct"))
    jobs.sales_sorted_join_job(spark, *folders, str(tmp_path / "sorted"))
    jobs.sales_lookup_join_job(spark, *folders[::-1], str(tmp_path / "named"))
    assert stored_files(spark) == before

    def fail(*args, **options):
        assert stored_files(spark) != before
        raise InterruptedError

    monkeypatch.setattr(jobs, "write_tsv", fail)
    with pytest.raises(InterruptedError):
        jobs.sales_sorted_join_job(spark, *folders, str(tmp_path / "again"))
    assert stored_files(spark) == before


def test_ip_count_jobs(spark, tmp_path):
    # Made-up log lines, including a leading space and a tab in the first field.
    log = (
        '192.0.2.17 - - [03/Mar/2026:08:15:00 +0000] "GET /a?b=c HTTP/1.1" 404 12\n'
        "9.1.1.1 x\n10.1.1.1 y\n10.1.1.1 z\n\n  lead\na\tb c\n"
    )
    write(tmp_path / "logs" / "day1" / "node1.log", log)
    out = str(tmp_path / "by-client")
    jobs.ip_count_job(spark, str(tmp_path / "logs"), out)
    assert lines_of(spark, out) == [
        "\t2", "10.1.1.1\t2", "192.0.2.17\t1", "9.1.1.1\t1", "a\tb\t1",
    ]
    with pytest.raises(Exception):
        jobs.ip_count_job(spark, str(tmp_path / "logs"), out)
    mid, ranked = str(tmp_path / "mid"), str(tmp_path / "ranked")
    jobs.ip_count_ranked_job(spark, str(tmp_path / "logs"), mid, ranked)
    assert lines_of(spark, ranked) == [
        "\t2", "10.1.1.1\t2", "192.0.2.17\t1", "9.1.1.1\t1", "a\tb\t1",
    ]


def test_word_count_job(spark, tmp_path):
    write(tmp_path / "t" / "a.txt", "Hello, hello HELLO!\nwhy? wait... .\n")
    write(tmp_path / "t" / "_hidden.txt", "never counted\n")
    out = str(tmp_path / "wc")
    jobs.word_count_job(spark, str(tmp_path / "t"), out)
    assert lines_of(spark, out) == ["\t1", "hello\t3", "wait..\t1", "why?\t1"]


# Made-up customers and purchases in the TAB-separated layouts.
USERS = "20\tRowan\n7\tMira Lind\n31\tOtto\n"
SALES = (
    "7\t12.5\t2026-03-01\n31\t4.75\t2026-03-01\n20\t8.0\t2026-03-02\n"
    "7\t3.25\t2026-03-03\n20\t100.5\t2026-03-04\n"
)


@pytest.fixture()
def sales_folders(tmp_path):
    write(tmp_path / "users" / "u.tsv", USERS)
    write(tmp_path / "sales" / "s.tsv", SALES)
    return str(tmp_path / "users"), str(tmp_path / "sales")


def test_sales_jobs_sample(spark, tmp_path, sales_folders):
    users, sales = sales_folders
    by_id = ["Mira Lind\t3.25", "Mira Lind\t12.5", "Rowan\t8.0", "Rowan\t100.5", "Otto\t4.75"]
    out = str(tmp_path / "j1")
    jobs.sales_distinct_join_job(spark, users, sales, out)
    assert lines_of(spark, out) == by_id
    out = str(tmp_path / "j2")
    jobs.sales_sorted_join_job(spark, users, sales, out)
    assert lines_of(spark, out) == by_id
    out = str(tmp_path / "j3")
    jobs.sales_lookup_join_job(spark, sales, users, out)
    assert lines_of(spark, out) == [
        "Mira Lind\t3.25", "Mira Lind\t12.5", "Otto\t4.75", "Rowan\t8.0", "Rowan\t100.5",
    ]


def test_sales_jobs_edge_cases(spark, tmp_path):
    write(tmp_path / "u" / "a.tsv", "1\tAnn\n2\tBob\n3\tCy\n4\tOld\nid\tname\n")
    write(tmp_path / "u" / "b.tsv", "4\tNew\n5\tAnn\n")
    write(
        tmp_path / "s" / "s.tsv",
        "1\t10.50\n1\t10.5\n1\t9\n2\t-5\n2\t7\n4\t3\n5\t9\n5\t1e7\n9\t1\n9\t2\n9\tN/A\n",
    )
    users, sales = str(tmp_path / "u"), str(tmp_path / "s")
    out = str(tmp_path / "o1")
    jobs.sales_distinct_join_job(spark, users, sales, out, str(tmp_path / "q1"))
    assert lines_of(spark, out) == [
        "Ann\t9.0", "Ann\t10.5", "Bob\t-5.0", "Bob\t7.0", "New\t3.0",
        "Ann\t9.0", "Ann\t1.0E7", "\t1.0", "\t2.0",
    ]
    quarantined = sorted(r.value for r in spark.read.parquet(str(tmp_path / "q1")).collect())
    assert quarantined == ["9\tN/A", "id\tname"]
    out = str(tmp_path / "o2")
    jobs.sales_sorted_join_job(spark, users, sales, out)
    assert lines_of(spark, out) == [
        "Ann\t9", "Ann\t10.5", "Ann\t10.50", "Bob\t-5", "Bob\t7", "New\t3", "Ann\t9", "Ann\t1e7",
    ]
    out = str(tmp_path / "o3")
    jobs.sales_lookup_join_job(spark, sales, users, out)
    assert lines_of(spark, out) == [
        "Ann\t9.0", "Ann\t9.0", "Ann\t10.5", "Ann\t10.5", "Ann\t1.0E7", "Bob\t-5.0",
        "Bob\t7.0", "New\t3.0", "NotName\t1.0", "NotName\t2.0",
    ]


def test_sales_job_refuses_output_inside_input(spark, tmp_path, sales_folders):
    users, sales = sales_folders
    with pytest.raises(OutputPathError):
        jobs.sales_lookup_join_job(spark, sales, users, sales)
    with pytest.raises(OutputPathError):
        jobs.sales_distinct_join_job(spark, users, sales, users + "/out")
    assert (tmp_path / "sales" / "s.tsv").read_text() == SALES


def test_sales_job_rerun_replaces_output(spark, tmp_path, sales_folders):
    users, sales = sales_folders
    out = str(tmp_path / "rerun")
    spark.createDataFrame([("stale",)], "value string").write.text(out)
    jobs.sales_sorted_join_job(spark, users, sales, out)
    jobs.sales_sorted_join_job(spark, users, sales, out)
    assert len(lines_of(spark, out)) == 5


def test_command_line_runs_a_job(spark, tmp_path):
    from linetally.__main__ import build_parser, run

    write(tmp_path / "t" / "a.txt", "b a\na\n")
    out = str(tmp_path / "cli-out")
    run(build_parser().parse_args(["word-count", str(tmp_path / "t"), out]), spark)
    assert lines_of(spark, out) == ["a\t2", "b\t1"]


def test_invalid_lines_go_next_to_the_output_by_default(spark, tmp_path, sales_folders):
    users, sales = sales_folders
    write(tmp_path / "sales" / "more.tsv", "not a purchase\n")
    out = str(tmp_path / "out")
    jobs.sales_sorted_join_job(spark, users, sales, out)
    assert [r.value for r in spark.read.parquet(out + "-rejected").collect()] == ["not a purchase"]
    with pytest.raises(OutputPathError):
        jobs.sales_sorted_join_job(spark, users, sales, out, out + "/rejected")
    assert len(lines_of(spark, out)) == 5
