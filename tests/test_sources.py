"""Readers and writers: exact bytes, ordering on read-back, guards."""

import bz2
import glob
import gzip
import os

import pytest

from linetally.sources.sequence_file import read_sequence_file, write_sequence_file
from linetally.sources.sinks import OutputPathError, write_table, write_tsv


def part_bytes(path):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{path}/part-*")))


def test_write_tsv_bytes(spark, tmp_path):
    df = spark.createDataFrame(
        [("", 3), ('say "hi"', 1), (" pad ", 2), ("a\tb", 1), (None, 4)], "k string, n long"
    ).coalesce(1)
    out = str(tmp_path / "tsv")
    write_tsv(df, out)
    assert part_bytes(out) == b'\t3\nsay "hi"\t1\n pad \t2\na\tb\t1\n\t4\n'
    with pytest.raises(Exception):
        write_tsv(df, out)


def test_write_tsv_doubles_print_like_the_jvm(spark, tmp_path):
    df = spark.createDataFrame([("a", 50.0), ("b", 1e7), ("c", 10.5)], "k string, v double")
    out = str(tmp_path / "d")
    write_tsv(df.coalesce(1), out)
    assert part_bytes(out) == b"a\t50.0\nb\t1.0E7\nc\t10.5\n"


def test_sequence_file_round_trip(spark, tmp_path):
    rows = [("a\tb", 3), ("été", 2**31 - 1), ("", 0), ("neg", -4)]
    df = spark.createDataFrame(rows, "client string, cnt long")
    out = str(tmp_path / "seq")
    write_sequence_file(df, out, "client", "cnt")
    with open(sorted(glob.glob(f"{out}/part-*"))[0], "rb") as fh:
        assert fh.read(4) == b"SEQ\x06"
    back = read_sequence_file(spark, out, "client", "cnt")
    assert back.dtypes == [("client", "string"), ("cnt", "bigint")]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_sequence_file_rejects_counts_beyond_32_bits(spark, tmp_path):
    df = spark.createDataFrame([("x", 2**31)], "client string, cnt long")
    with pytest.raises(Exception) as err:
        write_sequence_file(df, str(tmp_path / "big"), "client", "cnt")
    assert "32 bits" in str(err.value)


def test_no_python_in_text_plans(spark, tmp_path):
    from linetally.operators.counting import client_counts, word_counts

    lines = spark.createDataFrame([("a b",)], "value string")
    for df in (client_counts(lines), word_counts(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


@pytest.mark.parametrize("name", ["my data", "100%25", "été"])
def test_table_is_not_written_over_or_into_its_input(spark, tmp_path, name):
    path = str(tmp_path / name)
    spark.range(100).selectExpr("id", "id % 2 part").write.partitionBy("part").parquet(path)
    for bad in (path, path + "/out", str(tmp_path)):
        with pytest.raises(OutputPathError):
            write_table(spark.read.parquet(path), bad)
    assert spark.read.parquet(path).count() == 100
