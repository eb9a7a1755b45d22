"""Writers: TAB-separated text, Parquet tables, and the output-path guard.

Text output is ``key TAB value`` per line, LF-terminated, with no header,
quoting or escaping; a NULL column is written as the empty string.  Numbers
use Spark's string form, which for doubles is the JVM's (``50.0``, ``1.0E7``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import hadoop_path, qualified


class OutputPathError(ValueError):
    """The output path would overwrite or sit inside one of the job's inputs."""


def tsv_line(*cols: str | Column) -> Column:
    """One text line of TAB-joined columns; NULL becomes ''."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        for c in cols
    ]
    return F.concat_ws("\t", *parts)


def _is_within(child: str, parent: str) -> bool:
    child = child.rstrip("/")
    parent = parent.rstrip("/")
    return child == parent or child.startswith(parent + "/")


def guard_output(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Refuse an output path that equals, contains or lies inside an input.

    Checked before anything is written, so a rerun can never delete the data
    it is about to read.
    """
    out = qualified(spark, output)
    for path in inputs:
        src = qualified(spark, path)
        if _is_within(out, src) or _is_within(src, out):
            raise OutputPathError(f"output {output!r} overlaps input {path!r}")


def input_paths(df: DataFrame) -> list[str]:
    """Folders and files that a DataFrame was told to read, for use with
    :func:`guard_output`.  They come from the plan, so no file is listed."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths()
            found += [str(roots.apply(k).toString()) for k in range(roots.size())]
    return found


def write_tsv(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    inputs: Iterable[str] = (),
) -> None:
    """Write every column of ``df`` as TAB-separated text part files.

    Without ``overwrite`` the write fails if ``path`` exists.  With it, the
    earlier output is replaced, after checking that ``path`` overlaps none of
    ``inputs`` nor what ``df`` itself reads.
    """
    spark = df.sparkSession
    if overwrite:
        guard_output(spark, path, [*inputs, *input_paths(df)])
    mode = "overwrite" if overwrite else "errorifexists"
    df.select(tsv_line(*df.columns).alias("value")).write.mode(mode).text(path)


def write_table(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = True,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier one
    when ``overwrite`` (after the same input overlap check)."""
    spark = df.sparkSession
    if overwrite:
        guard_output(spark, path, [*inputs, *input_paths(df)])
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def write_version(df: DataFrame, folder: str) -> None:
    """Store ``df`` as the newest version of the table in ``folder``.

    It takes its place by a rename once it is complete, so a failure leaves the
    version before, and so do readers that have begun with it.  One writer at a time."""
    spark = df.sparkSession
    aside = f"{folder}/_pending-{uuid.uuid4().hex}"
    df.write.parquet(aside)
    files, source = hadoop_path(spark, aside)
    number = max(_versions(spark, folder), default=0) + 1
    if not files.rename(source, hadoop_path(spark, f"{folder}/version={number:08d}")[1]):
        raise OSError(f"the new version of {folder} could not be put in place")


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of the table in ``folder``."""
    return spark.read.parquet(f"{folder}/version={max(_versions(spark, folder)):08d}")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    files, path = hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
