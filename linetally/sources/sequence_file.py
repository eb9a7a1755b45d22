"""Key/value SequenceFiles of ``Text`` keys and ``IntWritable`` values.

Spark has no DataFrame source for SequenceFiles, so these two functions
cross to the RDD API at the file boundary only.  Rows pass through Python
workers here, which is why the main pipelines keep counts in DataFrames and
use SequenceFiles only for interchange with other Hadoop jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key, value)`` rows as a SequenceFile of Text and IntWritable.

    A value outside the signed 32-bit range fails the write instead of
    wrapping around; the existing path is never overwritten.
    """
    low, high = INT32_MIN, INT32_MAX

    def to_pair(row):
        k, v = row[0], row[1]
        if v is None or not low <= v <= high:
            raise OverflowError(f"count {v!r} for key {k!r} does not fit 32 bits")
        return ("" if k is None else k, int(v))

    pairs = df.select(key, value).rdd.map(to_pair)
    pairs.saveAsNewAPIHadoopFile(
        path, SEQUENCE_OUTPUT, keyClass=TEXT, valueClass=INT_WRITABLE
    )


def read_sequence_file(
    spark: SparkSession, path: str, key: str = "key", value: str = "value"
) -> DataFrame:
    """Load a Text/IntWritable SequenceFile as ``<key> string, <value> bigint``."""
    pairs = spark.sparkContext.sequenceFile(path, TEXT, INT_WRITABLE)
    return spark.createDataFrame(pairs, f"`{key}` string, `{value}` bigint")
