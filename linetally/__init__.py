"""linetally: batch and streaming analytics over raw text lines on Apache Spark.

The library counts words in text, counts and ranks web requests per client,
attaches customer names to purchases with three join strategies, and reads and
writes plain text, TAB-separated files and SequenceFiles.  Every operator is a
function from DataFrames to DataFrames built from Spark's own column
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
