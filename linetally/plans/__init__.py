"""Query plans over the stored line tables.

Every public function here takes ``(spark, tables_dir)`` - a session and the
folder that holds the ``*.parquet`` line tables - and returns a lazy
DataFrame.  Functions whose job includes writing a table write it under the
session's work folder (``spark.checkpoint.dir``) and return what was written,
read back.
"""
