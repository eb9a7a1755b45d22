"""Readers and writers: Parquet tables, text folders, TSV lines, SequenceFiles."""
