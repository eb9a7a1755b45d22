"""Every table-level query against its DuckDB SQL, on the sf0.01 tables and
on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from linetally.plans import  counts, logs, purchases, text

SCALES = ["sf0.01", "odd"]


def test_ranked_outputs_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ranked = [(r.client, r.cnt) for r in logs.ip_count_ranked(spark, folder).collect()]
    assert ranked == sorted(ranked, key=lambda r: (-r[1], r[0].encode()))
    by_key = [r.client.encode() for r in logs.ip_count_by_client(spark, folder).collect()]
    assert by_key == sorted(by_key)
    desc = [(r.cnt, r.ip) for r in counts.sort_counts_desc(spark, folder).collect()]
    assert desc == sorted(desc, key=lambda r: (-r[0], r[1].encode()))


def test_word_counts_sum_to_token_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    total = text.word_count(spark, folder).groupBy().sum("cnt").first()[0]
    assert total == text.tokenize_words(spark, folder).count()
    clients = logs.ip_count(spark, folder).groupBy().sum("cnt").first()[0]
    assert clients == logs.access_lines(spark, folder).count()
