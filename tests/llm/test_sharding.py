"""Shards of equal bytes: sizes, gapless slots, copies and odd rows."""

from collections import defaultdict

import pytest

from linetally.llm.sharding import Sharding, into_shards

SCHEMA = "doc_id long, text string, high long, shard string"


def shards_of(spark, rows, sharding):
    result = into_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), sharding)
    assert result.columns == ["doc_id", "text", "high", "size", "shard", "slot"]
    members = defaultdict(list)
    for r in result.collect():
        assert r["size"] == len((r["text"] or "").encode()) + 1
        members[r["shard"]].append(r)
    for held in members.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
    back = sorted(((r["doc_id"], r["text"]) for held in members.values() for r in held), key=repr)
    assert back == sorted(((i, text) for i, text, *_ in rows), key=repr)
    return members


@pytest.mark.parametrize("task_bytes", [1 << 30, 9_000])
def test_shards_have_equal_bytes_however_the_rows_are_skewed(spark, task_bytes):
    # Made-up texts: a third of the rows are copies of one, the others vary.
    rows = [(i, "é copy" * 5 if i % 3 == 0 else f"text {i} " * (i % 17), i, "old") for i in range(3000)]
    members = shards_of(spark, rows, Sharding(shards=7, tolerance=0.01, task_bytes=task_bytes))
    sizes = [sum(r["size"] for r in members[k]) for k in range(7)]
    longest = max(r["size"] for held in members.values() for r in held)
    assert max(sizes) - min(sizes) <= 2 * (0.01 * sum(sizes) / 7 + longest)


def test_copies_share_a_shard_where_sizes_allow_it(spark):
    rows = [(i, f"text {i // 4}", None, None) for i in range(4000)]
    members = shards_of(spark, rows, Sharding(shards=4, tolerance=0.01))
    places = defaultdict(set)
    for shard, held in members.items():
        for r in held:
            places[r["text"]].add(shard)
    assert {len(found) for found in places.values()} == {1}


def test_repeated_rows_nulls_and_few_rows(spark):
    rows = [(1, "same", 1, "x")] * 50 + [(None, None, None, None), (2, None, 1, "x"), (3, "", 1, "x")]
    members = shards_of(spark, rows, Sharding(shards=8))
    assert len({shard for shard, held in members.items() if any(r["text"] == "same" for r in held)}) == 1
    assert not shards_of(spark, [], Sharding(shards=8))
