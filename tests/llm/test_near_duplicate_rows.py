"""Near duplicates among rows without an id, with shared ids, and in large buckets."""

import random
import re

import pytest

from linetally.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, node long"


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def base():
    rng = random.Random(12)
    return [f"w{rng.randrange(10**6)}" for _ in range(400)]


def test_near_copies_without_an_id(spark, base):
    rng = random.Random(1)
    rows = [(None, edited(rng, base, 1), 1), (None, edited(rng, base, 1), 2), (None, " ".join(base), 3), (None, "alone", 4)]
    table = spark.createDataFrame(rows, SCHEMA)
    judged = nd.near_duplicates(table).collect()
    assert [r.component_id for r in judged] == [None] * 4 and sum(r.kept for r in judged) == 2
    left = nd.without_near_duplicates(table)
    assert left.columns == table.columns and left.count() == 2
    named = table.union(spark.createDataFrame([(9, edited(rng, base, 1), 5)], SCHEMA))
    assert {(r.doc_id, r.text == "alone") for r in nd.without_near_duplicates(named).collect()} == {(9, False), (None, True)}


def test_an_id_with_two_texts(spark, base):
    rng = random.Random(2)
    other = [w[::-1] for w in base]
    rows = [(1, " ".join(base), 0), (5, edited(rng, base, 1), 0), (5, " ".join(other), 0), (7, edited(rng, other, 1), 0)]
    judged = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in judged) == [
        (1, 1, True), (5, 1, False), (5, 5, True), (7, 5, False)]


def test_many_equal_rows_are_one_text(spark, base):
    rng = random.Random(3)
    rows = [(1, " ".join(base), 0)] * 400 + [(2, edited(rng, base, 1), 0), (3, "x", 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {(r.doc_id, r.component_id) for r in nd.near_duplicates(table).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert sorted(r.doc_id for r in nd.without_near_duplicates(table).collect()) == [1, 3]


def test_large_bucket_of_similar_pages(spark, base, monkeypatch):
    """Made-up pages that share most of a template: many meet in a bucket, few are
    alike enough.  Links are those of comparing all pairs."""
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 16)
    rng = random.Random(4)
    texts = [edited(rng, base, 14) for _ in range(120)]
    texts += [edited(rng, texts[i].split(), 2) for i in range(0, 60, 3)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (re.findall(r"\S+", t) for t in texts)]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(len(sets)):
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    assert len(set(root)) > 90
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(table).collect()} == dict(enumerate(root))
