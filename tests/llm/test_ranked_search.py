"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linetally.llm import ranked_search
from linetally.llm.ranked_search import build_index, packed, search_index, unpacked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, query, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, c in counts:
        norm = 25 + 75 * sum(c.values()) * len(counts) // total
        score = 0
        for term in terms(query):
            if c[term]:
                holding = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * norm))
        if score > 0:
            scores.append((-score, i is None, i))
    return [(i, -score) for score, _, i in sorted(scores)[:k]]


def made_documents():
    """Made-up texts over a few words, some of them frequent, with copies."""
    rng = random.Random(11)
    word = lambda: "wörd%d" % min(int(rng.expovariate(0.15)), 60)
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 120)))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(300)]
    return docs + [(2000, None), (2001, ""), (2002, " .,- "), (2003, "Wörd7,WöRD7;wörd9"), (None, docs[5][1]), docs[3]]


@pytest.mark.parametrize("segment_terms", [2_000, 3_000_000])
def test_search_matches_scoring_every_document(spark, monkeypatch, segment_terms):
    monkeypatch.setattr(ranked_search, "SEGMENT_TERMS", segment_terms)
    docs = made_documents()
    queries = [(1, "wörd0 wörd33 WörD7 wörd7"), (2, "wörd1 wörd2 wörd3"), (3, docs[5][1]), (4, None), (5, ""),
               (6, "unknown"), (None, "wörd50"), (7, "wörd58 wörd0 wörd1"), (7, "wörd58 wörd0 wörd1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index = build_index(table).checkpoint()
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search_index(index, asked, k=10).collect()
    for item, text in dict.fromkeys(queries):
        got = [(r.doc_id, r.score) for r in sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])]
        assert got == best_documents(docs, text, 10), item


def test_queries_in_several_passes_give_the_same(spark, monkeypatch):
    table = spark.createDataFrame(made_documents(), "doc_id long, text string")
    index = build_index(table).checkpoint()
    asked = spark.createDataFrame([(i, f"wörd{i} wörd{i + 3}") for i in range(12)], "item long, words string")
    once = sorted(search_index(index, asked, query_column="words", item_column="item").collect())
    assert len(once) == 120 and {r["item"] for r in once} == set(range(12))
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 50)
    assert sorted(search_index(index, asked, query_column="words", item_column="item").collect()) == once


def test_no_documents_or_no_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_index(build_index(none), asked).count() == 0
    assert search_index(build_index(some), asked.where("false")).count() == 0


def test_blocks_are_rejected_before_they_are_read(spark, monkeypatch):
    reads = []
    read = ranked_search._Segment.read
    monkeypatch.setattr(ranked_search._Segment, "read", lambda self, first, last, counts: (
        reads.append(int(counts.sum())), read(self, first, last, counts))[1])
    ids = np.arange(20_000)
    common, rare = np.uint64(5), np.uint64(9)
    hashes = [np.array([common] * 3 + ([rare] if i % 4000 == 0 else []), dtype=np.uint64) for i in ids]
    batch = ranked_search._segment([ids], [np.array([len(h) for h in hashes])], hashes)
    segment = ranked_search._Segment({name: batch.column(name)[0] for name in batch.schema.names}, 20_000, 60_005)
    found, _ = segment.best(ranked_search.Query(np.array([5, 9]), np.array([1, 8000])), 2_000_000, 3)
    assert sorted(found) == [0, 4000, 8000, 12000, 16000]
    assert sum(reads) <= 5 + ranked_search.BLOCK_POSTINGS


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 + 5, 2**34])
    data, ends = packed(values)
    assert unpacked(data).tolist() == values.tolist()
    assert ends[-1] == len(data) and ends[0] == 1
