"""Mixing, repeated passages and totals where one source, passage or name stands out."""

import random
from collections import defaultdict

import numpy as np
import pytest

from linetally.llm import mixing
from linetally.llm.repeated_passages import remove_repeated_passages
from linetally.llm.token_totals import token_totals

ODD_COLUMNS = "doc_id long, text string, source string, block string, blocks int, passes int, cut int, row int, shard int, from int"


def plain_targets(sizes, weights, volume, passes):
    """Words due to each source, handing on what exceeds a source's most in small steps."""
    targets, left = [0.0] * len(sizes), min(volume * sum(sizes), passes * sum(sizes))
    while left > 1e-9 * sum(sizes):
        open_ = [i for i, size in enumerate(sizes) if targets[i] < passes * size - 1e-9]
        share = sum(weights[i] for i in open_)
        step = min([left] + [(passes * sizes[i] - targets[i]) * share / weights[i] for i in open_])
        for i in open_:
            targets[i] += step * weights[i] / share
        left -= step
    return targets


@pytest.mark.parametrize("likely", [(1, 1, 1, 1), (90, 5, 3, 2), (2, 3, 5, 90)])
def test_mix_near_plain_targets_with_clashing_columns(spark, likely):
    rng = random.Random(str(likely))
    names = ["a", "b", "c", None]
    rows = [(i, "w " * rng.randint(0, 40), rng.choices(names, likely)[0], "x", 1, 2, 3, 4, 5, 6) for i in range(4000)]
    table = spark.createDataFrame(rows, ODD_COLUMNS).repartition(4)
    mixture = mixing.Mixture(shard_words=5_000, block_words=1_000)
    mixed = mixing.mix_sources(table, mixture)
    assert mixed.columns == table.columns
    copies, texts = defaultdict(int), {r[0]: r for r in rows}
    for r in mixed.collect():
        assert tuple(r) == texts[r.doc_id]
        copies[r.doc_id] += 1
    assert max(copies.values()) <= 2
    sizes = [sum(len(r[1].split()) for r in rows if r[2] == name) for name in names]
    taken = [sum(len(texts[i][1].split()) * n for i, n in copies.items() if texts[i][2] == name) for name in names]
    due = plain_targets(sizes, [5, 2, 1, 5], 1.5, 2)
    assert taken == pytest.approx(due, abs=41)
    per_part = mixed.rdd.glom().map(lambda part: sum(len(r.text.split()) for r in part)).collect()
    assert len(per_part) == round(sum(due) / 5_000) and max(per_part) < 3 * np.median(per_part)


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], ODD_COLUMNS)).count() == 0


def test_subtrees_deal_every_block_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SUBTREES", 8)
    quotas = np.array([300, 0, 41, 7])
    rows = mixing.dealt_quotas(spark, quotas, 37, 5).collect()
    taken = defaultdict(list)
    per_shard = defaultdict(int)
    for r in rows:
        taken[r.source_no] += range(r["first"], r["last"] + 1)
        per_shard[r.shard] += r["last"] - r["first"] + 1
    assert {k: sorted(v) for k, v in taken.items()} == {k: list(range(n)) for k, n in enumerate(quotas) if n}
    assert set(per_shard) == set(range(37)) and max(per_shard.values()) - min(per_shard.values()) <= 1


def test_a_very_common_passage_is_dealt_over_tasks(spark, monkeypatch):
    rng = random.Random(7)
    passage = " ".join(f"p{k}" for k in range(50))
    rows = [(i, f"{rng.random()} {passage} {rng.random()}") for i in range(3000)]
    rows += [(i, " ".join(str(rng.random()) for _ in range(60))) for i in range(3000, 3100)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    joined = []
    join = type(table).join

    def watched(left, right, on=None, how=None):
        if on == ["window", "part"]:
            joined.append(left)
        return join(left, right, on, how)

    monkeypatch.setattr(type(table), "join", watched)
    removed = {r.doc_id: r.n_removed for r in remove_repeated_passages(table).collect()}
    assert removed == {i: 50 if 0 < i < 3000 else 0 for i, _ in rows}
    # The passage is one window of 2,999 documents; no part of it has more than a few hundredths.
    parts = defaultdict(list)
    for r in joined[0].groupBy("window", "part").count().collect():
        parts[r.window].append(r["count"])
    most = max(parts.values(), key=sum)
    assert sum(most) == 2999 and max(most) < 0.04 * 2999


def test_totals_of_a_store_without_batches(spark, tmp_path):
    totals = token_totals(spark, str(tmp_path / "none"))
    assert totals.columns == ["source", "lang", "tokenizer", "documents", "tokens"] and totals.count() == 0
