"""Quality rules: counts against a plain version, and what all rules together reject."""

import random
import re

import pytest

from linetally.llm import quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, n_dup_lines, len(covered)


def test_counts_match_a_plain_version(spark):
    rng = random.Random(6)
    pieces = ["é", "b", "b", "c#", "a|b", "\n", "\n", " ", "\t", "the same line\n", "a b a b a b a b a b "]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 70))) for _ in range(300)] + [None, "", "\n\n", "x " * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in quality_rules.with_counts(table).collect():
        expected = plain_counts(r.text) if len(r.text or "") < 9000 else (5000, 5000, 0, 0, 5000)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.with_quality_verdict(none, labels).count() == 0


def made_text(rng, fault):
    """A made-up text that breaks one of the five rules, or none."""
    words = [f"{rng.choice('abcdefgh')}{rng.randrange(10**4)}" for _ in range(40)]
    if fault == 0:
        words[::3] = [w + "##" for w in words[::3]]
    elif fault == 1:
        words += [w[::-1] for w in words[:25]] + words[:8]
    elif fault == 2:
        lines = [" ".join(words[i : i + 4]) for i in range(0, 40, 4)]
        return "\n".join(x for line in zip(lines, lines[:1] + lines[3:5] * 5) for x in line)
    elif fault == 3:
        words = [w.upper() * 2 for w in words]
    elif fault == 4:
        words = [w * 4 for w in words]
    return " ".join(words)


@pytest.mark.parametrize("share", [0.015, 0.003])
def test_all_rules_together_keep_the_promise(spark, share):
    rng = random.Random(9)
    rows = []
    for i in range(40_000):
        good = rng.random() < 0.6
        # Every rule alone rejects a different ``share`` of the good documents.
        fault = rng.randrange(5) if rng.random() < (5 * share if good else 0.9) else None
        rows.append((i, made_text(rng, fault), ("en", "de")[i % 2], int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(8)
    judged = quality_rules.with_quality_verdict(table, table.where("doc_id < 20000")).where("doc_id >= 20000")
    shares = judged.groupBy("lang", "quality").agg({"kept": "count_if", "doc_id": "count"}).collect()
    kept = {(r.lang, r.quality): r["count_if(kept)"] / r["count(doc_id)"] for r in shares}
    assert all(kept[lang, 1] >= 0.98 for lang in ("en", "de"))
    if share == 0.003:
        # Several rules fit into the allowance and are used.
        assert all(kept[lang, 0] <= 0.5 for lang in ("en", "de"))
