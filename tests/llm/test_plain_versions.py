"""Fingerprints, chat examples and token totals against plain Python versions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import xxhash

from linetally.llm import fingerprints
from linetally.llm.chat_format import example_texts, format_conversations
from linetally.llm.token_codec import VOCABULARY_FILE
from linetally.llm.token_totals import commit_batch, token_totals


def text_terms(text):
    return {w for w in re.split(r"[\s!-/:-@\[-`{-~]+", text.lower()) if w}


def plain_likeness(a, b):
    """Share of subsets with equal terms, for texts given as sets of lexicon terms."""
    marks = {w: xxhash.xxh64_intdigest(w, seed=42) for w in a | b}

    def subsets(terms, level):
        found = defaultdict(set)
        for w in terms:
            if (marks[w] >> 8) % (1 << level) == 0:
                found[marks[w] >> 40 & 63].add(w)
        return found

    level_a, level_b = (max(0, math.ceil(math.log2(len(terms) / 32))) for terms in (a, b))
    if abs(level_a - level_b) > 1:
        return 0.0
    left, right = (subsets(terms, max(level_a, level_b)) for terms in (a, b))
    either = left.keys() | right.keys()
    equal = sum(left.get(s) == right.get(s) for s in either)
    return equal / (len(either) + (equal == len(either) and a != b)) if either else 0.0


def test_fingerprint_likeness_matches_a_plain_version(spark):
    rng = random.Random(21)
    words = [f"Wort{k}" for k in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([8, 30, 60, 200]))) + ", everywhere!" for _ in range(200)]
    edited = [" ".join(t.split()[: len(t.split()) * 3 // 4]) for t in texts]
    rows = [(i, t, edited[i], texts[i - 1]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    held = Counter(w for t in texts for w in text_terms(t))
    lexicon = {w for w, n in held.items() if 0.001 * len(texts) <= n <= 0.1 * len(texts)}
    assert "everywhere" not in lexicon
    found = fingerprints.edit_comparison(table, table).collect()
    compared = 0
    for r in found:
        own, cut, other = (text_terms(t) & lexicon for t in (texts[r.doc_id], edited[r.doc_id], texts[r.doc_id - 1]))
        if own and cut and other:
            assert math.isclose(r.near_edited, plain_likeness(own, cut))
            assert math.isclose(r.near_next, plain_likeness(own, other))
            assert (r.fingerprint == r.edited_fingerprint) == (own == cut)
            compared += 1
    assert compared > 190


def test_examples_are_the_turns_up_to_each_reply(spark):
    # Made-up turns; one text holds the template's own marks.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s> yes"), (1, 2, "user", None), (1, 3, "assistant", ""), (2, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    first = "<s>[INST]user[/INST]hi</s><s>[INST]assistant[/INST]<\\/s> yes</s>"
    second = first + "<s>[INST]user[/INST]</s><s>[INST]assistant[/INST]</s>"
    got = sorted(example_texts(format_conversations(table)).collect())
    assert [(r.example, r.text) for r in got] == [(0, first), (1, second)]
    assert [r.text[r.reply_start : r.reply_start + r.reply_length] for r in got] == ["<\\/s> yes", ""]


def test_totals_match_counting_what_is_left(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    rng = random.Random(5)
    text = lambda: rng.choice([None, "", "one", "Two words", "é " * rng.randint(1, 9)])
    held, store = {}, str(tmp_path / "totals")
    for batch in range(3):
        changes = []
        for _ in range(60):
            key = (rng.choice(["a", None]), rng.choice(["en", "de"]), rng.randrange(9))
            before, after = held.get(key), text()
            changes.append((*key[:2], before, after))
            held[key] = after
        table = spark.createDataFrame(changes, "source string, lang string, before string, after string").repartition(3)
        assert commit_batch(store, f"b{batch}", table, "v") and not commit_batch(store, f"b{batch}", table, "v")
    expected = defaultdict(lambda: [0, 0])
    for (source, lang, _), left in held.items():
        if left is not None:
            expected[source, lang][0] += 1
            expected[source, lang][1] += len(library.encode(left, add_special_tokens=False).ids)
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in token_totals(spark, store).collect()} == dict(expected)
