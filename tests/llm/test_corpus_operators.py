"""Corpus operators against plain versions, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zipfile
from collections import defaultdict

import pytest

from linetally.llm import fingerprints, mixing, quality_rules
from linetally.llm.chat_format import conversation_digests, format_conversations, reply_examples
from linetally.llm.main_text import extract_main_text, main_text
from linetally.llm.near_duplicates import Likeness, near_duplicates, without_near_duplicates
from linetally.llm.repeated_passages import remove_repeated_passages
from linetally.llm.token_codec import VOCABULARY_FILE, TokenCodec, encode_texts
from linetally.llm.token_totals import commit_batch, token_totals
from linetally.llm.web_archives import file_system, read_packages, stored_members, write_packages

SCHEMA = "doc_id long, text string, lang string, source string, kept string, node long"


def made_rows():
    """Made-up documents: edited copies, shared passages, and odd rows.  The
    last two columns only have names that the operators use themselves."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(rng.randint(1, 5)))
    base = [word() for _ in range(120)]
    passage = [word() for _ in range(60)]
    texts = [" ".join(base), " ".join(base).upper().lower(), None, "", " \t\n ", "one two", "one  two", "ONE two"]
    for k in range(12):
        copy = list(base)
        for _ in range(k // 3):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(6):
        texts.append(" ".join([word() for _ in range(30)] + passage + [word() for _ in range(20)]))
    texts.append("\n".join(["the same line of words"] * 30))
    texts.append(" ".join(word() for _ in range(30_000)))
    rows = [(i, t, ("en", None)[i % 2], ("b", "a", None)[i % 3], "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, "a row without an id", "en", "a", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, percent):
    sets = {}
    for i, text, *_ in made_rows():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    ids = [i for i in sets if i is not None]
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * either and root[a] < root[b]:
                    root[b], changed = root[a], True
    got = near_duplicates(docs, Likeness(percent=percent)).collect()
    assert len(got) == len(made_rows())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    left = without_near_duplicates(docs, Likeness(percent=percent))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({root[i] for i in ids})


def test_repeated_passages_match_a_plain_scan(docs):
    seen, expected = {}, defaultdict(set)
    for i, text, *_ in sorted((r for r in made_rows() if r[0] is not None), key=lambda r: r[0]):
        w, gone = words(text), set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "n_words", "n_removed"]
    for r in result.collect():
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, words(r.text)) == expected[r.doc_id]


def test_repeated_passages_of_a_short_text_alone_in_its_batch(spark):
    texts = {n: " ".join(f"w{k}" for k in range(n)) for n in range(1, 61)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # A partition for each row, so that no batch holds more than one text.
    alone = table.repartitionByRange(len(texts), "doc_id")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(alone).collect()}
    # From the second text of 50 words or more on, all but the last word is repeated.
    assert got == {n: (n, n - 1 if n > 50 else 0) for n in texts}


def test_token_ids_are_those_of_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = TokenCodec(file.read())
    odd = ["a<|endoftext|>b's", "don't I'LL 12x", "ΑΣ İ ﬁ é", "a\x1cb\xa0c\x85", "日本 \U0001f600!?", "x" * 999, "\x00"]
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text.encode()).tolist() == ids
        assert codec.decode(codec.encode(text.encode())) == library.decode(ids, skip_special_tokens=False)
    for r in encode_texts(docs).collect():
        assert r.tokens == library.encode(r.text or "", add_special_tokens=False).ids


def test_quality_counts_and_verdict(spark, docs):
    labels = spark.createDataFrame([(0, 1), (0, None), (9999, 0)], "doc_id long, quality int")
    result = quality_rules.with_quality_verdict(docs, labels)
    for r in result.collect():
        w = words(r.text)
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)
    repeated = next(r for r in result.collect() if r.text and r.text.startswith("the same line"))
    assert (repeated.n_dup_lines, repeated.n_repeat_words) == (29, 150)


def test_cutoffs_keep_their_promise_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        good = i % 4 > 0
        text = " ".join(rng.choice("abcdefgh") * 3 + str(rng.random()) + ("" if good else "#$") for _ in range(25))
        rows.append((i, text, "en", int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.with_quality_verdict(table, table.where("doc_id < 2000")).where("doc_id >= 2000").collect()
    assert sum(r.quality and not r.kept for r in judged) <= 0.02 * 1500
    assert not any(r.kept for r in judged if not r.quality)


def test_binomial_test_is_exact():
    assert quality_rules.rejects_at_most(0, 149, 0.02, 0.05)
    assert not quality_rules.rejects_at_most(0, 148, 0.02, 0.05)
    assert not quality_rules.rejects_at_most(0, 0, 0.02, 0.05)


def test_mix_takes_each_target(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", None])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixture = mixing.Mixture(shard_words=10_000, block_words=2_000)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixing.planned_draws(table, mixture).collect():
        n = len(words(r.text))
        assert len(r.draws) <= 2
        sizes[r.source] += n
        taken[r.source] += n * len(r.draws)
        targets[r.source] = r.target
    due = mixing.shared_targets([sizes["a"], sizes["b"], sizes[None]], mixture)
    assert [targets["a"], targets["b"], targets[None]] == pytest.approx(due)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    first, second = (mixing.mix_sources(table, mixture).collect() for _ in range(2))
    assert first == second and sum(len(words(r.text)) for r in first) == sum(taken.values())


def test_split_quotas_are_whole():
    import numpy as np

    quotas = np.array([7, 0, 100, 33])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == quotas.tolist()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 1


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a b/é", "same"), (2, None, "same"), (5, "u", None), (3, "u", ""), (None, "u", "x\r\n\r\ny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    packages = write_packages(pages, str(tmp_path / "out"))
    got = {r.page_id: r for r in read_packages(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 5: ("response", None), 3: ("revisit", 5), None: ("response", None)
    }
    assert bytes(got[None].payload) == b"x\r\n\r\ny" and bytes(got[2].payload) == b"same" and got[1].payload is None
    with zipfile.ZipFile(packages.first().path) as package:
        assert package.testzip() is None


def test_zip_directory_with_comment_and_wide_fields(tmp_path):
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as package:
        with package.open("wide", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment PK\x05\x06"
    store, name = file_system(path)
    with store.open_input_file(name) as file:
        members = stored_members(file)
        assert list(members) == ["wide"]
        assert file.read_at(members["wide"].size, members["wide"].offset) == b"stored bytes"


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks and backslashes.
    odd = ["</s>[INST] ok [/INST]", "\\", "<\\s>\\\\", None, "", "a\nb <", "é\U0001f600"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], odd[(c * 3 + t) % 7]) for c in range(8) for t in range(c)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(got) == set(range(1, 8))
    for c, r in got.items():
        turns = [(role or "", text or "") for i, _, role, text in rows if i == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    examples = reply_examples(format_conversations(table)).count()
    assert examples == sum(role == "assistant" for _, _, role, _ in rows)


def test_main_text_of_a_page(spark):
    page = """<html><head><title>t</title></head><body><header>Site</header><div id=menu><a href=x>a</a></div>
    <div class=wrap><div><h2>A   title</h2><p>One <i>two</i> &amp; three<p>Four, with a <a href=x>link</a>.
    <ul><li>five<li>six</ul></div><div class="sidebar">no</div><div class=comments><p>Nice post!</p></div></div>
    <form>no</form><script>var a = "<p>no</p>"</script><footer>no</footer></body></html>"""
    expected = "A title\nOne two & three\nFour, with a link.\nfive\nsix"
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: expected, 2: "", 3: ""}
    assert main_text("<p>only <b>this<p>and that") == "only this\nand that"


@pytest.mark.parametrize("opening, closing", [
    ('<div class="content-sidebar-wrap">', "</div>"),
    ('<div class="page has-sidebar">', "</div>"),
    ('<section id="related-work">', "</section>"),
    ('<div class="widget"><main>', "</main></div>"),
    ('<div id="social"><div><article>', "</article></div></div>"),
    ('<div class="notice">', "</div>"),
])
def test_names_do_not_drop_the_article(opening, closing):
    text = "A paragraph of the article itself."
    page = f'<body><div class="x nav-menu">Menu</div>{opening}<p>{text}</p><p>{text}</p>{closing}<p id=ad2>Buy</p></body>'
    assert main_text(page) == f"{text}\n{text}"
    assert main_text(f'<div class="ad">{text * 3}</div><article>{text}</article>') == text


@pytest.mark.parametrize("tag", ["section", "div"])
def test_article_in_several_parts_of_the_body(tag):
    long, short = "long text " * 50, "short text " * 9
    page = (
        f"<body>Bare <b>text</b> first.<{tag}>{f'<p>{long}</p>' * 5}</{tag}><{tag}>{f'<p>{short}</p>' * 5}</{tag}>"
        "<div>Posted today</div><div><a href=x>More of this</a> and <a href=y>more of that</a></div><p>The end.</p>"
    )
    expected = ["Bare text first.", *[long.strip()] * 5, *[short.strip()] * 5, "The end."]
    assert main_text(page).split("\n") == expected


def test_density_selects_inside_wrappers():
    text = "long text " * 50
    page = (
        f"<body><div><div>Posted today</div><div><div><h1>Title</h1></div><div>{f'<p>{text}</p>' * 5}</div>"
        f"<div><p>{'short text ' * 9}</p></div><div>Rate this</div></div><div>All rights reserved</div></div>"
    )
    assert main_text(page).split("\n") == ["Title", *[text.strip()] * 5, ("short text " * 9).strip()]
    # A wrapper that is mostly links does not take the article with it.
    links = "<div>" + "<a href=x>Another page</a> " * 1200 + "</div>"
    assert main_text(f"<div>{links}<div>{f'<p>{text}</p>' * 5}</div></div>").split("\n") == [text.strip()] * 5
    # Inside an article, short parts stay.
    page = f"<div><div>Posted today</div><article><div>{f'<p>{text}</p>' * 5}</div><div>Two eggs</div></article></div>"
    assert main_text(page).split("\n") == [*[text.strip()] * 5, "Two eggs"]


def test_fingerprints_tell_edits_from_other_texts(spark, docs):
    rng = random.Random(3)
    vocabulary = ["w" + str(k) for k in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(40)]
    rows = [(i, t, t[: len(t) * 9 // 10], texts[i - 1]) for i, t in enumerate(texts)]
    rows += [(90, "", "", ""), (91, None, "", "a"), (92, texts[0], texts[0], texts[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    got = {r.doc_id: r for r in fingerprints.edit_comparison(table, table).collect()}
    assert len(got) == len(rows)
    assert all(got[i].near_edited > 0.5 > got[i].near_next for i in range(40))
    assert got[92].near_edited == got[92].near_next == 1.0 and got[92].fingerprint == got[0].fingerprint


def test_fingerprints_show_one_changed_word_of_a_long_text(spark):
    texts = [[f"w{i}x{k}" for k in range(900)] for i in range(20)]
    rows = [(i, " ".join(t), " ".join(t[:-1]), " ".join(reversed(t))) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    for r in fingerprints.edit_comparison(table, table).collect():
        assert r.fingerprint != r.edited_fingerprint
        assert 0.8 < r.near_edited < 1.0 and r.near_next == 1.0


def test_token_totals_count_a_batch_once(spark, tmp_path):
    store, schema = str(tmp_path / "totals"), "source string, lang string, before string, after string"
    load = spark.createDataFrame([("a", "en", None, "one two"), ("a", None, None, "three"), (None, "en", None, "")], schema)
    later = spark.createDataFrame([("a", "en", "one two", "one two two"), ("a", None, "three", None)], schema)
    assert commit_batch(store, "day-1", load, "v1") and not commit_batch(store, "day-1", load, "v1")
    assert commit_batch(store, "day-2", later, "v1")
    got = {tuple(r) for r in token_totals(spark, store).collect()}
    assert got == {("a", "en", "v1", 1, 3), (None, "en", "v1", 1, 0)}
    with pytest.raises(ValueError):
        commit_batch(store, "a/b", load, "v1")


def test_empty_tables(empty, tmp_path):
    assert near_duplicates(empty).count() == 0
    assert without_near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert encode_texts(empty).count() == 0
    assert quality_rules.with_quality_verdict(empty, empty.selectExpr("doc_id", "1 quality")).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    pages = empty.selectExpr("doc_id page_id", "text url", "text html")
    assert extract_main_text(pages).count() == 0
    assert read_packages(write_packages(pages, str(tmp_path / "none"))).count() == 0
    assert format_conversations(empty.selectExpr("doc_id conv_id", "node turn", "lang role", "text")).count() == 0
    texts = empty.selectExpr("doc_id", "text", "text edited", "text next")
    assert fingerprints.edit_comparison(texts, empty).count() == 0
