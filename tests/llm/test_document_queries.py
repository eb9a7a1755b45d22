"""The queries over whole tables, digests included, and the pipeline, on small made-up
tables with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from linetally.llm import fingerprints, mixing, quality_rules, repeated_passages, token_codec

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def made_texts():
    """Made-up texts: clean ones, copies, edited copies, a shared passage, odd ones."""
    rng = random.Random(17)
    clean = [" ".join(f"{rng.choice('aeiou')}{rng.randrange(3000)}" for _ in range(rng.randint(60, 300))) for _ in range(40)]
    passage = " ".join(f"shared{k}" for k in range(70))
    texts = clean + [clean[3], clean[3] + " more", clean[4].replace(" ", "\n", 5)]
    texts += [f"{clean[k][:200]}x{k} {passage} {clean[k][-90:]}y{k}" for k in range(5, 8)]
    return texts + [None, "", " \t\n\x0b ", "É #$ é", "word " * 400, "İstanbul ẞ \U0001f600 " * 20]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(text or "")) for i, text in enumerate(made_texts())]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (50, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_token_digests(spark, tables):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_codec.VOCABULARY_FILE))
    library.no_truncation()
    library.no_padding()
    got = {r.doc_id: r for r in token_codec.document_token_digests(spark, tables).collect()}
    for i, text in enumerate(made_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = (len(ids), sha256(np.array(ids, dtype="<u4").tobytes()), sha256(decoded))
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == expected


def test_passage_digests(spark, tables):
    got = {r.doc_id: r for r in repeated_passages.repeated_passage_digests(spark, tables).collect()}
    seen, cut = {}, 0
    for i, text in enumerate(made_texts()):
        w, gone = words(text), set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), sha256(kept))
        cut += len(gone) > 0
    assert cut > 4


def test_quality_and_mixture_queries(spark, tables):
    quality = {r.doc_id: r for r in quality_rules.document_quality(spark, tables).collect()}
    mixture = {r.doc_id: r for r in mixing.document_mixture(spark, tables).collect()}
    texts = made_texts()
    sources = {i: i % 3 for i in range(len(texts))}
    for i, text in enumerate(texts):
        n = len(words(text))
        assert (quality[i].n_words, mixture[i].size) == (n, n)
        assert mixture[i].source_size == sum(len(words(t)) for j, t in enumerate(texts) if sources[j] == sources[i])
        assert mixture[i].taken in (0, n, 2 * n)
    assert not quality[texts.index(None)].kept and quality[0].kept


def test_fingerprint_of_few_terms_by_hand(spark):
    """A text with up to 32 lexicon terms hashes every subset of them as it is."""
    rows = [(i, f"common common, w{i % 5} W{i % 7}x!") for i in range(35)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text edited", "text next")
    known = {r.term for r in fingerprints.lexicon(table).collect()}
    # In 35 texts a term of the lexicon may be in 3.5 at most; here all are in 5 or more.
    assert known == set()
    whole = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "xxhash64(text) h").collect()
    marks = {r.doc_id: r.fingerprint for r in fingerprints.edit_comparison(table, table).collect()}
    same = {(a.h == b.h) == (marks[a.doc_id] == marks[b.doc_id]) for a in whole for b in whole}
    assert same == {True}


def test_pipeline_keeps_one_clean_text_of_each(spark, tables):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_codec.VOCABULARY_FILE))
    texts = made_texts()
    tokens = corpus_pipeline.run(spark, tables)
    assert tokens.columns == ["doc_id", "source", "lang", "tokens"]
    rows = tokens.collect()
    kept = {r.doc_id for r in rows}
    # Copies, near copies and texts of few or repeated words are gone; the rest may be
    # left out only by the mix, which takes all of two of the three sources.
    assert not kept & {40, 41, 42, texts.index(None), texts.index(""), 48, 49, 50}
    assert {i for i in range(40) if i % 3 != 2} <= kept | {i for i in range(40) if i % 3 == 1}
    for r in rows:
        if r.doc_id < 40:
            assert list(r.tokens) == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    cut = next((r for r in rows if r.doc_id in (44, 45)), None)
    assert cut is None or "shared30" not in library.decode(list(cut.tokens))


def test_pipeline_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
