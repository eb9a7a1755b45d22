"""Byte-pair encoding and decoding with forced boundaries.

Two adjacent bytes that no vocabulary token contains side by side can never be
merged, so a word is certain to be cut between them.  The fragments between
such cuts are encoded on their own, kept for reuse, and put together again.
White space is a boundary for the same reason: no token spans it.

The vocabulary comes from a ``tokenizers`` file of a BPE model, and that
library encodes the fragments.  The driver reads the file and sends it to the
workers, which need no copy of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from linetally.llm.words import text_buffers
from linetally.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Words and fragments whose ids a worker remembers, about 200 bytes each.
REMEMBERED = 250_000
# The same where a worker hands on no ids, and so has memory to spare.
REMEMBERED_FOR_COUNTS = 1_000_000
# Texts whose ids are held before they are handed on.
HELD_TEXTS = 1000


class TokenCodec:
    """Encodes texts to the ids of a BPE vocabulary and back."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self._remembered = remembered
        parts = json.loads(definition)
        if parts["model"]["type"] != "BPE" or parts["decoder"]:
            raise ValueError("only BPE vocabularies without a decoder are supported")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._tokens = {i: t for t, i in (parts["model"]["vocab"] | added).items()}
        self._cuts = np.zeros(1 << 16, dtype=bool)
        for a, b in forced_cuts(self._tokens.values(), parts["model"]["end_of_word_suffix"] or ""):
            self._cuts[a << 8 | b] = True
        self._known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text, given in UTF-8."""
        words = text.split()
        if new := set(words).difference(self._known):
            if len(self._known) > self._remembered:
                self._known.clear()
                new = set(words)
            self._learn(new)
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="<u4")

    def forget(self) -> None:
        """Give back the memory of the words encoded so far."""
        self._known.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, special ones included, joined by a space;
        ids that the vocabulary lacks are left out."""
        try:
            return " ".join(map(self._tokens.__getitem__, ids.tolist()))
        except KeyError:
            return " ".join(self._tokens[i] for i in ids.tolist() if i in self._tokens)

    def _learn(self, words: set[bytes]) -> None:
        """Encode the fragments of new words, each on its own, and join them.

        The library is called for one fragment at a time, since its threads for
        batches would compete with the other tasks of the machine."""
        known, encode = self._known, self._library.encode
        text = np.frombuffer(b" ".join(words), dtype=np.uint8)
        pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
        # No word holds white space, so a tab can mark the cuts inside words.
        marked = np.insert(text, np.flatnonzero(self._cuts[pairs]) + 1, ord("\t")).tobytes()
        for word, parts in zip(words, marked.split(b" ")):
            fragments = parts.split(b"\t")
            for fragment in fragments:
                if fragment not in known:
                    ids = encode(fragment.decode(), add_special_tokens=False).ids
                    known[fragment] = pack(f"<{len(ids)}I", *ids)
            if len(fragments) > 1:
                known[word] = b"".join([known[f] for f in fragments])


def forced_cuts(tokens: Iterable[str], word_end: str) -> set[tuple[int, int]]:
    """Pairs of adjacent ASCII bytes between which a text is certain to be cut.

    No token holds the pair, in either case of its letters, and the two are of
    different kinds (letter, digit, other), or both digits, so that they belong
    to different words as well and a word's end is where it was."""
    inside = set()
    for token in tokens:
        bare = token.removesuffix(word_end) if word_end else token
        inside.update(zip(bare, bare[1:]))
    kind = {c: 0 if chr(c).isalpha() else c if chr(c).isdigit() else 1 for c in range(0x21, 0x7F)}
    return {
        (a, b)
        for a in kind
        for b in kind
        if (kind[a] != kind[b] or kind[a] > 1) and (chr(a).lower(), chr(b).lower()) not in inside
    }


codec_of = lru_cache(maxsize=2)(TokenCodec)


def vocabulary_text(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file, read here and sent to every worker."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def texts_of(column: pa.Array) -> Iterator[bytes]:
    offsets, data = text_buffers(column)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end].tobytes()


def _encoded(batches: Iterator[pa.RecordBatch], definition, text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    codec = codec_of(definition.value)
    for batch in (b.slice(k, HELD_TEXTS) for b in batches for k in range(0, b.num_rows, HELD_TEXTS)):
        ids = [codec.encode(t) for t in texts_of(batch.column(text))]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [tokens if n == "tokens" else batch.column(n) for n in names], names=names
        )
    # Spark keeps the worker for other work, which may need the memory of the words.
    # The vocabulary stays: to build it anew for each task costs more memory in the end.
    codec.forget()
    pa.default_memory_pool().release_unused()


def encode_texts(docs: DataFrame, text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text, in place of a
    column of that name.  A null or blank text has no tokens.  ``vocabulary``
    is a file path, by default one in the folder that TOKENIZER_DIR names."""
    docs = docs.drop("tokens")
    schema = StructType([*docs.schema.fields, StructField("tokens", ArrayType(IntegerType()))])
    run = partial(_encoded, definition=vocabulary_text(docs.sparkSession, vocabulary), text=text_column, names=schema.names)
    return docs.mapInArrow(run, schema)


def _digests(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    codec = codec_of(definition.value, REMEMBERED_FOR_COUNTS)
    for batch in batches:
        counts, of_ids, of_texts = [], [], []
        for text in texts_of(batch.column("text")):
            ids = codec.encode(text)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
            of_texts.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
             pa.array(of_texts, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text that
    they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(
        partial(_digests, definition=vocabulary_text(spark, None)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
