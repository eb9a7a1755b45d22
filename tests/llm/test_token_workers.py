"""What encoding costs a worker besides the ids."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa

from linetally.llm import token_codec

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_codec.VOCABULARY_FILE)


def test_a_worker_keeps_the_vocabulary_but_no_words_between_tasks():
    with open(VOCABULARY, encoding="utf-8") as file:
        definition = SimpleNamespace(value=file.read())
    batch = pa.RecordBatch.from_pydict({"text": ["made up, for this test", None, "x1,y2"]})
    token_codec.codec_of.cache_clear()
    first, second = (
        list(token_codec._encoded(iter([batch]), definition, "text", ["tokens"])) for _ in range(2)
    )
    assert first == second
    kept = token_codec.codec_of.cache_info()
    assert (kept.misses, kept.hits) == (1, 1)
    assert not token_codec.codec_of(definition.value)._known


def test_encoding_starts_no_threads_beside_the_task():
    code = f"""
import os
from linetally.llm.token_codec import TokenCodec
codec = TokenCodec(open({VOCABULARY!r}, encoding="utf-8").read())
before = len(os.listdir("/proc/self/task"))
codec.encode(" ".join(f"word{{n}}, other{{n}}" for n in range(500)).encode())
print(len(os.listdir("/proc/self/task")) - before)
"""
    run = subprocess.run(
        [sys.executable, "-c", code], capture_output=True, text=True, check=True, timeout=100,
        env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "TOKENIZERS_PARALLELISM": "true"},
    )
    assert run.stdout.strip() == "0"
