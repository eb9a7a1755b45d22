"""Web archives: what comes back, where, and by how many tasks."""

import base64
import hashlib
import random

import pytest

from linetally.llm.web_archives import arrow_uri, read_packages, store_path, write_packages

URLS = ["http://e.org/a%20b", "http://e.org/a b", "http://e.org/é?q=%C3%A9&x=50%", "made\r\nup: url", " padded ", "", None,
        "\ud7ff\U0001f600"]


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: a third of them are copies, some are empty or null."""
    rng = random.Random(2)
    payloads = ["<p>a much copied page</p>"] * 3 + [None, "", "\r\n\r\n"] + [None] * 3
    return [(i, URLS[i % len(URLS)], payloads[i % 9] if i % 9 < 6 else f"<p>é {rng.random()}</p>" * 40) for i in range(400)]


def test_records_match_their_pages(spark, tmp_path, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(8)
    packages = write_packages(table, str(tmp_path / "packages"))
    assert packages.count() == 8
    records = read_packages(packages)
    assert records.rdd.getNumPartitions() > 1
    latest = {html or "": i for i, _, html in pages}
    got = {r.page_id: r for r in records.collect()}
    assert len(got) == len(pages)
    for i, url, html in pages:
        payload, first = (html or "").encode(), latest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        r = got[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), digest)
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", first))
        assert r.payload == (payload if i == first else None)


def test_no_pages_give_no_packages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    packages = write_packages(table, str(tmp_path / "packages"))
    assert packages.count() == 0 and read_packages(packages).count() == 0


def test_stores_are_named_as_arrow_knows_them():
    assert arrow_uri("s3a://pages/x") == arrow_uri("s3n://pages/x") == "s3://pages/x"
    assert arrow_uri("hdfs://host/x/s3a://y") == "hdfs://host/x/s3a://y"


def test_a_path_without_scheme_is_in_the_store_of_spark(spark, tmp_path):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.viewfs.mounttable.shared.link./archives", f"file://{tmp_path}")
    settings.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert store_path(spark, "/archives/x") == "viewfs://shared/archives/x"
        assert store_path(spark, f"file://{tmp_path}/x") == f"{tmp_path}/x"
    finally:
        settings.set("fs.defaultFS", before)
