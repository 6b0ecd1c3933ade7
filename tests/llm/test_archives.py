"""Round trips through archives, read in ranges of any size."""

import hashlib
import random

from halyard.llm.archives import archived_pages, read_archives
from halyard.runtime import run_folder


def _pages():
    """Made-up pages: equal ones, short ones, noise that holds gzip magic numbers."""
    rng = random.Random(8)
    noise = "".join(chr(rng.randrange(1, 0x2FF)) for _ in range(40_000))
    same = "<p>equal</p>" * 20
    out = [None, "", "", "short", "short", same, "x", same, same, noise, "\x1f\x8b\x08" * 500, "WARC/1.1\r\n\r\n" * 9, "a" * 3_000_000]
    return [(50 - i, None if i % 3 else f"http://a.example/é?q={i}\r\nX: 1", t) for i, t in enumerate(out)]


def test_pages_come_back(spark):
    pages = _pages()
    path = run_folder(spark, "archives")
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in archived_pages(df, path).collect()}
    data = {i: (t or "").encode() for i, _, t in pages}
    assert got.keys() == data.keys()
    for i, d in data.items():
        first = min(j for j in data if data[j] == d) if len(d) >= 100 else i
        want = (i, len(d), hashlib.sha256(d).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
        assert tuple(got[i]) == want
    for split in (100, 5_000):
        again = read_archives(spark, path, split)
        assert sorted(r.record_id for r in again.select("record_id").collect()) == sorted(f"<urn:page:{i}>" for i in data)


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archived_pages(df, run_folder(spark, "archives")).count() == 0
