"""URL rules against a plain version, and a round trip through web archives."""

from __future__ import annotations

import hashlib
import os
import tempfile

from repolens.llm.url_rules import judge_urls
from repolens.llm.warc import commit_files, read_warc, write_warc

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("org", None, "block"), (None, "/", "block"),
    ("xample.net", "/", "allow"),
]


def plain(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end].lower(), rest[end:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fit = [
        (len(h + (p or "")), len(h), h + (p or ""), v)
        for h, p, v in RULES
        if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")
    ]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


def test_urls_equal_a_plain_version(spark):
    hosts = ["example.net", "A.Example.NET", "b.a.example.net", "xample.net", "net", "org", "x.org", "organic", "example.com", "", "net."]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?y=/z", "/en", "#/en/", "?a://b/en/", "//en/")]
    urls += [None, "", "no scheme", "x://y://net/", *["http://hot.example.net/en/1"] * 300]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(frame.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(frame, rules.limit(0)).collect()} == {"allow"}


def test_archives_round_trip(spark):
    pages = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, "long\r\n\r\nWARC/1.1 " * 5000, "x" * 100]
    frame = spark.createDataFrame([(i, f"http://a/ {i}", p, "z") for i, p in enumerate(pages)], "page_id long, url string, html string, size string")
    folders = [tempfile.mkdtemp(prefix="repolens-warc-") + "/archive" for _ in range(2)]
    for folder in folders:
        write_warc(frame, folder, file_bytes=300)
        commit_files(spark, folder)  # repeating it changes nothing
    found = {r.page_id: r for r in read_warc(spark, folders[0]).collect()}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        first = pages.index(page)
        revisit = len(data) >= 100 and first != i
        row = found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)
    contents = [{n: open(f"{f}/{n}", "rb").read() for n in os.listdir(f) if n.endswith(".gz")} for f in folders]
    assert contents[0] == contents[1] and len(contents[0]) > 1
    empty = tempfile.mkdtemp(prefix="repolens-warc-") + "/archive"
    write_warc(frame.limit(0), empty)
    assert read_warc(spark, empty).count() == 0
