"""Archives and URL rules on small rows made up for the tests."""

import base64
import hashlib
import zlib

import pyarrow.fs as arrow_fs

from partyframe.llm.storage import filesystem
from partyframe.llm.url_rules import judge_urls
from partyframe.llm.warc import normalise_archives, read_pages, write_archives
from partyframe.session import scratch_path

PAGES = "page_id long, url string, html string"


def test_archives_return_every_page(spark):
    rows = [(1, "http://a.b/é\r\nx", "<p>\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "u", ""), (4, "v", "é" * 400_000), (5, "w", "<p>\r\n\r\nWARC/1.1</p>"), (None, "x", "alone")]
    archives = write_archives(spark, spark.createDataFrame(rows, PAGES), "page_id", "url", "html", scratch_path(spark, "warc"))
    new = normalise_archives(spark, archives)
    got = {r["page"]: r for r in read_pages(new).collect()}
    first = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        row, copy_of = got[page], first.setdefault(payload, page)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if copy_of == page else ("revisit", copy_of))
        assert copy_of != page or bytes(row["payload"]) == payload
    files, path = filesystem(new.first()["path"])
    assert isinstance(files, arrow_fs.LocalFileSystem)
    raw, index = open(path, "rb").read(), open(f"{path}.index").read().split()
    assert zlib.decompress(raw[int(index[0]) :][: int(index[1])], 31).startswith(b"WARC/1.1\r\n")  # one record, read alone
    assert read_pages(normalise_archives(spark, write_archives(spark, spark.createDataFrame([], PAGES), "page_id", "url", "html", scratch_path(spark, "warc")))).count() == 0


def test_url_rules_match_a_scan_of_all_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.example.net", "/en/x"), ("allow", "org", "/fr/"), ("allow", "net", "/"), ("block", "org", "/fr/a")]
    urls = [f"http://{h}{p}" for h in ("net", "NET", "example.net", "a.Example.net", "b.a.example.net", "xnet", "example.net.", "z.org", "net:80", "") for p in ("", "/", "/en/", "/en/x?y", "/fr/#t", "/fr/ab", "?q")]
    urls += [None, "", "example.net/en/", *["http://a.example.net/en/x"] * 500]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(spark, pages, "page_id", "url", spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert len(got) == len(urls)
    for row in got:
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if f".{row['host']}".endswith(f".{h}") and row["path"].startswith(p)]
        assert (row["rule"], row["verdict"]) == (max(fits)[2:] if fits else (None, "allow"))
