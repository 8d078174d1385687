"""Archives, the URL filter and vector search, against plain versions."""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareframe.llm import url_filter, vector_search, warc

PAGES = "page_id long, url string, html string, URL_ string"


def test_archived_pages_come_back_whole(spark):
    long, other = "<p>é</p>" * 300, "x" * 17_000_000
    html = {1: long, 2: None, 3: "", 4: long, 5: "short", 6: "short", 7: other, 8: long, 9: "a\r\n\r\nWARC/1.1\r\n\r\n"}
    pages = spark.createDataFrame([(i, "http://a b/\n" if i == 3 else None, h, "") for i, h in html.items()], PAGES)
    rows = {r.page_id: r for r in warc.archive_pages(spark, pages).collect()}
    assert set(rows) == set(html)
    for i, row in rows.items():
        payload = (html[i] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 8) if i in (1, 4) else ("response", None))
        with open(re.sub("^file:/*", "/", row.archive), "rb") as archive:
            archive.seek(row.record_offset)
            record = gzip.decompress(archive.read(row.record_bytes))
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: " + row.record_type.encode() + b"\r\n")
        if row.record_type == "response":
            assert record.endswith(warc.RECORD_END + payload + warc.RECORD_END)
        else:
            assert b"\r\nWARC-Refers-To: <urn:page:8>\r\n" in record and len(record) < 1000
    assert warc.archive_pages(spark, pages.limit(0)).collect() == []


def judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


@pytest.mark.parametrize("per_pass", [url_filter.RULES_PER_PASS, 120])
def test_url_verdicts_match_a_scan_of_the_rules(spark, monkeypatch, per_pass):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", per_pass)
    draw = random.Random(8)
    rules = url_filter.PAGE_RULES | {f"site{i}.org/a{i}/": "block" for i in range(300)}
    hosts = ["example.com", "WWW.Example.com", "a.b.net", "net", "notexample.com", "com", "", *(f"x.site{i}.org" for i in range(0, 600, 7))]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/en/x', '/es/', '/en', f'/a{draw.randrange(600)}/', '?q=/en/', '/fr/#://'])}" for _ in range(3000)]
    urls += [None, "", "no scheme/en/", "://", "http://É.com/", urls[0]]
    pages = spark.createDataFrame([(i, u, None, "") for i, u in enumerate(urls)], PAGES)
    table = spark.createDataFrame([*rules.items(), (None, "block"), ("com/", None)], "rule string, verdict string")
    rows = url_filter.judge_urls(spark, pages, table if per_pass < len(rules) else rules).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == [judge(u, rules) for u in urls]
    assert url_filter.judge_urls(spark, pages.limit(0)).collect() == []


def test_vector_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    random = np.random.default_rng(2)
    rows = [(i, (random.normal(size=6) * 10 ** random.uniform(-1, 1)).round(1).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]
    odd = [(2000, None), (2010, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2020, [float("nan")] * 6), (2030, [float("inf")] * 6), (2040, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in rows}
    expected = set()
    for i in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, start=1)}
    assert {tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vector_search.top_products(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
