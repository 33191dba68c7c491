import base64
import gzip
import hashlib
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from eventhouse.llm import warc
from eventhouse.session import new_folder


def test_every_page_reads_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rng = random.Random(6)
    html = [None, "", "<p>é🙂</p>\r\n\r\nx", "x" * 200_000, *(f"<b>{i}</b>" for i in range(30))]
    urls = [None, "", "http://www.A.example/x?q=é b", "http://[bad", "no scheme\r\nX: y", "https://b.a.example:80/x#y"]
    rows = [(i, rng.choice(urls), rng.choice(html), 1) for i in range(300)]
    rows += [rows[3], (None, "http://a.example/", "only", 1), (None, "http://a.example/", "<b>1</b>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    folder = new_folder(spark, "warc-test")
    captures = warc.write_archives(pages, f"{folder}/archives")
    index = warc.build_index(captures.repartition(3), f"{folder}/index")
    got = sorted(map(tuple, warc.look_up(warc.capture_keys(pages), index).collect()), key=str)

    first = {}
    for i, _, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    expected = []
    for i, _, text, _ in rows:
        payload = (text or "").encode()
        refers = first.get(text or "") if first.get(text or "", i) != i else None
        expected.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "response" if refers is None else "revisit", refers))
    assert got == sorted(expected, key=str)
    for file in Path(folder.removeprefix("file:")).glob("archives/*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    index = warc.build_index(warc.write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    assert warc.look_up(warc.capture_keys(pages), index).count() == 0


def test_url_keys_put_a_domain_together():
    assert warc.url_key("HTTP://www.News.example:8080/a b?c=d") == "example,news)/a%20b?c=d"
    assert warc.url_key("https://news.example") == "example,news)/"


def test_object_stores_by_their_hadoop_names(monkeypatch):
    opened = []
    monkeypatch.setattr(warc, "pafs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=opened.append)))
    assert warc._uri("s3a://bucket/archives") == "s3://bucket/archives"
    assert opened == ["s3://bucket/archives"]


def test_unknown_file_systems_fail_before_any_task(spark):
    pages = spark.createDataFrame([(1, "", "")], "page_id long, url string, html string")
    with pytest.raises(pa.ArrowInvalid):
        warc.write_archives(pages, "nowhere://archives")
