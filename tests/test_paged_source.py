"""The paged JSON data source over its file transport, with a service recorded by the test."""

from __future__ import annotations

import io
import json
import os
import tempfile
import urllib.request

import pytest

from stratum.sources import paged
from stratum.sources.paged import page_count, parse_total, read_pages


def record(folder: str, meta: str, pages: dict[int, str]) -> str:
    """Write a recorded service: meta/ and page=<P>/ folders each holding one text part file."""
    for name, text in [("meta", meta)] + [(f"page={p}", body) for p, body in pages.items()]:
        os.makedirs(os.path.join(folder, name), exist_ok=True)
        with open(os.path.join(folder, name, "part-00000.txt"), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    return "file://" + folder


def test_page_count():
    assert [page_count(301, 150, limit) for limit in (2, 0, 9, -1)] == [2, 3, 9, 3]
    assert page_count(0, 150) == 0


def test_pages_come_over_http(monkeypatch):
    """The service answers through a stand-in for urlopen; one request fails before it succeeds."""
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def answer(url, timeout):
        asked.append(url)
        if url.endswith("page=2") and asked.count(url) == 1:
            raise OSError("connection reset")
        return Answer(b'{"total": "5"}' if url.endswith("/meta") else b'[{"id":"a"}]')

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    reader = paged.PagedJsonReader({"url": "http://listings.example/v1/", "per_page": "2", "delay": "0"})
    rows = [r for part in reader.partitions() for r in reader.read(part)]
    assert rows == [(p, 2 * p - 2, 2 * p, '[{"id":"a"}]') for p in (1, 2, 3)]
    assert asked.count("http://listings.example/v1?per_page=2&page=2") == 2


def test_metadata_errors():
    assert parse_total('{"total": "71"}') == 71
    with pytest.raises(TypeError):
        parse_total("[1, 2]")
    with pytest.raises(ValueError):
        parse_total('{"count": 1}')


def test_partitions_read_every_page_once(spark):
    folder = tempfile.mkdtemp()
    pages = {p: json.dumps([{"id": f"{p}-{i}"} for i in range(3 if p < 7 else 1)]) for p in range(1, 8)}
    url = record(folder, '{"total": 19}', pages)
    df = read_pages(spark, url, per_page=3, partitions=3, delay=0.0)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted((r.page, r.start_offset, r.end_offset, r.body) for r in df.collect())
    assert rows == [(p, (p - 1) * 3, p * 3, pages[p]) for p in range(1, 8)]
    limited = read_pages(spark, url, per_page=3, page_limit=2, partitions=4, delay=0.0)
    assert sorted(r.page for r in limited.collect()) == [1, 2]


def test_missing_page_fails_the_read(spark):
    folder = tempfile.mkdtemp()
    url = record(folder, '{"total": 6}', {1: "[]"})
    with pytest.raises(Exception):
        read_pages(spark, url, per_page=3, partitions=2, delay=0.0).collect()


def test_bad_metadata_fails_before_reading(spark):
    folder = tempfile.mkdtemp()
    url = record(folder, '{"message": "no total here"}', {})
    with pytest.raises(Exception):
        read_pages(spark, url, per_page=3, delay=0.0).collect()


def test_rate_limit_sets_the_pause_per_partition(spark):
    from stratum.sources.paged import PagedJsonReader

    folder = tempfile.mkdtemp()
    url = record(folder, '{"total": 12}', {p: "[]" for p in range(1, 5)})
    parts = PagedJsonReader({"url": url, "per_page": "3", "partitions": "2",
                             "requests_per_second": "4"}).partitions()
    assert [(p.first, p.last) for p in parts] == [(1, 2), (3, 4)]
    assert all(p.pause == 0.5 for p in parts)  # two partitions at 4 requests/s in total
    rows = read_pages(spark, url, per_page=3, partitions=2, requests_per_second=100).collect()
    assert sorted(r.page for r in rows) == [1, 2, 3, 4]
