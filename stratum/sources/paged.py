"""A Spark data source for a paged JSON listing service, read in parallel partitions.

The service answers ``{base}/meta`` with a JSON object whose ``total`` is the record count (an
integer or numeric text), and ``{base}?per_page=N&page=P`` with a JSON array of records. Planning
happens once, on the driver: the total is fetched and turned into pages ``1..ceil(total/N)`` (or
exactly ``page_limit`` when positive), which are split into contiguous page
ranges, one per partition. Executors fetch their ranges, pausing between requests, with a timeout
and bounded retries per page; a page that still fails fails the task (and so the job), so a
landed snapshot is never silently incomplete.

Usage::

    register(spark)
    pages = (spark.read.format("paged_json")
             .option("url", "https://example.org/v1/listings")
             .option("per_page", 150).option("partitions", 8).option("delay", 0.2)
             .load())

Columns: page, start_offset, end_offset (exclusive), body (the page's JSON text).

Transports: ``http://`` / ``https://`` for a live service, and ``file://`` for a recorded copy of
one (for tests and replays): a folder with ``meta/`` and ``page=<P>/`` sub-folders, each holding
the response text as written by Spark's text writer.
The global request rate is about ``partitions / delay`` requests per second; the
``requests_per_second`` option sets the pause from the partition count instead, so adding
partitions does not raise the load on the service.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

PAGE_SCHEMA = StructType(
    [
        StructField("page", LongType()),
        StructField("start_offset", LongType()),
        StructField("end_offset", LongType()),
        StructField("body", StringType()),
    ]
)


class SourceError(RuntimeError):
    """The service answered with a bad status or an unusable metadata document."""


def _get(url: str, timeout: float) -> str:
    if url.startswith("file://"):
        return _read_recorded(urllib.parse.urlparse(url).path)
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        if resp.status != 200:
            raise SourceError(f"status {resp.status} for {url}")
        return resp.read().decode("utf-8")


def _read_recorded(path: str) -> str:
    """A recorded response: a folder of text part files (as Spark's text writer leaves them)."""
    if not os.path.isdir(path):
        raise SourceError(f"no recorded response at {path}")
    parts = sorted(f for f in os.listdir(path) if not f.startswith((".", "_")))
    text = []
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            text.append(fh.read().strip("\n"))
    return "".join(t for t in text if t)


def _meta_url(base: str) -> str:
    return f"{base.rstrip('/')}/meta"


def _page_url(base: str, per_page: int, page: int) -> str:
    if base.startswith("file://"):
        return f"{base.rstrip('/')}/page={page}"
    return f"{base.rstrip('/')}?per_page={per_page}&page={page}"


def fetch(url: str, timeout: float, retries: int, backoff: float) -> str:
    """GET with bounded retries; the last error is raised."""
    for attempt in range(retries + 1):
        try:
            return _get(url, timeout)
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff * (2**attempt))
    raise AssertionError("unreachable")


def parse_total(text: str) -> int:
    """The record total of a metadata document; errors for a non-object or a missing total."""
    doc = json.loads(text)
    if not isinstance(doc, dict):
        raise TypeError("metadata is not a JSON object")
    if "total" not in doc:
        raise ValueError("metadata has no total")
    total = doc["total"]
    if isinstance(total, bool) or not isinstance(total, (int, str)):
        raise ValueError(f"total is not an integer: {total!r}")
    return int(total)


def page_count(total: int, per_page: int, page_limit: int = 0) -> int:
    """Pages to request, numbered from 1: exactly ``page_limit`` if positive, else enough for ``total``."""
    return page_limit if page_limit > 0 else max(0, -(-total // per_page))


@dataclass
class PageRange(InputPartition):
    """A partition: pages ``first`` to ``last`` and the pause after each request."""

    first: int
    last: int
    pause: float = 0.0


class PagedJsonReader(DataSourceReader):
    """Plans page ranges on the driver and fetches them on executors."""

    def __init__(self, options: dict):
        self.url = options["url"]
        self.per_page = int(options.get("per_page", 50))
        self.page_limit = int(options.get("page_limit", 0))
        self.partitions_wanted = max(1, int(options.get("partitions", 4)))
        self.delay = float(options.get("delay", 0.2))
        # A global rate limit overrides the pause: each of the k partitions waits k / rate seconds
        # between its requests, so together they stay at about ``requests_per_second``.
        rate = options.get("requests_per_second")
        self.rate = float(rate) if rate else None
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))

    def partitions(self):
        total = parse_total(fetch(_meta_url(self.url), self.timeout, self.retries, self.delay))
        pages = page_count(total, self.per_page, self.page_limit)
        if not pages:
            return [PageRange(1, 0, 0.0)]
        k = min(self.partitions_wanted, pages)
        size = -(-pages // k)
        return [
            PageRange(first, min(first + size - 1, pages), self._pause(k))
            for first in range(1, pages + 1, size)
        ]

    def _pause(self, partitions: int) -> float:
        return partitions / self.rate if self.rate else self.delay

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            body = fetch(_page_url(self.url, self.per_page, page), self.timeout, self.retries, self.delay)
            yield (page, (page - 1) * self.per_page, page * self.per_page, body)
            time.sleep(partition.pause)


class PagedJsonSource(DataSource):
    """The ``paged_json`` data source (options: url, per_page, page_limit, partitions, delay,
    requests_per_second, timeout, retries)."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def register(spark) -> None:
    """Register the source with the session.

    The module needs only the standard library and PySpark, so it is shipped to the Python workers
    by value: executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedJsonSource)


def read_pages(spark, url: str, per_page: int = 50, page_limit: int = 0, partitions: int = 4,
               delay: float = 0.2, requests_per_second: float | None = None):
    """Pages of the service at ``url`` as a DataFrame (page, start_offset, end_offset, body)."""
    register(spark)
    reader = (
        spark.read.format("paged_json")
        .option("url", url)
        .option("per_page", per_page)
        .option("page_limit", page_limit)
        .option("partitions", partitions)
        .option("delay", delay)
    )
    if requests_per_second:
        reader = reader.option("requests_per_second", requests_per_second)
    return reader.load()
