"""Reading the paged JSON feed straight from its HTTP endpoint, on the executors.

``PagedJsonFeed`` is a Python data source: the driver plans one input
partition per page offset, and each task fetches its page and yields one row
per JSON object, so pages download in parallel and no object passes through
the driver.  The number of pages is planned from ``max_rows`` (rounded up to
whole pages, as the loader's cap between pages does); pages past the end of
the feed come back empty and yield nothing.  Without a cap, ``read_feed_to_end``
reads waves of pages in parallel until a wave holds a short page.

Options: ``url`` (with ``{offset}`` and ``{limit}`` placeholders, or a base
URL to which ``$limit``, ``$offset`` and ``$order=:id`` are added),
``page_size`` (default 50000), ``max_rows`` (default 500000), ``token``
(sent as ``X-App-Token``), ``timeout`` seconds (default 60), ``run_id``, and
``first_offset`` (default 0), the offset of the first planned page.
An HTTP error fails the task, and Spark retries it.

``stream_feed`` reads the same pages as a stream.  Its progress is the number
of objects read so far, kept in the stream's checkpoint: every trigger asks the
feed how many objects it has (``count_url``) and plans pages for the new ones,
and a restarted stream continues after its last committed page.

Payloads are cut from the page as they were sent, so numbers keep their text.

Rows: (run_id, page_offset, position, fetched_at, payload); landing them
with ``civicqa.sources.feed.land_records`` gives the raw table.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import urllib.parse
import urllib.request
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "run_id bigint, page_offset bigint, position bigint, fetched_at timestamp, payload string"


_GAP = re.compile(r"[\s,]*")


class PageOffset(InputPartition):
    def __init__(self, offset: int, limit: int):
        self.offset = offset
        self.limit = limit


def page_count(max_rows: int, page_size: int) -> int:
    """Pages a capped load takes at most: the cap rounds up to a whole page; 0 or less loads none."""
    return 0 if max_rows <= 0 else math.ceil(max_rows / page_size)


def page_url(url: str, offset: int, limit: int) -> str:
    if "{offset}" in url or "{limit}" in url:
        return url.format(offset=offset, limit=limit)
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": ":id"}, safe="$:")
    return f"{url}{'&' if '?' in url else '?'}{query}"


def count_url(url: str) -> str:
    """Where a feed with the usual query parameters answers how many objects it has."""
    if "{offset}" in url or "{limit}" in url:
        raise ValueError("a URL with placeholders needs its own count_url")
    return f"{url}{'&' if '?' in url else '?'}$select=count(*)"


def page_objects(page: str) -> Iterator[str]:
    """The text of each element of a JSON array, as it stands there."""
    decoder, at = json.JSONDecoder(), _GAP.match(page).end()
    if page[at:at + 1] != "[":
        raise ValueError(f"a page must be a JSON array, not {page[at:at + 80]!r}")
    at = _GAP.match(page, at + 1).end()
    while page[at:at + 1] != "]":
        _, end = decoder.raw_decode(page, at)  # fails on a page that was cut off
        yield page[at:end]
        at = _GAP.match(page, end).end()


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 50_000))
        self.max_rows = int(options.get("max_rows", 500_000))
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", 60))
        self.run_id = int(options.get("run_id", 0))
        self.first_offset = int(options.get("first_offset", 0))

    def partitions(self):
        return [PageOffset(self.first_offset + i * self.page_size, self.page_size)
                for i in range(page_count(self.max_rows, self.page_size))]

    def fetch(self, url: str) -> str:
        request = urllib.request.Request(url)
        if self.token:
            request.add_header("X-App-Token", self.token)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")

    def read(self, partition: PageOffset):
        page = self.fetch(page_url(self.url, partition.offset, partition.limit))
        fetched = dt.datetime.now(dt.timezone.utc)
        for i, payload in enumerate(islice(page_objects(page), partition.limit)):
            yield (self.run_id, partition.offset, i, fetched, payload)


class PagedJsonStream(DataSourceStreamReader):
    """Pages of a growing feed.  An offset is the number of objects before it, so it does not depend on the page size."""

    def __init__(self, options: dict):
        self.pages = PagedJsonReader(options)
        self.count_url = options.get("count_url") or count_url(self.pages.url)
        self.seen = self.pages.first_offset

    def initialOffset(self) -> dict:
        return {"objects": self.pages.first_offset}

    def latestOffset(self) -> dict:
        (answer,) = json.loads(self.pages.fetch(self.count_url))
        (count,) = answer.values()
        self.seen = max(self.seen, int(count))
        return {"objects": self.seen}

    def partitions(self, start: dict, end: dict):
        size = self.pages.page_size
        return [PageOffset(offset, min(size, end["objects"] - offset)) for offset in range(start["objects"], end["objects"], size)]

    def read(self, partition: PageOffset):
        return self.pages.read(partition)


class PagedJsonFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(self.options)

    def streamReader(self, schema) -> PagedJsonStream:
        return PagedJsonStream(self.options)


def read_feed(spark: SparkSession, url: str, page_size: int = 50_000, max_rows: int | None = None,
              token: str | None = None, run_id: int = 0, first_offset: int = 0) -> DataFrame:
    """The feed's objects as rows, one input partition per page; all of them unless ``max_rows`` caps the load."""
    if max_rows is None:
        return read_feed_to_end(spark, url, page_size, token, run_id)
    spark.dataSource.register(PagedJsonFeed)
    reader = (spark.read.format(PagedJsonFeed.name()).option("url", url).option("page_size", page_size)
              .option("max_rows", max_rows).option("run_id", run_id).option("first_offset", first_offset))
    if token:
        reader = reader.option("token", token)
    return reader.load()


def read_feed_to_end(spark: SparkSession, url: str, page_size: int = 50_000, token: str | None = None,
                     run_id: int = 0, pages_per_wave: int | None = None) -> DataFrame:
    """Every object of the feed, without a row cap: an empty or short page is the end.

    Pages are fetched in waves of ``pages_per_wave`` (default: the cluster's
    parallelism), one task per page.  Each wave is checkpointed to the
    shared checkpoint folder, so no page is fetched twice and a lost
    executor cannot lose fetched rows; only the wave's per-page row counts
    reach the driver to decide whether another wave is needed.  Pages after
    the first short page are dropped, as a sequential loader never reads them.
    """
    wave_pages = pages_per_wave or spark.sparkContext.defaultParallelism
    waves, offset = [], 0
    while True:
        wave = read_feed(spark, url, page_size, wave_pages * page_size, token, run_id, offset).checkpoint(eager=True)
        rows = dict(wave.groupBy("page_offset").count().collect())
        short = [o for o in range(offset, offset + wave_pages * page_size, page_size) if rows.get(o, 0) < page_size]
        if short:
            waves.append(wave.where(wave["page_offset"] <= short[0]))
            break
        waves.append(wave)
        offset += wave_pages * page_size
    return reduce(DataFrame.unionByName, waves)


def stream_feed(spark: SparkSession, url: str, count_url: str | None = None, page_size: int = 50_000,
                token: str | None = None, run_id: int = 0) -> DataFrame:
    """The feed's objects as a stream, one input partition per page; later triggers read what was added since.

    ``count_url`` answers the number of objects as ``[{"count": "123"}]``; a base URL needs none.  The feed must
    keep its order and only grow.  Land the stream with ``civicqa.streaming.feed_stream.land_stream``.
    """
    spark.dataSource.register(PagedJsonFeed)
    given = {"url": url, "count_url": count_url, "page_size": page_size, "token": token, "run_id": run_id}
    return spark.readStream.format(PagedJsonFeed.name()).options(**{k: v for k, v in given.items() if v is not None}).load()
