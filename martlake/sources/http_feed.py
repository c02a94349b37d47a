"""CSV feeds served over HTTP, read by executors with the Python data source API.

Each URL is one input partition, so a feed served as several pages is
fetched in parallel. The response is streamed, never held whole: it is cut
at line feeds (UTF-8 never uses that byte inside a character) and handed to
Spark in Arrow batches of ``(url, line)`` rows, in order. Writing the lines
of a partition back as text rebuilds the body byte for byte, CR LF and
quoted line breaks included, so parsing is left to Spark's CSV reader once
the body has been archived. Any HTTP error status fails the read.
"""

from __future__ import annotations

import json
import sys
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "http_csv_feed"


class FeedFetchError(RuntimeError):
    """The endpoint answered with an error status."""


BATCH_LINES = 8192


def open_feed(url: str, timeout: float):
    """Open ``url`` for reading; error statuses raise."""
    resp = urllib.request.urlopen(url, timeout=timeout)
    status = getattr(resp, "status", None)
    if status is not None and status >= 400:
        resp.close()
        raise FeedFetchError(f"GET {url} returned status {status}")
    return resp


def feed_lines(url: str, timeout: float):
    """The body of ``url`` as text lines without their line feed, read incrementally."""
    with open_feed(url, timeout) as resp:
        for raw in resp:
            line = raw.decode("utf-8")
            yield line[:-1] if line.endswith("\n") else line


class _UrlPartition(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.url = url


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_UrlPartition(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        import pyarrow as pa

        batch: list[str] = []
        for line in feed_lines(partition.url, self.timeout):
            batch.append(line)
            if len(batch) >= BATCH_LINES:
                yield pa.RecordBatch.from_pydict({"url": [partition.url] * len(batch), "line": batch})
                batch = []
        if batch:
            yield pa.RecordBatch.from_pydict({"url": [partition.url] * len(batch), "line": batch})


class HttpCsvFeed(DataSource):
    """``spark.read.format("http_csv_feed").option("urls", json_list)``: the lines of each URL."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "url string, line string"

    def reader(self, schema):
        return _FeedReader(self.options)


def read_feed_lines(spark: SparkSession, urls: list[str], timeout: float = 60.0) -> DataFrame:
    """``(url, line)`` rows, one partition per URL in URL order, fetched on executors when evaluated.

    This module imports nothing else from the package, so it is shipped to
    the executors by value and works whether or not the package is installed
    there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HttpCsvFeed)
    return (
        spark.read.format(FORMAT)
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .load()
    )
