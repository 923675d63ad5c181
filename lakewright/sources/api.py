"""Paged HTTP APIs as a data source: one task for every page, up to the total that the API reports."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "request_offset long, request_limit int, fetched_at timestamp, body string, fetch_error string"

#: Takes an offset and a limit and returns one response body as JSON text.
Fetch = Callable[[int, int], str]


class PageReader(DataSourceReader):
    """Plans the pages of an API from the total in its first response, and fetches each in a task of its own."""

    def __init__(self, fetch: Fetch, page_size: int):
        self.fetch, self.page_size = fetch, page_size

    def partitions(self) -> list[InputPartition]:
        try:
            total = int(json.loads(self.fetch(0, self.page_size))["data"]["total"])
        except Exception:
            # The task that reads the first page reports what is wrong.
            total = 1
        return [InputPartition(offset) for offset in range(0, max(total, 1), self.page_size)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        body = error = None
        try:
            body = self.fetch(partition.value, self.page_size)
        except Exception as failure:
            error = str(failure) or type(failure).__name__
        yield partition.value, self.page_size, dt.datetime.now(dt.timezone.utc), body, error


def paged_api_scan(spark: SparkSession, fetch: Fetch, page_size: int, response_schema: T.StructType | str) -> DataFrame:
    """Read every page of a ``limit``/``offset`` API, up to the ``data.total`` that its first page reports.

    Each page becomes a row: ``request_offset, request_limit, fetched_at``, the response parsed with ``response_schema``
    (its fields become columns), and ``fetch_error`` when the call itself failed.  Every use of the result asks the API
    again, so store it first if it is used more than once.
    """

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema: T.StructType) -> PageReader:
            return PageReader(fetch, page_size)

    spark.dataSource.register(PagedApi)
    parsed = spark.read.format("paged_api").load().withColumn("response", F.from_json("body", response_schema))
    return parsed.select("request_offset", "request_limit", "fetched_at", "response.*", "fetch_error")
