"""Paged HTTP API ingestion as a Python data source: pages are fetched on executors in parallel.

Pages 1, 2, ... are read in waves; each task of a wave fetches a contiguous page
range serially and stops at its first empty page. After a wave the first empty
page seen (if any) ends the read; records of later pages are discarded, so the
result is exactly the records before the first empty page.

Retries: 429 waits ``Retry-After`` seconds; 5xx and transport errors back off
exponentially with jitter; other 4xx fail at once; running out of attempts fails
the job rather than ending it early. The bearer token is read from the
executor's environment and never logged.

APIs that page by cursor or by offset are read reply by reply, from a given place on (``read_replies``).
"""

from __future__ import annotations

import json
import os
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeworks.session import ship_with_tasks, workspace

ship_with_tasks(__name__)

Response = tuple[int, dict, bytes]


class ApiError(RuntimeError):
    """A page could not be fetched."""


def http_get(url: str, headers: dict, timeout: float) -> Response:
    """One HTTP GET; returns (status, headers, body) for HTTP errors instead of raising."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, dict(resp.headers), resp.read()
    except urllib.error.HTTPError as e:
        return e.code, dict(e.headers or {}), e.read() if e.fp else b""


def file_get(url: str, headers: dict, timeout: float) -> Response:
    """A stand-in transport serving ``file://`` page documents; a missing page is an empty one."""
    path = url[len("file://"):] if url.startswith("file://") else url
    try:
        with open(path, "rb") as f:
            return 200, {}, f.read()
    except FileNotFoundError:
        return 200, {}, b'{"results": []}'


TRANSPORTS: dict[str, Callable[[str, dict, float], Response]] = {"http": http_get, "file": file_get}


def fetch_with_retries(get: Callable[[str, dict, float], Response], url: str, token: str | None = None,
                       attempts: int = 3, timeout: float = 30.0, base_delay: float = 1.0,
                       sleep: Callable[[float], None] = time.sleep) -> bytes:
    """GET ``url`` with bounded retries; returns the body of the first 2xx response."""
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    last = "no attempt made"
    for attempt in range(1, attempts + 1):
        try:
            status, resp_headers, body = get(url, headers, timeout)
        except (OSError, TimeoutError) as e:  # transport error: retry with backoff
            last = f"transport error {type(e).__name__}"
            status, resp_headers, body = None, {}, b""
        if status is not None and 200 <= status < 300:
            return body
        if status == 429:
            last = "429"
            wait = float({k.lower(): v for k, v in resp_headers.items()}.get("retry-after", base_delay))
        elif status is not None and 500 <= status < 600:
            last = str(status)
            wait = base_delay * (2 ** (attempt - 1)) * (1 + random.random())
        elif status is not None:
            raise ApiError(f"{url}: HTTP {status}, not retried")
        else:
            wait = base_delay * (2 ** (attempt - 1)) * (1 + random.random())
        if attempt < attempts:
            sleep(wait)
    raise ApiError(f"{url}: gave up after {attempts} attempts ({last})")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedApiReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.schema = schema
        self.options = options

    def partitions(self):
        first, last = int(self.options["first_page"]), int(self.options["last_page"])
        per = int(self.options.get("pages_per_task", "4"))
        return [PageRange(p, min(p + per - 1, last)) for p in range(first, last + 1, per)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        o = self.options
        get = TRANSPORTS[o.get("transport", "http")]
        token = os.environ.get(o["token_env"]) if o.get("token_env") else None
        fields = json.loads(o["fields"])
        for page in range(partition.first, partition.last + 1):
            url = o["url_template"].format(page=page)
            body = fetch_with_retries(get, url, token, int(o.get("attempts", "3")), float(o.get("timeout", "30")))
            page_body, key = json.loads(body or b"null"), o.get("results_key", "results")
            records = page_body.get(key) if isinstance(page_body, dict) else None
            if not isinstance(records, list):
                raise ValueError(f"page {page} has no list of {key}; only an empty list ends the read")
            if not records:
                yield (page, None, True, *([None] * len(fields)))
                return
            for pos, rec in enumerate(records):
                yield (page, pos, False, *[None if rec.get(f) is None else str(rec.get(f)) for f in fields])


class PagedApiSource(DataSource):
    """``spark.read.format("lakeworks_paged_api")``: one task per range of pages."""

    @classmethod
    def name(cls) -> str:
        return "lakeworks_paged_api"

    def schema(self) -> str:
        fields = json.loads(self.options["fields"])
        return "page bigint, position int, _empty boolean, " + ", ".join(f"`{f}` string" for f in fields)

    def reader(self, schema):
        return PagedApiReader(schema, self.options)


REPLIES = "reply bigint, position int, cursor string, next_cursor string, record string"


def follow_replies(get: Callable[[str], bytes], start: str, replies: int, offsets: bool = False, first_reply: int = 0,
                   results_key: str = "results", cursor_key: str = "next") -> Iterator[list[tuple]]:
    """The rows of up to ``replies`` replies from ``start`` on, one list for each reply.

    The last reply has no next cursor: the API sends null, or, with ``offsets``, an empty list. A reply without its
    list or its cursor is an error, never the end. A reply without records gives one row with a null record.
    """
    for reply in range(first_reply, first_reply + replies):
        body = json.loads(get(start) or b"null")
        records = body.get(results_key) if isinstance(body, dict) else None
        if not isinstance(records, list):
            raise ValueError(f"the reply at {start!r} has no list of {results_key}")
        if offsets:
            following = str(int(start) + len(records)) if records else None
        elif cursor_key not in body:
            raise ValueError(f"the reply at {start!r} has no {cursor_key}")
        else:
            following = None if body[cursor_key] is None else str(body[cursor_key])
            if following == start:
                raise ValueError(f"the reply at {start!r} points to itself")
        yield [(reply, position, start, following, None if record is None else json.dumps(record))
               for position, record in enumerate(records or [None])]
        if following is None:
            return
        start = following


def read_replies(spark: SparkSession, url_template: str, start: str, replies: int, offsets: bool = False, first_reply: int = 0,
                 transport: str = "http", token_env: str | None = None, attempts: int = 3, timeout: float = 30.0) -> DataFrame:
    """Records of consecutive replies as JSON text, with each reply's own cursor and the next one.

    ``url_template`` holds ``{cursor}``, which is the offset with ``offsets``. Each reply names the next, so one task follows
    them and hands on a reply before it fetches another. ``replies`` bounds what is lost if the task fails.
    """
    def fetch(_) -> Iterator[pd.DataFrame]:
        token = os.environ.get(token_env) if token_env else None

        def get(cursor: str) -> bytes:
            url = url_template.format(cursor=urllib.parse.quote(cursor, safe=""))
            return fetch_with_retries(TRANSPORTS[transport], url, token, attempts, timeout)

        for rows in follow_replies(get, start, replies, offsets, first_reply):
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in REPLIES.split(", ")])

    return spark.range(1, numPartitions=1).mapInPandas(fetch, REPLIES)


def read_paginated_api(spark: SparkSession, url_template: str, fields: list[str], transport: str = "http",
                       token_env: str | None = None, wave_pages: int = 64, pages_per_task: int = 4,
                       attempts: int = 3, timeout: float = 30.0) -> DataFrame:
    """Every record of pages 1, 2, ... before the first empty page, with page and position as served.

    ``url_template`` holds ``{page}``. Records come back as text columns named by
    ``fields``; rows are unique on (page, position). Only a page with an empty list of results ends the
    read; a reply without the list fails the job.
    """
    spark.dataSource.register(PagedApiSource)
    folder = workspace(spark, "api-pages")
    start = 1
    while True:
        end = start + wave_pages - 1
        wave = (spark.read.format("lakeworks_paged_api").option("url_template", url_template)
                .option("fields", json.dumps(fields)).option("transport", transport)
                .option("token_env", token_env or "").option("first_page", start).option("last_page", end)
                .option("pages_per_task", pages_per_task).option("attempts", attempts).option("timeout", timeout)
                .load())
        # Pages are fetched once, however often the result is read.
        path = f"{folder}/first_page={start}"
        wave.write.parquet(path)
        empty = spark.read.parquet(path).filter("_empty").agg(F.min("page")).first()[0]
        if empty is not None:
            break
        start = end + 1
    return spark.read.parquet(folder).filter(F.col("page") < empty).drop("_empty", "first_page")
