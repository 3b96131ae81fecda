"""A Spark data source that reads every record of a remote limit/offset API in parallel.

``spark.read.format("graphloom_paged_api")`` with options:

``url``          the endpoint, handed to the transport as is
``query``        request text (for example a GraphQL document), not read here
``root_key``     the list under ``data`` that holds the records (default ``Resources``)
``page_size``    records per request (default 200)
``parallelism``  number of reader tasks (default 8)
``offset``       first record to read (default 0)
``max_rows``     stop after this many records (default: all)
``updated_since``, ``updated_until``  an update-time window passed to the API as a filter
``token``        bearer token for the default HTTP transport
``transport``    ``module:function`` that performs one request (default: HTTP POST of JSON);
                 :func:`read_paged_api` also takes the function itself

Task *i* of *n* reads pages *i*, *i + n*, *i + 2n*, ... and stops at its first
short page, so no total count is needed and the pages are fetched *n* at a
time.  The source must return records in a stable order for offsets to
mean the same thing on every request.  Rows are ``(page, position, record)``
with the record as JSON text; ``parse_json`` turns it into a VARIANT.

A transport is ``fn(url, query, variables, options) -> dict`` returning the
decoded response; an ``errors`` member or a non-list root fails the task.
"""

from __future__ import annotations

import importlib
import json
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page BIGINT, position INT, record STRING"


def http_transport(url: str, query: str, variables: dict, options: dict) -> dict:
    """POST ``{"query", "variables"}`` as JSON and decode the JSON answer."""
    body = json.dumps({"query": query, "variables": variables}).encode()
    headers = {"Content-Type": "application/json"}
    if options.get("token"):
        headers["Authorization"] = "Bearer " + options["token"]
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=float(options.get("timeout", 30))) as resp:
        return json.loads(resp.read().decode("utf-8"))


def resolve_transport(spec: str | None):
    """The transport a ``module:function`` name points at; the HTTP one when none is named."""
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def window_filter(since: str | None, until: str | None) -> dict | None:
    """The update-time filter sent to the API: half-open [since, until)."""
    if not since and not until:
        return None
    f: dict = {}
    if since:
        f["gte"] = since
    if until:
        f["lt"] = until
    return {"mg_updatedOn": f}


class PageStripe(InputPartition):
    """Every ``stride``-th page starting at page ``first``."""

    def __init__(self, first: int, stride: int):
        self.first = first
        self.stride = stride


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, transport=None):
        self.options = dict(options)
        self.transport = transport
        self.url = self.options.get("url", "")
        self.query = self.options.get("query", "")
        self.root_key = self.options.get("root_key", "Resources")
        self.page_size = int(self.options.get("page_size", 200))
        self.parallelism = max(int(self.options.get("parallelism", 8)), 1)
        self.offset = int(self.options.get("offset", 0))
        mr = self.options.get("max_rows")
        self.max_rows = int(mr) if mr not in (None, "", "0") else None
        self.filter = window_filter(self.options.get("updated_since"), self.options.get("updated_until"))

    def partitions(self):
        return [PageStripe(i, self.parallelism) for i in range(self.parallelism)]

    def read(self, partition: PageStripe):
        fetch = self.transport or resolve_transport(self.options.get("transport"))
        page = partition.first
        while True:
            start = page * self.page_size
            limit = self.page_size
            if self.max_rows is not None:
                if start >= self.max_rows:
                    return
                limit = min(limit, self.max_rows - start)
            variables = {"limit": limit, "offset": self.offset + start}
            if self.filter is not None:
                variables["filter"] = self.filter
            result = fetch(self.url, self.query, variables, self.options)
            if isinstance(result, dict) and result.get("errors"):
                raise RuntimeError(f"API errors on page {page}: {result['errors']}")
            data = (result or {}).get("data", result) or {}
            rows = data.get(self.root_key) if isinstance(data, dict) else None
            if not isinstance(rows, list):
                raise RuntimeError(f"expected a list under '{self.root_key}' on page {page}")
            for i, rec in enumerate(rows):
                yield (page, i, json.dumps(rec, sort_keys=True, ensure_ascii=False))
            if len(rows) < limit:
                return
            page += partition.stride


class PagedApiSource(DataSource):
    """Register with ``spark.dataSource.register(PagedApiSource)``."""

    transport = None

    @classmethod
    def name(cls):
        return "graphloom_paged_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        fn = type(self).transport
        return PagedApiReader(self.options, fn)


def read_paged_api(spark, transport=None, **options):
    """All records of a paged API as ``(page, position, record)`` rows.

    ``transport`` may be a function: it then travels with the source to the
    executors (pickled with it), so nothing has to be importable there by
    name.  A ``module:function`` string is imported on each executor.
    """
    source = PagedApiSource
    if callable(transport):
        source = type("PagedApiSourceWithTransport", (PagedApiSource,), {"transport": staticmethod(transport)})
    elif transport is not None:
        options["transport"] = transport
    spark.dataSource.register(source)
    reader = spark.read.format(PagedApiSource.name())
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, str(v))
    return reader.load()
