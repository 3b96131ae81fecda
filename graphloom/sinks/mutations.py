"""Send cleaned rows to a catalogue API as batched insert or upsert mutations.

``send_mutations(rows, url, ...)`` writes through a Spark data source: each
task cuts its own rows into batches of ``batch_size`` (default 100) and
sends one mutation per batch, so requests go out from every executor in
parallel and no row passes through the driver.  A transport is
``fn(url, query, variables, options) -> dict`` (by default an HTTP POST of
JSON with an optional bearer token); it may be a function, which travels to
the executors with the source, or a ``module:function`` name.  A response
with ``errors`` fails the task.  Empty input sends nothing; a dry run is
:func:`graphloom.plans.graph.mutation_batches` without sending.

Delivery is at least once: a retried task sends its batches again.  Upserts
keyed by the deterministic ingest ids make that harmless; inserts are not
safe to retry, which is why upsert is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from graphloom.sources.paged_api import resolve_transport


def default_mutation(table: str, mode: str) -> str:
    """The mutation text for ``mode`` (insert or upsert) of ``table`` rows."""
    return f"mutation {mode}($value: [{table}Input]) {{ {mode}({table}: $value) {{ message }} }}"


class SentBatches(WriterCommitMessage):
    def __init__(self, batches: int, rows: int):
        self.batches = batches
        self.rows = rows


class MutationWriter(DataSourceWriter):
    def __init__(self, options: dict, transport=None):
        self.options = dict(options)
        self.transport = transport
        self.url = self.options.get("url", "")
        self.table = self.options.get("table", "Resource")
        self.mode = self.options.get("mode", "upsert")
        if self.mode not in ("insert", "upsert"):
            raise ValueError(f"mode must be insert or upsert, not {self.mode!r}")
        self.batch_size = max(int(self.options.get("batch_size", 100)), 1)
        self.query = self.options.get("query") or default_mutation(self.table, self.mode)

    def write(self, iterator):
        send = self.transport or resolve_transport(self.options.get("transport"))
        batches = rows = 0
        batch: list[dict] = []

        def flush():
            nonlocal batches, rows
            result = send(self.url, self.query, {"value": batch}, self.options)
            if isinstance(result, dict) and result.get("errors"):
                raise RuntimeError(f"mutation failed: {result['errors']}")
            batches += 1
            rows += len(batch)

        for row in iterator:
            batch.append({k: v for k, v in row.asDict().items() if v is not None})
            if len(batch) >= self.batch_size:
                flush()
                batch = []
        if batch:
            flush()
        return SentBatches(batches, rows)


class MutationSink(DataSource):
    """Register with ``spark.dataSource.register(MutationSink)``."""

    transport = None

    @classmethod
    def name(cls):
        return "graphloom_mutations"

    def writer(self, schema, overwrite):
        return MutationWriter(self.options, type(self).transport)


def send_mutations(rows: DataFrame, url: str, *, table: str = "Resource", mode: str = "upsert",
                   batch_size: int = 100, transport=None, token: str | None = None, query: str | None = None) -> None:
    """Send ``rows`` as batched mutations; each task sends its own batches."""
    spark = rows.sparkSession
    sink = MutationSink
    options = {"url": url, "table": table, "mode": mode, "batch_size": batch_size, "token": token, "query": query}
    if callable(transport):
        sink = type("MutationSinkWithTransport", (MutationSink,), {"transport": staticmethod(transport)})
    elif transport is not None:
        options["transport"] = transport
    spark.dataSource.register(sink)
    writer = rows.write.format(MutationSink.name()).mode("append")
    for k, v in options.items():
        if v is not None:
            writer = writer.option(k, str(v))
    writer.save()
