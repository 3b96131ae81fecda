"""Incremental DCAT export from a change feed, as a Structured Streaming job.

The change feed (``change_id, resource_id, change_type, mg_updatedOn,
received_at, name, description, website, contactEmail, ...``) is read as a
file stream in arrival order.  Every upsert with ``since <= mg_updatedOn <
until`` and a name is published as a DCAT dataset, ``resource_id`` being
the record id; deletes publish nothing and earlier triples are not
retracted (use the record-level change apply for current state).

Each micro-batch writes its triples under its own folder ``batch=<id>``,
in a new ``attempt=<uuid>`` folder per attempt, and the checkpoint records
which files each batch read before the batch runs.  A restart therefore
re-runs an unfinished batch over exactly the same rows: an attempt that
failed part way never became visible (Spark's commit protocol), and a
finished one that is repeated holds the same triples, which the distinct
union of all folders counts once.  Nothing is lost, nothing counts twice,
and no earlier output is deleted.  The job is stateless, so late or
redelivered changes need no watermark; they add the triples they describe.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.functions.terms import TRIPLE_COLUMNS
from graphloom.plans.dcat import dcat_graph
from graphloom.session import fresh_dir
from graphloom.sinks.rdf import write_ntriples
from graphloom.sources.documents import read_rdf

# An example window (the first half of 2024); the registered query leaves both bounds open.
WINDOW_SINCE = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
WINDOW_UNTIL = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)

# Changes of one micro-batch when a whole feed is exported: enough to keep a cluster busy.
BATCH_BYTES = 256 << 20


def change_feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int = 1, recursive: bool = False,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a change-feed folder, oldest first.

    ``recursive`` also picks up files in subfolders (one folder per landed
    load, as Spark writers make them).  ``max_bytes_per_trigger`` sizes the
    micro-batches by bytes, not by files.
    """
    def reader(r):
        r = r.option("pathGlobFilter", pattern)
        return r.option("recursiveFileLookup", "true") if recursive else r

    schema = reader(spark.read).parquet(folder).schema
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader(spark.readStream.schema(schema))
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def published_changes(changes: DataFrame, since=None, until=None) -> DataFrame:
    """Upserts in ``[since, until)`` with a name, shaped as records (``resource_id`` as ``id``)."""
    ts = F.col("mg_updatedOn")
    cond = (F.col("change_type") == "upsert") & F.col("name").isNotNull()
    if since is not None:
        cond = cond & (ts >= F.lit(since))
    if until is not None:
        cond = cond & (ts < F.lit(until))
    return changes.where(cond).select(
        F.col("resource_id").alias("id"), "name", "description", "website"
    )


def start_incremental_export(changes: DataFrame, out_dir: str, checkpoint_dir: str, since=None, until=None,
                             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; every micro-batch writes its DCAT triples to ``out_dir/batch=<id>``."""
    records = published_changes(changes, since, until)

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        write_ntriples(dcat_graph(batch), f"{out_dir.rstrip('/')}/batch={batch_id}/attempt={attempt}")

    writer = records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_triples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct union of all batch folders' triples."""
    return read_rdf(spark, out_dir, "ntriples").select(*TRIPLE_COLUMNS)


def stream_incremental_export(spark: SparkSession, tables_dir: str, since=None, until=None,
                              out_dir: str | None = None) -> DataFrame:
    """Run the incremental export over the whole change feed now; return all published triples.

    ``since`` and ``until`` bound the change times; left as None they are open.
    """
    base = out_dir or fresh_dir(spark, "incremental-export")
    # The feed may be one file or, as any large table, a folder of part files.
    # A stream takes a plain path for a folder, but a glob matches either.
    changes = change_feed_stream(spark, f"{tables_dir.rstrip('/')}/resource_updates.parque[t]", max_bytes_per_trigger=BATCH_BYTES)
    query = start_incremental_export(changes, f"{base}/batches", f"{base}/checkpoint", since, until)
    query.awaitTermination()
    return published_triples(spark, f"{base}/batches")


# Reference SQL (DuckDB): the DCAT graph of the named upserts, open or windowed.
def _incremental_sql(since=None, until=None) -> str:
    from graphloom.plans.dcat import DCAT_GRAPH_SQL

    cond = "change_type = 'upsert' AND name IS NOT NULL"
    if since is not None:
        cond += f" AND mg_updatedOn >= TIMESTAMPTZ '{since.strftime('%Y-%m-%d %H:%M:%S+00')}'"
    if until is not None:
        cond += f" AND mg_updatedOn < TIMESTAMPTZ '{until.strftime('%Y-%m-%d %H:%M:%S+00')}'"
    changes = f"(SELECT resource_id AS id, name, description, website FROM resource_updates WHERE {cond}) AS changes"
    return DCAT_GRAPH_SQL.replace("FROM resources", f"FROM {changes}")


INCREMENTAL_EXPORT_SQL = _incremental_sql()
INCREMENTAL_EXPORT_IN_WINDOW_SQL = _incremental_sql(WINDOW_SINCE, WINDOW_UNTIL)
