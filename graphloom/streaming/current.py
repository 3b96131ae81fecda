"""Keep a record table current from its change feed, as a Structured Streaming job.

Every micro-batch adds one row per changed record to a log: the batch's
winning change.  The current table is the start table with the winning change
of the whole log applied, so it is complete after every batch, whatever the
order in which changes arrive.  A batch writes only what changed, never the
table, and the log needs no state store: the latest of the batches' winners is
the winner of all changes.  The log folds itself into snapshots, so reading it
costs as much as the table, however long the feed has run.

A restart repeats an unfinished batch over the same rows, in a folder of its
own.  Repeated changes cannot win twice, so nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from graphloom.operators.records import apply_changes
from graphloom.session import fresh_dir, read_table
from graphloom.streaming.changelog import ChangeLog
from graphloom.streaming.incremental import change_feed_stream


def start_change_log(changes: DataFrame, log_dir: str, checkpoint_dir: str, compact_every: int = 20) -> StreamingQuery:
    """Log the winning changes of all rows that have arrived, batch by batch, then stop.

    Every ``compact_every`` batches the log is folded into a snapshot.
    """
    log = ChangeLog(changes.sparkSession, log_dir, changes.schema, compact_every=compact_every)
    log.start()
    writer = changes.writeStream.foreachBatch(log.add).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def current_records(target: DataFrame, log_dir: str) -> DataFrame:
    """``target`` with every logged change applied: one row per id."""
    # Every log has the empty first entry, which tells the columns of its changes.
    schema = target.sparkSession.read.parquet(f"{log_dir}/changes/since=-1/start").schema
    return apply_changes(target, ChangeLog(target.sparkSession, log_dir, schema).changes(), columns=target.columns)


def stream_apply_record_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the whole change feed into the log now; return the current catalogue table."""
    base = out_dir or fresh_dir(spark, "current-records")
    # A glob matches a feed that is one file as well as a folder of part files.
    feed = change_feed_stream(spark, f"{tables_dir.rstrip('/')}/resource_updates.parque[t]")
    query = start_change_log(feed.drop("received_at", "keywords"), f"{base}/log", f"{base}/checkpoint")
    query.awaitTermination()
    return current_records(read_table(spark, tables_dir, "catalog_rows"), f"{base}/log")
