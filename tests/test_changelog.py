"""The change log: complete after every batch, and cheap to read after many."""

import random

from pyspark.sql import functions as F

from graphloom.operators.records import apply_changes
from graphloom.streaming import current
from graphloom.streaming.changelog import ChangeLog

SCHEMA = "change_id long, resource_id string, change_type string, mg_updatedOn timestamp, name string"


def changes(spark, seed, n=12, keys=30):
    rng = random.Random(seed)
    rows = [(seed * 100 + i, f"k{rng.randrange(keys)}", rng.choice(["upsert", "upsert", "delete"]), rng.randrange(50), f"n{seed}-{i}") for i in range(n)]
    made = spark.createDataFrame(rows, "change_id long, resource_id string, change_type string, day int, name string")
    return made.withColumn("mg_updatedOn", F.timestamp_seconds(F.col("day") * 86400)).select("change_id", "resource_id", "change_type", "mg_updatedOn", "name")


def test_log_equals_all_changes_and_reads_only_the_latest_snapshot(spark, scratch):
    target = spark.createDataFrame([(f"k{i}", "old") for i in range(0, 40, 2)], "id string, name string")
    schema = changes(spark, 0).schema
    seen = spark.createDataFrame([], schema)
    log = ChangeLog(spark, f"{scratch}/log", schema, buckets=4, compact_every=3)
    log.start()
    read = []
    for batch_id in range(8):
        batch = changes(spark, batch_id, n=1 if batch_id > 5 else 12)
        seen = seen.unionByName(batch)
        log.add(batch, batch_id)
        if batch_id in (2, 4):
            # A stop after a batch was logged: it is repeated by a new run.
            log = ChangeLog(spark, f"{scratch}/log", schema, buckets=4, compact_every=3)
            log.start()
            log.add(batch, batch_id)
        got = {tuple(r) for r in current.current_records(target, f"{scratch}/log").collect()}
        assert got == {tuple(r) for r in apply_changes(target, seen, columns=target.columns).collect()}
        read.append(len(ChangeLog(spark, f"{scratch}/log", schema).changes().inputFiles()))
    assert log.latest() == 5 and max(read) <= 20
    held = ChangeLog(spark, f"{scratch}/log", schema).changes()
    assert held.count() <= 30 + 2


def test_only_buckets_with_changes_are_written_again(spark, scratch):
    log = ChangeLog(spark, f"{scratch}/log", changes(spark, 0).schema, buckets=8, compact_every=1)
    log.start()
    log.add(changes(spark, 1, n=60), 0)
    before = log.manifest(log.latest())
    log.add(changes(spark, 2, n=1), 1)
    after = log.manifest(log.latest())
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
