"""Record-level operators: time windows, ordered pages, change feeds and loads.

These work on record tables before (or instead of) the graph: selecting the
records a run exports, applying a change feed to a target table, and loading
cleaned rows into it by id.  Every one is a DataFrame -> DataFrame function;
aggregates are partial (map-side) so one hot id or publisher does not land
whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.session import ensure_checkpoint_dir


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def in_window(ts: Column, since=None, until=None) -> Column | None:
    """``since <= ts < until``; an open bound does not restrict.

    Returns None when both bounds are open, meaning "keep every row" (a
    NULL time then matches too, which it never does against a bound).
    """
    cond = None
    if since is not None:
        cond = ts >= _ts(since)
    if until is not None:
        upper = ts < _ts(until)
        cond = upper if cond is None else cond & upper
    return cond


def updated_window(records: DataFrame, since=None, until=None, column: str = "mg_updatedOn") -> DataFrame:
    """Records whose update time lies in the half-open window [since, until).

    The condition is a plain column comparison, so it reaches a Parquet scan
    as a pushed filter and prunes row groups by their min/max statistics.
    """
    cond = in_window(F.col(column), since, until)
    return records if cond is None else records.where(cond)


def ranked_page(rows: DataFrame, order: list[str], offset: int = 0, limit: int = 0) -> DataFrame:
    """Rows ranked ``offset + 1`` onward in ``order``; at most ``limit`` (<= 0: all).

    With a limit, Spark keeps only the best ``offset + limit`` rows per task
    (a bounded top-k), so only that many rows are ever ranked together.
    Without one, the rows are range-partitioned by the sort key and numbered
    with per-partition offsets, so no single task sees all of them.
    """
    offset = max(int(offset), 0)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    if limit and limit > 0:
        top = rows.orderBy(*ordering).limit(offset + int(limit))
        w = Window.orderBy(*ordering)
        ranked = top.withColumn("rank", F.row_number().over(w).cast("long"))
        return ranked.where(F.col("rank") > offset)
    # Range-partition and sort, then number: the position inside a partition
    # comes from the generated id, and the rows of earlier partitions from a
    # running sum over per-partition counts (one small row per partition).
    # The counts and the rows must come from one sort, since a second one may
    # cut the partitions elsewhere, so the sorted rows are checkpointed.
    cols = rows.columns
    ensure_checkpoint_dir(rows.sparkSession)
    srt = rows.orderBy(*ordering).select(
        *cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    sizes = srt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    starts = sizes.select("_part", "_first", before.alias("_before"))
    rank = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    # One row per partition: adaptive execution broadcasts it once its measured size allows.
    out = srt.join(starts, "_part").select(rank.alias("rank"), *cols)
    return out.where(F.col("rank") > offset)


def latest_changes(changes: DataFrame, key: str = "resource_id", time: str = "mg_updatedOn",
                   tiebreak: str = "change_id") -> DataFrame:
    """The winning change per key: latest ``time``, ties to the larger ``tiebreak``.

    ``max`` over a struct led by (time, tiebreak) is a partial aggregate:
    each task keeps one candidate per key before the shuffle, so a key with
    a third of all changes costs one row per task, not one huge group.
    Redelivered copies are identical, so which copy wins does not matter.
    """
    payload = [c for c in changes.columns if c not in (key,)]
    best = F.max(F.struct(F.col(time).alias("_t"), F.col(tiebreak).alias("_b"), *[F.col(c) for c in payload]))
    return changes.groupBy(key).agg(best.alias("w")).select(key, *[F.col("w").getField(c).alias(c) for c in payload])


def apply_changes(target: DataFrame, changes: DataFrame, *, key: str = "id", change_key: str = "resource_id",
                  kind: str = "change_type", delete_value: str = "delete", columns: list[str] | None = None) -> DataFrame:
    """The target table after its change feed: one row per key.

    A winning delete removes the key; a winning upsert replaces (or adds)
    the row with the change's values, whatever the old row's own time.
    Keys without changes keep their row.  The result depends only on the two
    inputs, so applying the same feed again to the same target gives the
    same table (a restart never double-applies).
    """
    columns = columns or target.columns
    # Two joins use the winning changes; the feed is read once for both.
    ensure_checkpoint_dir(changes.sparkSession)
    win = latest_changes(changes, key=change_key).checkpoint()
    touched = win.select(F.col(change_key).alias(key))
    kept = target.join(touched, key, "left_anti").select(*columns)
    upserts = win.where(F.col(kind) != delete_value).select(
        F.col(change_key).alias(key), *[F.col(c) for c in columns if c != key]
    )
    return kept.unionByName(upserts.select(*columns))


def upsert_by_id(target: DataFrame, new_rows: DataFrame, key: str = "id") -> DataFrame:
    """Insert-or-replace by ``key``: target rows whose key no new row has, plus the new rows.

    Rows equal in all columns count once.  The anti join and the union are
    a pure function of the inputs, so loading the same rows into the result
    again changes nothing.
    """
    cols = target.columns
    fresh = new_rows.select(*cols).dropDuplicates()
    return target.join(fresh.select(key), key, "left_anti").select(*cols).unionByName(fresh)


def insert_conflicts(new_rows: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-NULL keys of ``new_rows`` that already exist in ``target`` (exact match)."""
    ids = new_rows.select(key).where(F.col(key).isNotNull())
    return ids.join(target.select(key), key, "left_semi").distinct()


def child_lists(parents: DataFrame, *, key: str = "id", parent_key: str = "parent_id",
                fields: tuple[str, ...] = ("id", "name"), name: str = "children") -> DataFrame:
    """Each parent row with the sorted list of its direct children (empty when none).

    Children are collected with a partial aggregate per parent key and the
    list is sorted by the child fields in order.
    """
    kids = parents.where(F.col(parent_key).isNotNull()).groupBy(F.col(parent_key).alias("_k")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(name)
    )
    empty = F.array().cast(T.ArrayType(T.StructType([parents.schema[f] for f in fields])))
    out = parents.join(kids, parents[key] == kids["_k"], "left")
    return out.select(*[parents[c] for c in parents.columns if c in (key, *fields)],
                      F.coalesce(F.col(name), empty).alias(name))


def distinct_records(records: DataFrame) -> DataFrame:
    """Records with exact repeats removed, keyed by a hash of the whole row.

    Only the hash and the columns a caller selects afterwards need to travel
    through the shuffle, not every nested column of the record.
    """
    # By default JSON times stop at milliseconds, which would merge different records.
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return records.withColumn("_row", F.sha2(F.to_json(F.struct(*records.columns), exact), 256))


def publisher_summary(records: DataFrame, min_ids: int = 2) -> DataFrame:
    """Per publisher: rows, distinct ids, distinct country codes, participant totals and first start year.

    Exact repeated rows count once.  Publishers with fewer than ``min_ids``
    distinct ids are left out.
    """
    hashed = distinct_records(records).select(
        "_row",
        F.col("publisher.id").alias("publisher_id"),
        "id",
        "numberOfParticipants",
        "startYear",
        F.col("countries"),
    )
    rows = hashed.where(F.col("publisher_id").isNotNull()).dropDuplicates(["_row"])
    base = rows.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sum("numberOfParticipants").cast("long").alias("total_participants"),
        F.avg("numberOfParticipants").cast("double").alias("avg_participants"),
        F.min("startYear").cast("long").alias("min_start_year"),
    )
    codes = (
        rows.select("publisher_id", F.explode("countries").alias("c"))
        .select("publisher_id", F.col("c").getField("code").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("publisher_id")
        .agg(F.count_distinct("code").alias("n_countries"))
    )
    out = base.where(F.col("n_ids") >= min_ids).join(codes, "publisher_id", "left")
    return out.select(
        "publisher_id",
        "n_rows",
        "n_ids",
        F.coalesce(F.col("n_countries"), F.lit(0)).cast("long").alias("n_countries"),
        "total_participants",
        "avg_participants",
        "min_start_year",
    )


def child_counts(parents: DataFrame, children: DataFrame, *, key: str = "id", fk: Column,
                 child_id: Column, name: str = "n_records") -> DataFrame:
    """Per parent key: the number of distinct child ids pointing at it, 0 when none."""
    counts = (
        children.select(fk.alias("_k"), child_id.alias("_c"))
        .where(F.col("_k").isNotNull() & F.col("_c").isNotNull())
        .distinct()
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias(name))
    )
    out = parents.select(key).join(counts, parents[key] == counts["_k"], "left")
    return out.select(parents[key], F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
