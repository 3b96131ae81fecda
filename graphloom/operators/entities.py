"""Merged subjects: the values all records of one subject hold, per field.

Records that share a subject merge into one node.  Instead of collecting a
subject's values into arrays (one task per subject, unbounded), these helpers
keep values as distinct ``(s, value)`` rows and combine fields by joins on
``s``; subject-level facts ("has any country name") are partial aggregates.
Adaptive skew handling can then split a subject that holds a large share of
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.subjects import record_subject
from graphloom.session import saved

# Records of one task when many jobs read them; a record may state a hundred triples.
RECORDS_PER_TASK = 10_000


def with_subject(records: DataFrame, *, path: str = "resource", id_field: str = "id") -> DataFrame:
    """Records with their subject ``s``; records without a usable id are dropped."""
    s = record_subject(F.col(id_field), path=path)
    return records.withColumn("s", s).where(F.col("s").isNotNull())


def dataset_records(records: DataFrame, *, title: str = "name") -> DataFrame:
    """Records (with ``s``) of subjects that have at least one titled record.

    Every record of such a subject is kept, titled or not, because the
    subject merges them all.
    """
    titled = records.where(F.col(title).isNotNull()).select("s").distinct()
    return records.join(titled, "s", "left_semi")


def kept_by_subject(records: DataFrame) -> DataFrame:
    """Records (with ``s``), written once to the shared folder and dealt out by subject.

    Each job that reads them scans only its own columns, and finds all values
    of a subject in one part, so it combines them without another shuffle.
    The number of parts grows with the records: a task's share, and so its
    memory, stays the same however small the columns are once compressed.
    """
    kept = saved(records, "subject-records")
    cores = records.sparkSession.sparkContext.defaultParallelism
    return kept.repartition(max(cores, -(-kept.count() // RECORDS_PER_TASK)), "s")


def values(records: DataFrame, expr: Column, name: str, *, array: bool = False) -> DataFrame:
    """Distinct non-NULL ``(s, name)`` rows of a scalar or array expression."""
    col = F.explode(expr) if array else expr
    out = records.select("s", col.alias(name))
    return out.where(F.col(name).isNotNull()).distinct()


def subject_flags(records: DataFrame, **flags: Column) -> DataFrame:
    """One row per subject with boolean facts ORed over all its records."""
    return records.groupBy("s").agg(*[F.bool_or(c).alias(n) for n, c in flags.items()])


def first_nonempty(records: DataFrame, sources: list[tuple[Column, bool]], name: str) -> DataFrame:
    """``(s, name)`` from the first source a subject has any value in.

    ``sources`` are (expression, is_array) pairs in priority order.  Later
    sources are used only by subjects with no value at all in earlier ones,
    so sources never mix.
    """
    parts = [values(records, e, name, array=a) for e, a in sources]
    out = parts[0]
    seen = parts[0].select("s").distinct()
    for part in parts[1:]:
        out = out.unionByName(part.join(seen, "s", "left_anti"))
        seen = seen.unionByName(part.select("s")).distinct()
    return out


def combinations(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of two value sets per subject; a side with none is NULL."""
    return left.join(right, "s", "full_outer")


def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of two value sets per subject; both must exist."""
    return left.join(right, "s")
