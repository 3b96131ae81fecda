"""Records inside saved API responses of the form ``{"data": {<root>: [record, ...]}}``.

Each page body is parsed once into a VARIANT in the JVM; the record list is
exploded with its positions and each wanted field is read with a typed
``try_variant_get``, so a number id becomes its decimal text and a bad time
becomes NULL instead of failing the job.  Pages whose body is not JSON, has
no ``data.<root>`` or holds something other than a list are reported by
:func:`envelope_problems` instead of silently giving nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "Resources"
RECORD_FIELDS = ("id", "name", "description", "website", "contactEmail")
TIME_FIELD = "mg_updatedOn"


def _root(body: Column, root_key: str) -> Column:
    return F.try_variant_get(F.try_parse_json(body), f"$.data.{root_key}", "variant")


def envelope_records(pages: DataFrame, *, body: str = "body", key: str = "page_id", root_key: str = DEFAULT_ROOT,
                     fields: tuple[str, ...] = RECORD_FIELDS, time_field: str | None = TIME_FIELD,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object in ``data.<root>`` of each page: page key, 0-based position and fields as text.

    A NULL root gives no rows.  Items that are not objects are skipped.
    ``keep`` names page columns (such as the fetch time) carried onto every record.
    """
    items = pages.select(
        F.col(key),
        *[F.col(c) for c in keep],
        F.posexplode(F.try_variant_get(_root(F.col(body), root_key), "$", "array<variant>")).alias("position", "it"),
    ).where(F.schema_of_variant(F.col("it")).startswith("OBJECT"))
    cols = [F.try_variant_get(F.col("it"), f"$.{f}", "string").alias(f) for f in fields]
    if time_field:
        cols.append(
            F.try_to_timestamp(F.try_variant_get(F.col("it"), f"$.{time_field}", "string")).alias(time_field)
        )
    return items.select(F.col(key), F.col("position").cast("int"), *cols, *[F.col(c) for c in keep])


def envelope_problems(pages: DataFrame, *, body: str = "body", key: str = "page_id",
                      root_key: str = DEFAULT_ROOT) -> DataFrame:
    """Pages that hold no record list: (page key, reason).

    Reasons: ``not json``, ``errors`` (an error body), ``no root`` (no
    ``data.<root>``) and ``not a list``.  A NULL root is a valid empty page.
    """
    v = F.try_parse_json(F.col(body))
    root = _root(F.col(body), root_key)
    kind = F.schema_of_variant(root)
    reason = (
        F.when(v.isNull(), F.lit("not json"))
        .when(F.try_variant_get(v, "$.errors", "variant").isNotNull() & root.isNull(), F.lit("errors"))
        .when(root.isNull(), F.lit("no root"))
        .when(F.is_variant_null(root), F.lit(None))
        .when(~kind.startswith("ARRAY"), F.lit("not a list"))
    )
    return pages.select(F.col(key), reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_records(records: DataFrame, *, key: str = "page_id", fetched: str = "fetched_at",
                   id_field: str = "id") -> DataFrame:
    """One current copy per record id, from the latest fetched page (ties: larger page, then position).

    Records without a usable id are left out.  The pick is a partial
    aggregate (``max`` of a struct), so a page refetched many times costs
    one candidate per task, not a group holding every copy.
    """
    fields = [c for c in records.columns if c not in (key, "position", fetched)]
    with_time = records.where(
        F.col(id_field).isNotNull() & (F.col(id_field) != "")
    )
    best = F.max(F.struct(F.col(fetched).alias("_f"), F.col(key).alias("_p"), F.col("position").alias("_i"),
                          *[F.col(c) for c in fields if c != id_field]))
    out = with_time.groupBy(id_field).agg(best.alias("w"))
    return out.select(id_field, *[F.col("w").getField(c).alias(c) for c in fields if c != id_field])
