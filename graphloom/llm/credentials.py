"""Find credentials in text, linking weak parts that only matter together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import read_table, saved

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Strong findings stand alone. Runs shorter than the minimum never match.
STRONG = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
}
# Weak parts of a credential: each is common in harmless text by itself.
WEAK = {
    "identifier": r"(?i)(?<![a-z0-9])(?:client|account|app|user|access_?key)[_-]?id[\"']?\x20*[:=]\x20*[\"']?[a-z0-9._@-]{6,}",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}={0,2}",
    "endpoint": r"(?i)(?<![a-z0-9])(?:https?|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]+",
}
KINDS = [*STRONG, *WEAK]
# The part of a credential that each kind can play.
PART = {"assign": "secret", "hex": "secret", "access": "identifier", "identifier": "identifier", "key": "secret", "endpoint": "endpoint"}
SPAN = "array<struct<start:int,kind:int,end:int>>"
# Characters in each of the blocks that a text is cut from when it is masked.
BLOCK = 1000


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each item of an array with all items before it.

    Each step joins every item to the one 1, 2, 4, ... places before, so an
    array of n items takes log n passes.
    """
    steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    distances = F.slice(F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.pow(2, i).cast("int")), 1, steps)

    def join(done: Column, distance: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i < distance, x).otherwise(combine(x, F.get(done, i - distance))))

    return F.aggregate(distances, values, join)


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    Splitting at the pattern gives the gaps between matches and extracting it
    gives the matches, so running sums of their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        found,
        lambda gap, value: F.struct(
            (F.length(gap) + F.length(value)).alias("end"),
            F.length(value).alias("length"),
            (F.length(F.regexp_extract(value, pattern, 1)) >= 8 if kind == "assign" else F.lit(True)).alias("kept"),
        ),
    )
    placed = running(
        lengths, lambda x, before: F.struct((x["end"] + before["end"]).alias("end"), x["length"], x["kept"])
    )
    spans = F.transform(
        F.filter(placed, lambda x: x["kept"]),
        lambda x: F.struct(
            (x["end"] - x["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")
        ),
    )
    return F.when(F.size(found) > 0, spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def all_spans(text: Column, patterns: dict[str, str]) -> Column:
    return F.concat(*[pattern_spans(text, kind, pattern) for kind, pattern in patterns.items()])


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Keep the weak parts whose complements lie within ``scope`` characters.

    ``parts`` has ``text_key``, ``start``, ``kind`` and ``end``.  Identifiers
    need a secret nearby, keys need an identifier, endpoints need both.  The
    interval join meets on blocks of ``scope`` characters.  A weak part is in
    every block from its start to its end, and its complements also in those
    that lie within ``scope`` of them, so parts of any length meet.
    """
    names = F.array(*[F.lit(PART[k]) for k in KINDS])
    parts = parts.withColumn("part", F.element_at(names, F.col("kind") + 1))

    def blocks(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))

    near = parts.select(
        F.col("text_key").alias("k"),
        F.col("start").alias("s"),
        F.col("end").alias("e"),
        F.col("part").alias("other"),
        blocks(F.col("start") - scope, F.col("end") + scope).alias("block"),
    )
    weak = parts.where(F.col("kind") >= len(STRONG)).select("text_key", "start", "kind", "end", "part")

    def beside(rows: DataFrame, other: str) -> DataFrame:
        close = (F.col("s") <= F.col("end") + scope) & (F.col("start") <= F.col("e") + scope)
        met = rows.withColumn("own_block", blocks(F.col("start"), F.col("end"))).join(
            near.where(F.col("other") == other),
            (F.col("text_key") == F.col("k")) & (F.col("own_block") == F.col("block")) & close,
            "left_semi",
        )
        return met.drop("own_block").distinct()

    identifiers = beside(weak.where("part = 'identifier'"), "secret")
    keys = beside(weak.where("part = 'secret'"), "identifier")
    endpoints = beside(beside(weak.where("part = 'endpoint'"), "secret"), "identifier")
    return identifiers.unionByName(keys).unionByName(endpoints).select("text_key", "start", "kind", "end")


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Add ``credential_spans``: every finding of each whole text, by start and kind.

    Assignments, access keys and long hexadecimal runs are always reported.
    Weak parts are reported only where complementary parts co-occur within
    ``scope`` characters.  Null and empty texts have no spans; repeated rows
    get the same spans each; a column of that name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.withColumn("_weak", all_spans(text, WEAK)).withColumn("_strong", all_spans(text, STRONG))
    several = (
        scanned.where(F.size("_weak") > 0)
        .where(F.size("_weak") + F.size("_strong") > 1)
        .select(F.sha2("text", 256).alias("text_key"), F.concat("_weak", "_strong").alias("_spans"))
        .groupBy("text_key")
        .agg(F.any_value("_spans").alias("_spans"))
    )
    parts = saved(several.select("text_key", F.inline("_spans")), "credential-parts")
    extra = saved(
        linked_parts(parts, scope)
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "kind", "end")).cast(SPAN).alias("_linked")),
        "linked-credentials",
    )
    # Texts without weak parts meet nothing; their own ids spread them over the tasks.
    key = F.when(F.size("_weak") > 0, F.sha2("text", 256)).otherwise(F.xxhash64("doc_id").cast("string"))
    joined = scanned.withColumn("_key", key).join(extra, F.col("_key") == F.col("text_key"), "left")
    spans = F.array_sort(F.concat("_strong", F.coalesce("_linked", F.array().cast(SPAN))))
    return joined.withColumn("credential_spans", spans).drop("_weak", "_strong", "_key", "text_key", "_linked")


def redacted(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every span of ``credential_spans`` in ``text`` by a mark.

    Overlapping spans become one mark.  All other text and all rows stay.
    """
    # A span opens a mark where all earlier ones have ended, and closes it where the next one opens another.
    reach = running(F.transform("credential_spans", lambda s: s["end"]), F.greatest)
    reached = found.withColumn("_reach", reach)
    opens = F.filter(
        F.transform("credential_spans", lambda s, i: F.when((i == 0) | (s["start"] >= F.get("_reach", i - 1)), s["start"])),
        lambda start: start.isNotNull(),
    )
    following = F.transform("credential_spans", lambda s, i: F.get("credential_spans", i + 1)["start"])
    closes = F.filter(
        F.zip_with("_reach", following, lambda end, start: F.when(start.isNull() | (start >= end), end)),
        lambda end: end.isNotNull(),
    )
    # Cutting from short blocks keeps the cost of a piece from growing with the text before it.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def piece(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        return F.when(start >= end, "").otherwise(
            F.array_join(
                F.transform(
                    F.slice("_blocks", first + 1, F.floor((end - 1) / BLOCK).cast("int") - first + 1),
                    lambda block, i: F.substring(
                        block,
                        F.greatest(start - (first + i) * BLOCK, F.lit(0)) + 1,
                        end - F.greatest(start, (first + i) * BLOCK),
                    ),
                ),
                "",
            )
        )

    marked = reached.withColumn("_blocks", F.when(F.size("credential_spans") > 0, blocks))
    pieces = F.zip_with(
        F.concat(F.array(F.lit(0)), closes), F.concat(opens, F.array(F.length("text"))), piece
    )
    text = F.when(F.size("credential_spans") > 0, F.array_join(pieces, mark)).otherwise(F.col("text"))
    return marked.withColumn("text", text).drop("_reach", "_blocks", "credential_spans")


def span_text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def credential_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("credential_spans")
    strong = F.filter(spans, lambda s: s["kind"] < len(STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return find_credentials(docs).select(
        "doc_id", *map(count, STRONG), F.sha2(span_text(strong), 256).alias("base_sha256"), span_text(spans).alias("spans")
    )
