"""Write result tables as CSV and as ``{"rows": [...]}`` JSON documents.

CSV: the header is the sorted column names; data rows are sorted by every
column as text (NULL as ``''``), by code point.  A cell is empty for NULL;
a value holding a comma, a double quote, CR or LF is quoted with inner
quotes doubled; others are written raw; records end with CRLF.  The sort is
Spark's range-partitioned ``orderBy``, so part files in name order are the
table in order, and the header is a row that sorts first, written once.

JSON rows: documents ``{"rows": [...]}`` whose objects have sorted keys and
omit NULL values, about :data:`ROWS_PER_DOCUMENT` rows each unless ``docs``
says how many.  Rows are hashed into the document shards; one window per
shard places the commas, so no document is ever collected into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_RECORD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",\r\n]*+))*+\r\n'
# Records per CSV part file, so a file can be read back whole.
CSV_RECORDS_PER_FILE = 100_000
# Default size of a JSON rows document: the number of documents grows with the rows.
ROWS_PER_DOCUMENT = 100_000


def csv_cell(c: Column) -> Column:
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_lines(rows: DataFrame) -> DataFrame:
    """``(rank, line)``: the header (rank 0) and every row (rank 1), sorted for writing."""
    cols = sorted(rows.columns)
    spark = rows.sparkSession
    header = spark.createDataFrame([(0, ",".join(cols))], "rank int, line string")
    for c in cols:
        header = header.withColumn(f"_k_{c}", F.lit(""))
    body = rows.select(
        F.lit(1).alias("rank"),
        F.concat_ws(",", *[csv_cell(F.col(c)) for c in cols]).alias("line"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_k_{c}") for c in cols],
    )
    keys = ["rank"] + [f"_k_{c}" for c in cols]
    return header.unionByName(body).orderBy(*keys).select("line")


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    csv_lines(rows).write.mode(mode).option("lineSep", "\r\n").option(
        "maxRecordsPerFile", CSV_RECORDS_PER_FILE
    ).text(path)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of every record in a CSV file set, in file-name order.

    A record may hold line breaks inside quotes, so files are read whole and
    cut into records by the CSV grammar; the line numbers continue across
    files through a running sum of per-file counts (one small row per file,
    joined back without a hint: adaptive execution broadcasts it when its
    measured size allows).
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
        .select("path", F.decode("content", "UTF-8").alias("text"))
    )
    recs = files.select("path", F.regexp_extract_all("text", F.lit(CSV_RECORD), 0).alias("recs"))
    counts = recs.select("path", F.size("recs").alias("n"))
    offsets = counts.select(
        "path",
        (F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    ).fillna(0, ["before"])
    return (
        recs.join(offsets, "path")
        .select("before", F.posexplode("recs").alias("pos", "rec"))
        .select(
            (F.col("before") + F.col("pos") + 1).cast("long").alias("line_no"),
            F.regexp_replace("rec", r"\r\n$", "").alias("line"),
        )
    )


def json_rows_lines(rows: DataFrame, docs: int | None = None) -> DataFrame:
    """``(shard, line)`` rows; one shard's lines in order are one ``{"rows": [...]}`` document."""
    cols = sorted(rows.columns)
    n = docs or max(1, -(-rows.count() // ROWS_PER_DOCUMENT))
    obj = F.to_json(F.struct(*[F.col(c) for c in cols]))
    t = rows.select(obj.alias("obj")).withColumn("shard", F.pmod(F.xxhash64("obj"), F.lit(n)))
    w = Window.partitionBy("shard").orderBy("obj")
    t = t.select("shard", "obj", F.row_number().over(w).alias("_rn"), F.lead("obj").over(w).alias("_next"))
    line = F.concat(
        F.when(F.col("_rn") == 1, F.lit('{"rows": [\n')).otherwise(F.lit("")),
        F.col("obj"),
        F.when(F.col("_next").isNull(), F.lit("\n]}")).otherwise(F.lit(",")),
    )
    return t.select("shard", line.alias("line"))


def write_json_rows(rows: DataFrame, path: str, docs: int | None = None, mode: str = "errorifexists") -> None:
    json_rows_lines(rows, docs).write.mode(mode).partitionBy("shard").text(path)


def read_json_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every object of the ``{"rows": [...]}`` documents under ``path``."""
    docs = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
        .load(path).select(F.decode("content", "UTF-8").alias("text"))
    )
    parsed = docs.select(F.from_json("text", T.StructType([T.StructField("rows", T.ArrayType(schema))])).alias("d"))
    return parsed.select(F.inline("d.rows"))
