"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.speculation": "false",
    # Bound the Arrow batches that carry whole RDF documents to the parsers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineage and stage their outputs there, so every executor
    can read what another one wrote and a lost executor costs no data.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and _is_local(spark):
        # In local mode every executor thread shares this machine's disk, so a
        # new local folder is a shared folder; a cluster must name its own.
        path = tempfile.mkdtemp(prefix="graphloom-")
        try:
            spark.conf.set("spark.checkpoint.dir", path)
        except Exception:
            # Some deployments refuse core settings at run time; the
            # SparkContext's checkpoint folder then carries the choice.
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return str(spark.conf.get("spark.master", "")).startswith("local")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/graphloom/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running, and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """Checkpoint one side of a join, and broadcast it only if it has at most ``limit`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
