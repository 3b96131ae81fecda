"""A log of record changes that stays as cheap to read as the table it describes.

Batches add their winning changes to the log. Every few batches the log is
folded into a snapshot: the winning change of each record so far. Snapshots lie
in buckets by record id, and only buckets with new changes are written anew. A
manifest then names the current folder of every bucket. Readers take the latest
manifest's snapshot and the changes logged since, never the whole history.

The manifest appears last and whole, so a stop at any point leaves the state
before or after. Repeated batches add changes that cannot win twice. Older
folders are left for the owner of the storage to expire.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.operators.records import latest_changes

MANIFEST = "bucket int, path string"


@dataclass
class ChangeLog:
    """The log in one folder; ``schema`` is that of the changes."""

    spark: SparkSession
    folder: str
    schema: StructType
    buckets: int = 32
    compact_every: int = 20
    key: str = "resource_id"

    def start(self) -> None:
        """Create what readers need before the first change arrives."""
        self.spark.createDataFrame([], MANIFEST).write.mode("ignore").json(f"{self.folder}/manifests/upto=-1")
        self._open(-1)
        self.upto = self.latest()

    def _open(self, upto: int) -> None:
        """An empty first entry for the changes that follow a snapshot."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.folder}/changes/since={upto}/start")

    def latest(self) -> int:
        """The last batch that the current snapshot holds; -1 before the first snapshot."""
        # Only the names of the manifests are needed; the first one is an empty table.
        manifests = self.spark.read.schema(MANIFEST + ", upto int").json(f"{self.folder}/manifests")
        return manifests.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def manifest(self, upto: int) -> dict[int, str]:
        """The folder of every bucket that holds changes; at most ``buckets`` rows."""
        rows = self.spark.read.schema(MANIFEST).json(f"{self.folder}/manifests/upto={upto}").collect()
        return {r.bucket: r.path for r in rows}

    def since(self, upto: int) -> DataFrame:
        """The changes logged after a snapshot."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self.folder}/changes/since={upto}")

    def snapshot(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Log the winning changes of a batch, and fold the log into a snapshot when it is due."""
        wins = latest_changes(batch, key=self.key).select(*self.schema.names)
        wins.write.parquet(f"{self.folder}/changes/since={self.upto}/batch={batch_id}/{uuid.uuid4().hex}")
        if batch_id - self.upto >= self.compact_every:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Write the buckets that have new changes anew, then the manifest that names all buckets."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        logged = self.since(self.upto)
        touched = {r[0] for r in logged.select(bucket).distinct().collect()}
        held = self.manifest(self.upto)
        before = self.snapshot([path for b, path in held.items() if b in touched])
        wins = latest_changes(before.unionByName(logged), key=self.key).select(*self.schema.names)
        folder = f"{self.folder}/snapshots/{batch_id}-{uuid.uuid4().hex}"
        wins.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        self._open(batch_id)
        held |= {b: f"{folder}/bucket={b}" for b in touched}
        rows = self.spark.createDataFrame(sorted(held.items()), MANIFEST)
        rows.coalesce(1).write.mode("ignore").json(f"{self.folder}/manifests/upto={batch_id}")
        self.upto = batch_id

    def changes(self) -> DataFrame:
        """The changes that matter now: the snapshot's, and those logged since."""
        upto = self.latest()
        return self.snapshot(list(self.manifest(upto).values())).unionByName(self.since(upto))
