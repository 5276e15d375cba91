"""Continuous raw-line ingestion of landed files.

Each micro-batch of arriving files is recorded in a manifest, roles are
resolved against every file of their releases seen so far, and the lines of
the batch's role files are stored with one ingestion time per batch.
Arrivals can only take a role away from an earlier file (a later copy of a
name, or products.txt superseding split product files), never give one.  The
lines of each file are a snapshot of their own, so those of a file that loses
its role are removed without touching others; the stored table equals a batch
ingest of the same files apart from ingestion times.

A batch that is run again after a failure replaces the same snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tildeflow.plans import storage
from tildeflow.sources import landed, raw_lines
from tildeflow.streaming import common

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("readable", T.BooleanType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("source_hash", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)


FILE = ("release_id", "file_id")


class RawLineStream:
    """Folders of one continuous raw-line ingestion."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/manifest"

    @property
    def lines_dir(self) -> str:
        return f"{self.root}/lines"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    def manifest(self) -> DataFrame:
        return common.read_batches(self.spark, self.manifest_dir, MANIFEST_SCHEMA).dropDuplicates(["file_id"])

    def _roles(self, manifest: DataFrame) -> DataFrame:
        files = manifest.select("file_id", "release_id", "file_path")
        resolved = landed.resolve_roles(landed.folder_candidates(files, with_content=False))
        return resolved.select("release_id", F.col("object_id").alias("file_id"), "role")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_ts = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        arrived = batch.select(
            "file_id", "release_id", "file_path", "modified_at", F.col("content").isNotNull().alias("readable")
        )
        common.write_batch(arrived, self.manifest_dir, batch_id)
        seen = storage.stage(
            self.manifest().join(arrived.select("release_id").distinct(), "release_id", "left_semi"), "seen-files"
        )
        roles = storage.stage(self._roles(seen), "stream-roles")
        role_files = batch.join(roles, list(FILE)).select(
            "file_id", "release_id", F.col("file_path").alias("path"), "role", "content"
        )
        lines = raw_lines.raw_lines(role_files, ["file_id", "release_id"], batch_ts)
        before = self._roles(seen.join(arrived.select("file_id"), "file_id", "left_anti"))
        lost = before.join(roles, list(FILE), "left_anti")
        renewed = role_files.select(*FILE).unionByName(lost.select(*FILE))
        storage.replace_snapshots(lines, self.lines_dir, renewed, FILE)
        batch.unpersist()

    def run(self, landing_dir: str, files_per_batch: int | None = 1) -> None:
        """Ingest every drop available in ``landing_dir`` not ingested before, then stop.

        A batch is held with the bytes of its files and does not read lines stored before it, so it takes one drop file.
        """
        stream = common.read_landing(self.spark, landing_dir, FILE_SCHEMA, files_per_batch)
        common.run_available(stream, self.checkpoint_dir, sink=self.process_batch)

    def table(self) -> DataFrame:
        """Raw lines of files that hold a role given everything that has arrived."""
        lines = storage.read_snapshots(self.spark, self.lines_dir, LINE_SCHEMA)
        return lines.select(*raw_lines.RAW_LINE_COLUMNS)

    def unreadable(self) -> DataFrame:
        """Arrived files whose content could not be read, with the role they would hold."""
        manifest = self.manifest()
        return (
            manifest.filter(~F.col("readable"))
            .join(self._roles(manifest), list(FILE), "left")
            .select("file_id", "release_id", "file_path", "role")
        )
