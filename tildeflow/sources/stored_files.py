"""Landed files read from storage by path: folders of release archives, and single files too large for one task.

A file of lines is split by Spark's text reader, so many tasks read it.  The start of its block tells where a line comes
from; counting lines per block gives every line its number in the whole file, and no line is sorted or shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tildeflow.plans import storage

BYTE_ORDER_MARK = "\ufeff"
READ_TOGETHER = 8 << 20
# Where the path of a stored archive names its release and itself.
ARCHIVE_PATH = r"release_id=(\d+)/archive_id=(\d+)"


def stored_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives below ``folder`` as archive_id, release_id, path and payload; a folder that does not exist is an error.

    Paths hold ``release_id=<number>/archive_id=<number>``; other files are left out.  Bytes are read only if used.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    release, archive = (F.regexp_extract("path", ARCHIVE_PATH, n) for n in (1, 2))
    return files.filter(F.col("path").rlike(ARCHIVE_PATH)).select(
        archive.cast("long").alias("archive_id"), release.cast("long").alias("release_id"), "path", F.col("content").alias("payload")
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            digest, start = hashlib.md5(), b""
            with system.open_input_stream(name) as file:
                while part := file.read(READ_TOGETHER):
                    start = start or part[:3]
                    digest.update(part)
            found = {"source_hash": [digest.hexdigest()], "marked": [start == BYTE_ORDER_MARK.encode()]}
            yield pa.RecordBatch.from_pydict(found)


def digest(spark: SparkSession, path: str) -> tuple[str, bool]:
    """MD5 of a file's bytes, and whether it starts with a byte-order mark.

    One task reads the file from end to end, a few megabytes at a time, as the digest demands.
    """
    row = spark.createDataFrame([(path,)], "path string").mapInArrow(_digest, "source_hash string, marked boolean").first()
    return row["source_hash"], row["marked"]


def numbered_lines(spark: SparkSession, path: str, marked: bool) -> DataFrame:
    """All lines of one text file as line_number (from 1) and line, split at CRLF, CR or LF, damaged bytes replaced.

    The text reader drops a byte-order mark at the start of the file; ``marked`` puts it back.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
        F.make_valid_utf8("value").alias("line"),
    )
    # Stored, as another reading might cut the file in other places.
    lines = storage.stage(lines, "file-lines")
    blocks = lines.groupBy("block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy("block")) - F.col("lines")
    blocks = storage.stage(blocks.select("block", (before - F.col("first") + 1).alias("shift")), "file-blocks")
    number = (F.col("id") + F.col("shift")).alias("line_number")
    mark = F.when(F.lit(marked) & (F.col("line_number") == 1) & ~F.startswith("line", F.lit(BYTE_ORDER_MARK)), BYTE_ORDER_MARK)
    return lines.join(blocks, "block").select(number, "line").select(
        "line_number", F.concat(F.coalesce(mark, F.lit("")), "line").alias("line")
    )
