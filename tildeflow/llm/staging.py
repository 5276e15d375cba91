"""Intermediate tables that several steps read, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.session import new_work_dir


# Rows of a table of ids that every executor can hold: 64 MB for one number each, 300 MB for a digest and a number.
HELD_ROWS = 4_000_000


# Options for tables of long values: about 0.6 of the default's size, for some more CPU time.
DENSE = {
    "compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}


def stage(df: DataFrame, purpose: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir``, with ``options`` of the writer, and read it back.

    The result has no lineage to the steps before it, so a lost executor costs a reread, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from one batch of texts stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def held_ids(ids: DataFrame, purpose: str) -> DataFrame:
    """A stored narrow table of ids, keys or digests to join a large table with.

    Up to ``HELD_ROWS`` rows go to every executor, so that the large table stays where it is; more are joined by shuffle.
    """
    ids = stage(ids, purpose)
    return F.broadcast(ids) if ids.count() <= HELD_ROWS else ids
