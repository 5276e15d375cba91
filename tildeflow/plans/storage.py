"""Stored layers: append-only raw lines and per-release snapshots.

Raw lines are appended (a second run of the same files stores them again).
Conformed and enriched tables are snapshots per release: writing a release
replaces that release's partition, also when it has no rows any more (dynamic partition overwrite), so
loads of different releases never disturb each other and a rerun of a load
leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tildeflow.session import new_work_dir


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """The one timestamp shared by all rows of a run (UTC, microseconds)."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts


def stage(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written once to a fresh folder of the shared working storage and read back, without its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Marks the one row that stands in every handled snapshot, so that a snapshot
# without rows still replaces the one before it.
HANDLED = "snapshot_handled"


def replace_snapshots(df: DataFrame, path: str, handled: DataFrame, keys: Sequence[str] = ("release_id",)) -> None:
    """Replace the snapshots that ``handled`` lists by their rows in ``df``; others stay as they are.

    ``keys`` name the columns, found in both tables, of which each combination is one snapshot.
    """
    handled = handled.select(*keys).distinct().withColumn(HANDLED, F.lit(True))
    rows = df.withColumn(HANDLED, F.lit(False)).unionByName(handled, allowMissingColumns=True)
    for field in df.schema:
        if field.metadata:
            rows = rows.withMetadata(field.name, field.metadata)
    (
        rows.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all stored snapshots, in the declared schema."""
    stored = spark.read.schema(StructType([*schema, StructField(HANDLED, BooleanType())])).parquet(path)
    return stored.filter(~F.col(HANDLED)).select(*schema.names)


def read_stored(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a stored table back with its columns in declared order.

    With ``schema`` an empty table (a folder without data files) reads as an
    empty DataFrame instead of failing schema inference.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)
