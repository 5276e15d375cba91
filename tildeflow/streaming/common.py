"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over Parquet drops matching ``landing_dir`` (a folder or a glob), oldest first.

    A batch takes all files that wait, or at most ``files_per_batch``.  Each batch also goes over results stored before it,
    so a limit makes the time to catch up grow with the square of the number of files.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's rows under its id; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_available(
    stream: DataFrame,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_dir: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", output_dir)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All stored micro-batches of a ``foreachBatch`` sink (the batch id column dropped)."""
    return spark.read.schema(schema).parquet(root)
