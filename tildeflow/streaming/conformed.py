"""Continuous conforming of product extract rows.

Conforming is a per-row projection and filter, so the stream needs no state
and no watermark: late rows are conformed like any other.  Spark's file sink
commits each micro-batch exactly once through its own log, so a restarted
job neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tildeflow.operators import conform
from tildeflow.streaming import common


class ConformedProductStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def output_dir(self) -> str:
        return f"{self.root}/products"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    def run(self, landing_dir: str, schema, files_per_batch: int | None = None) -> None:
        stream = common.read_landing(self.spark, landing_dir, schema, files_per_batch)
        common.run_available(conform.products_from_entries(stream), self.checkpoint_dir, output_dir=self.output_dir)

    def table(self, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.output_dir)
