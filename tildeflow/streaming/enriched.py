"""Continuous upkeep of the enriched view while product, patent and exclusivity rows arrive.

The three extract tables are read as one stream.  Each micro-batch stores its conformed rows under its batch id, then
the enriched snapshots of the releases it brought rows for are built anew from all rows stored so far and replaced; other
releases are not touched.  So a patent finds its product whichever of them arrives first, nothing is dropped for being
late, and rows that were padded with nulls for lack of a match go when the match arrives.

A batch that is run again after a failure replaces its own rows and the same snapshots, so the result depends neither on
restarts nor on how the rows are cut into batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tildeflow.operators import conform, enrich
from tildeflow.plans import storage
from tildeflow.streaming import common

PRODUCTS, PATENTS, EXCLUSIVITY = "products", "patents", "exclusivity"
CONFORM = {
    PRODUCTS: lambda entries: conform.conform_products(entries, ["release_id"], conform.entry_status()),
    PATENTS: lambda entries: conform.conform_patents(entries, ["release_id"]),
    EXCLUSIVITY: lambda entries: conform.conform_exclusivity(entries, ["release_id"]),
}


class EnrichedViewStream:
    """One continuous enriched view, stored under ``root``.

    ``schemas`` gives the schema of the arriving rows for each of ``PRODUCTS``, ``PATENTS`` and ``EXCLUSIVITY``.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas
        empty = {kind: rows(spark.createDataFrame([], schemas[kind])) for kind, rows in CONFORM.items()}
        self.columns = {kind: df.columns for kind, df in empty.items()}
        self.row_schema = self._together(empty).schema
        self.view_schema = enrich.enrich(*empty.values()).schema

    @property
    def rows_dir(self) -> str:
        return f"{self.root}/rows"

    @property
    def view_dir(self) -> str:
        return f"{self.root}/view"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    @staticmethod
    def _together(conformed: Mapping[str, DataFrame]) -> DataFrame:
        """Rows of all three kinds in one table, each with the columns of its kind filled."""
        products, patents, exclusivity = (df.withColumn("kind", F.lit(kind)) for kind, df in conformed.items())
        both = products.unionByName(patents, allowMissingColumns=True)
        return both.unionByName(exclusivity, allowMissingColumns=True)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, self.rows_dir, batch_id)
        stored = common.read_batches(self.spark, self.rows_dir, self.row_schema)
        arrived = self.spark.read.schema(self.row_schema).parquet(common.batch_path(self.rows_dir, batch_id))
        releases = storage.stage(arrived.select("release_id").distinct(), "renewed-releases")
        rows = stored.join(releases, "release_id", "left_semi")
        kinds = [rows.filter(F.col("kind") == kind).select(*self.columns[kind]) for kind in CONFORM]
        storage.replace_snapshots(enrich.enrich(*kinds), self.view_dir, releases)

    def run(self, landing: Mapping[str, str], files_per_batch: int | None = None) -> None:
        """Take every file of the three ``landing`` folders that was not taken before, then stop."""
        arriving = {
            kind: rows(common.read_landing(self.spark, landing[kind], self.schemas[kind], files_per_batch))
            for kind, rows in CONFORM.items()
        }
        common.run_available(self._together(arriving), self.checkpoint_dir, sink=self.process_batch)

    def table(self) -> DataFrame:
        """The enriched view of everything that has arrived."""
        return storage.read_snapshots(self.spark, self.view_dir, self.view_schema)
