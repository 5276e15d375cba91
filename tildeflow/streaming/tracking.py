"""Stateful streams: release completeness and first-seen patent listings.

Both keep per-key state in Spark's state store (checkpointed, so it
survives restarts) through a streaming aggregation in update mode; each
micro-batch emits only the keys it changed.  The emitted updates are stored
per batch id; since the aggregates are monotone (a flag that turned on, an
earliest time), the current value of a key is the maximum (or minimum) over
all stored updates.

Patent listings also have a result table of one row per listing, a snapshot
for each registry.  A batch renews the snapshots of the registries it brought
news for, from the stored updates, so running a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tildeflow.functions.text import base_name
from tildeflow.operators import conform
from tildeflow.plans import storage
from tildeflow.sources import landed
from tildeflow.streaming import common

# Names that give a folder release each role: any product file (products.txt
# or, without it, the split files) gives products.
PRODUCT_NAMES = (landed.PRODUCT_FILE, *landed.SPLIT_PRODUCT_FILES)

FLAGS_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("p", T.BooleanType()),
        T.StructField("t", T.BooleanType()),
        T.StructField("e", T.BooleanType()),
    ]
)


class CompletenessStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def updates_dir(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    def run(self, landing_dir: str, schema, files_per_batch: int | None = None) -> None:
        files = common.read_landing(self.spark, landing_dir, schema, files_per_batch)
        name = F.lower(base_name("file_path"))
        flags = (
            files.groupBy("release_id")
            .agg(
                F.max(name.isin(*PRODUCT_NAMES)).alias("p"),
                F.max(name == landed.PATENT_FILE).alias("t"),
                F.max(name == landed.EXCLUSIVITY_FILE).alias("e"),
            )
        )

        def store(batch: DataFrame, batch_id: int) -> None:
            common.write_batch(batch, self.updates_dir, batch_id)

        common.run_available(flags, self.checkpoint_dir, sink=store, output_mode="update")

    def table(self, releases: DataFrame) -> DataFrame:
        """Current status of every folder release, including releases no file has reached."""
        updates = common.read_batches(self.spark, self.updates_dir, FLAGS_SCHEMA)
        state = updates.groupBy("release_id").agg(
            F.max("p").alias("p"), F.max("t").alias("t"), F.max("e").alias("e")
        )
        folder = releases.filter(F.col("delivery") == landed.FOLDER).select("release_id", "delivery")
        joined = folder.join(state, "release_id", "left").select(
            "release_id",
            "delivery",
            F.coalesce("p", F.lit(False)).alias("has_products"),
            F.coalesce("t", F.lit(False)).alias("has_patent"),
            F.coalesce("e", F.lit(False)).alias("has_exclusivity"),
        )
        status = (
            F.when(~F.col("has_products"), F.lit("error"))
            .when(~F.col("has_patent") | ~F.col("has_exclusivity"), F.lit("warning"))
            .otherwise(F.lit("ok"))
        )
        return joined.withColumn("status", status)


PATENT = ["application_number", "product_number", "patent_number"]
LISTING = ["registry", *PATENT]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("application_number", T.StringType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("patent_number", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

FIRST_SEEN_SCHEMA = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in LISTING],
        T.StructField("first_release_id", T.LongType()),
        T.StructField("first_extracted_at", T.TimestampType()),
    ]
)


class PatentListingStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def updates_dir(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def listings_dir(self) -> str:
        return f"{self.root}/listings"

    def renew(self, releases: DataFrame, registries: DataFrame) -> None:
        """Build the stored listings of ``registries`` anew from all updates."""
        updates = common.read_batches(self.spark, self.updates_dir, LISTING_SCHEMA)
        known = releases.select("release_id", "registry").join(registries, "registry", "left_semi")
        first = updates.join(known, "release_id").groupBy(*LISTING).agg(
            F.min(F.struct("extracted_at", "release_id")).alias("first")
        )
        listings = first.select(
            *LISTING,
            F.col("first.release_id").alias("first_release_id"),
            F.col("first.extracted_at").alias("first_extracted_at"),
        )
        storage.replace_snapshots(listings, self.listings_dir, registries, ["registry"])

    def run(self, landing_dir: str, schema, releases: DataFrame, files_per_batch: int | None = None) -> None:
        """Take every drop not taken before, then stop.

        ``releases`` gives the registry of each release.  Rows of a release that is not in it wait in the stored
        updates, and enter the listings with the first batch of their registry, or call of :meth:`renew`, after
        the release has become known.
        """
        entries = common.read_landing(self.spark, landing_dir, schema, files_per_batch)
        conformed = conform.conform_patents(entries, ("release_id", "extracted_at"))
        # The time of the batch tells whether this batch brought the earliest row; only then is it stored.
        first = (
            conformed.filter(F.col("product_number").isNotNull())
            .withColumn("batch", F.current_timestamp())
            .groupBy("release_id", *PATENT)
            .agg(F.min(F.struct("extracted_at", "batch")).alias("first"))
            .filter(F.col("first.batch") == F.current_timestamp())
            .select("release_id", *PATENT, "first.extracted_at")
        )

        def store(batch: DataFrame, batch_id: int) -> None:
            common.write_batch(batch, self.updates_dir, batch_id)
            news = self.spark.read.schema(LISTING_SCHEMA).parquet(common.batch_path(self.updates_dir, batch_id))
            touched = releases.join(news.select("release_id").distinct(), "release_id", "left_semi")
            self.renew(releases, storage.stage(touched.select("registry").distinct(), "renewed-registries"))

        common.run_available(first, self.checkpoint_dir, sink=store, output_mode="update")

    def table(self) -> DataFrame:
        """One row per listing with its earliest extraction time and that row's release."""
        return storage.read_snapshots(self.spark, self.listings_dir, FIRST_SEEN_SCHEMA)
