"""Versions of products: the unbroken runs of a registry's releases in which a product kept its details.

The stored table has one row per version.  Merging releases, of any time and in any order, cuts the stored versions where
new releases fall inside them, adds the new releases' products as versions of one release, and joins neighbours that are
equal again.  So the table only depends on which releases were merged.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tildeflow.plans import storage
from tildeflow.session import checkpoint_root

PRODUCT = ("application_number", "product_number")
DETAILS = ("ingredient", "trade_name", "applicant_short", "strength", "te_code", "approval_date", "is_rld", "marketing_status")
VERSION = ("registry", *PRODUCT)


def release_details(products: DataFrame) -> DataFrame:
    """The details of each product in each release: those of its first row, by lower-cased file name and line number."""
    first = F.min_by(F.struct(*DETAILS), F.struct(F.lower("source_file"), "line_number"))
    return products.groupBy("release_id", *PRODUCT).agg(first.alias("details"))


class VersionHistory:
    """A stored version table.  Each merge writes a new one, which counts once the log names it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        checkpoint_root(spark)

    def _current(self) -> tuple[int, str | None]:
        """Number and folder of the table that counts."""
        try:
            log = self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return 0, None
        last = log.orderBy(F.desc("number")).first()
        return last["number"], last["folder"]

    def _read(self, name: str) -> DataFrame | None:
        folder = self._current()[1]
        return None if folder is None else self.spark.read.parquet(f"{folder}/{name}")

    def merge(self, details: DataFrame, releases: DataFrame) -> None:
        """Merge ``releases`` (registry, release_id, published_at) with their ``details``; those merged before are left out."""
        merged, versions = self._read("releases"), self._read("versions")
        releases = releases.select("registry", "release_id", "published_at", F.lit(True).alias("new"))
        if merged is not None:
            known = merged.withColumn("new", F.lit(False))
            releases = releases.join(merged, "release_id", "left_anti").unionByName(known)
        in_order = Window.partitionBy("registry").orderBy("published_at", "release_id")
        old_in_order = Window.partitionBy("registry", "new").orderBy("published_at", "release_id")
        order = releases.withColumn("place", F.row_number().over(in_order))
        # Old releases with no new one between them have the same run.
        order = storage.stage(order.withColumn("run", F.col("place") - F.row_number().over(old_in_order)), "release-order")
        if order.filter("new").isEmpty():
            return
        places = order.select("release_id", "registry", "place")
        rows = details.join(order.filter("new").select("release_id", "registry", "place"), "release_id").select(
            *VERSION, F.col("place").alias("start"), F.col("place").alias("stop"), "details"
        )
        if versions is not None:
            rows = rows.unionByName(self._cut(versions, order))
        number, folder = self._current()[0] + 1, f"{self.root}/{uuid.uuid4().hex}"
        ends = [places.select("registry", F.col("place").alias(end), F.col("release_id").alias(f"{name}_release_id"))
                for end, name in (("start", "first"), ("stop", "last"))]
        joined = self._joined(rows).join(ends[0], ["registry", "start"]).join(ends[1], ["registry", "stop"])
        joined.select(*VERSION, "first_release_id", "last_release_id", "details").write.parquet(f"{folder}/versions")
        order.select("registry", "release_id", "published_at").write.parquet(f"{folder}/releases")
        state = self.spark.createDataFrame([(number, folder)], "number int, folder string")
        storage.append(state, f"{self.root}/log")

    @staticmethod
    def _cut(versions: DataFrame, order: DataFrame) -> DataFrame:
        """Stored versions at their places in the new order, cut where new releases lie inside them."""
        runs = order.filter("not new").groupBy("registry", "run").agg(F.min("place").alias("from"), F.max("place").alias("to"))
        first, last = (order.select(F.col("release_id").alias(f"{end}_release_id"), F.col("place").alias(end)) for end in ("first", "last"))
        placed = versions.join(first, "first_release_id").join(last, "last_release_id").join(runs, "registry")
        return placed.filter("`from` <= last and `to` >= first").select(
            *VERSION, F.greatest("first", "from").alias("start"), F.least("last", "to").alias("stop"), "details"
        )

    @staticmethod
    def _joined(rows: DataFrame) -> DataFrame:
        """Versions that follow each other without a gap and have equal details become one."""
        by_time = Window.partitionBy(*VERSION).orderBy("start")
        goes_on = (F.lag("stop").over(by_time) == F.col("start") - 1) & (F.lag("details").over(by_time) == F.col("details"))
        rows = rows.withColumn("fresh", F.when(goes_on, 0).otherwise(1))
        return rows.withColumn("version", F.sum("fresh").over(by_time)).groupBy(*VERSION, "version").agg(
            F.min("start").alias("start"), F.max("stop").alias("stop"), F.any_value("details").alias("details")
        )

    def table(self) -> DataFrame:
        """All versions, with ``is_current`` for those that hold in the registry's latest merged release."""
        versions, merged = self._read("versions"), self._read("releases")
        if versions is None:
            raise ValueError("the version table has no merged release yet")
        latest = merged.groupBy("registry").agg(F.max(F.struct("published_at", "release_id"))["release_id"].alias("latest"))
        return versions.join(latest, "registry").select(
            *VERSION, "first_release_id", "last_release_id", (F.col("last_release_id") == F.col("latest")).alias("is_current"), "details.*"
        )
