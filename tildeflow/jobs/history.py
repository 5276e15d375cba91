"""Jobs comparing consecutive extract releases and maintaining merged histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.jobs.conformed import Conformed
from tildeflow.operators import history as H
from tildeflow.session import new_work_dir
from tildeflow.sources import tables


def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RELEASES)


def release_product_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed or with changed status between consecutive extract releases."""
    return H.release_product_diff(_releases(spark, data_dir), Conformed.load(spark, data_dir).products)


def product_uuid_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new identifiers of products whose status changed between consecutive extract releases."""
    return H.product_uuid_lineage(_releases(spark, data_dir), Conformed.load(spark, data_dir).products)


def _extract_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _releases(spark, data_dir).filter(F.col("delivery") == H.EXTRACT)


PRODUCT_HISTORY_KEY = ("registry", "product_uuid")


def product_history(spark: SparkSession, root: str) -> H.ReleaseHistory:
    """A product history stored under ``root``."""
    return H.ReleaseHistory(spark, root, PRODUCT_HISTORY_KEY, extra=("source_id",))


def product_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    products = Conformed.load(spark, data_dir).products.select("release_id", "product_uuid", "source_id")
    return H.history_rows(products, _extract_releases(spark, data_dir), PRODUCT_HISTORY_KEY, extra=("source_id",))


def product_history_table(history: H.ReleaseHistory) -> DataFrame:
    """The merged product history with its current flag."""
    latest = H.latest_merged(history)
    return history.current().join(latest, "registry").select(
        "registry",
        "product_uuid",
        "source_id",
        F.col("first.release_id").alias("first_release_id"),
        F.col("last.release_id").alias("last_release_id"),
        "release_count",
        (F.col("last.release_id") == F.col("latest_id")).alias("is_current"),
    )


def product_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract release, in publication order, into a stored product history."""
    history = product_history(spark, new_work_dir(spark, "product-history"))
    H.merge_rounds(history, product_history_rows(spark, data_dir), _extract_releases(spark, data_dir))
    return product_history_table(history)


PATENT_HISTORY_KEY = ("registry", "application_number", "product_number", "patent_number")


def patent_history(spark: SparkSession, root: str) -> H.ReleaseHistory:
    """A patent-listing history stored under ``root``."""
    return H.ReleaseHistory(spark, root, PATENT_HISTORY_KEY)


def patent_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    patents = Conformed.load(spark, data_dir).patents.filter(F.col("product_number").isNotNull())
    return H.history_rows(
        patents,
        _extract_releases(spark, data_dir),
        PATENT_HISTORY_KEY,
        last_fields=[("last_expiry_date", F.max("patent_expiry_date"))],
    )


def patent_history_table(history: H.ReleaseHistory) -> DataFrame:
    return history.current().select(
        *PATENT_HISTORY_KEY,
        F.col("first.release_id").alias("first_release_id"),
        F.col("last.release_id").alias("last_release_id"),
        "release_count",
        F.col("last.last_expiry_date").alias("last_expiry_date"),
    )


def patent_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract release, in publication order, into a stored patent-listing history."""
    history = patent_history(spark, new_work_dir(spark, "patent-history"))
    H.merge_rounds(history, patent_history_rows(spark, data_dir), _extract_releases(spark, data_dir))
    return patent_history_table(history)
