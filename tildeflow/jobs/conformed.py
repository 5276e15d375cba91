"""Jobs over field-level extracts: conformed tables, contracts and the enriched view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.functions.dates import parse_listing_date
from tildeflow.functions.identity import product_uuid
from tildeflow.operators import conform, contracts, enrich
from tildeflow.sources import tables


@dataclass(frozen=True)
class Extracts:
    """The three extract tables of a data folder, raw."""

    products: DataFrame
    patents: DataFrame
    exclusivity: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Extracts:
        return cls(
            tables.read_table(spark, data_dir, tables.PRODUCT_ENTRIES),
            tables.read_table(spark, data_dir, tables.PATENT_ENTRIES),
            tables.read_table(spark, data_dir, tables.EXCLUSIVITY_ENTRIES),
        )


@dataclass(frozen=True)
class Conformed:
    """Conformed products, patents and exclusivities of the extracts."""

    products: DataFrame
    patents: DataFrame
    exclusivity: DataFrame

    @classmethod
    def from_extracts(cls, extracts: Extracts) -> Conformed:
        return cls(
            conform.products_from_entries(extracts.products),
            conform.patents_from_entries(extracts.patents),
            conform.exclusivity_from_entries(extracts.exclusivity),
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Conformed:
        return cls.from_extracts(Extracts.load(spark, data_dir))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product records of every extract row with a usable key."""
    return Conformed.load(spark, data_dir).products


def silver_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed patent records of every extract row with application and patent number."""
    return Conformed.load(spark, data_dir).patents


def silver_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exclusivity records of every extract row with application number and code."""
    return Conformed.load(spark, data_dir).exclusivity


def parse_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing date text of the extracts next to its parsed date (or null)."""
    ex = Extracts.load(spark, data_dir)
    lineage = ("release_id", "source_file", "line_no")

    def fields(df: DataFrame, table_name: str, names: tuple[str, ...]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("raw")) for n in names])
        return df.select(F.lit(table_name).alias("table_name"), *lineage, F.inline(pairs))

    raw = (
        fields(ex.products, tables.PRODUCT_ENTRIES, ("approval_date",))
        .unionByName(fields(ex.patents, tables.PATENT_ENTRIES, ("patent_expire_date_text", "submission_date")))
        .unionByName(fields(ex.exclusivity, tables.EXCLUSIVITY_ENTRIES, ("exclusivity_date",)))
    )
    return raw.withColumn("parsed", parse_listing_date("raw"))


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per natural key with its identifier and how many product rows carry it."""
    products = Conformed.load(spark, data_dir).products
    counted = products.groupBy("source_id").agg(F.count(F.lit(1)).alias("product_rows"))
    return counted.select("source_id", product_uuid(F.col("source_id")).alias("product_uuid"), "product_rows")


def product_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product rows dropped for a missing application, product or status."""
    return conform.product_key_rejects(Extracts.load(spark, data_dir).products)


def patent_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patent rows dropped for a missing application or patent number."""
    return conform.patent_key_rejects(Extracts.load(spark, data_dir).patents)


def exclusivity_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract exclusivity rows dropped for a missing application number or code."""
    return conform.exclusivity_key_rejects(Extracts.load(spark, data_dir).exclusivity)


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed products that are not discontinued."""
    return conform.active_products(Conformed.load(spark, data_dir).products)


def silver_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of all three tables that break their typed-record contract."""
    c = Conformed.load(spark, data_dir)
    return contracts.silver_violations(c.products, c.patents, c.exclusivity, conform.ENTRY_LINEAGE)


def gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products with every patent and exclusivity of their release."""
    c = Conformed.load(spark, data_dir)
    return enrich.enrich(c.products, c.patents, c.exclusivity)


def gold_with_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view including discontinued products."""
    c = Conformed.load(spark, data_dir)
    return enrich.enrich(c.products, c.patents, c.exclusivity, include_discontinued=True)


def join_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products with every patent listed for them in the same release."""
    c = Conformed.load(spark, data_dir)
    return enrich.attach_patents(conform.active_products(c.products), c.patents)


def gold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows missing a required product field or search text."""
    return contracts.gold_violations(gold_view(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, table and set of missing required fields: how many conformed rows break the contract so."""
    breaches = silver_violations(spark, data_dir)
    return breaches.groupBy("release_id", "table_name", "violations").agg(F.count(F.lit(1)).alias("rows"))
