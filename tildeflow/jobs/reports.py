"""Report jobs over field-level extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tildeflow.jobs.conformed import Conformed, Extracts
from tildeflow.operators import enrich, protection, reports
from tildeflow.operators.profile import field_profile as profile
from tildeflow.sources import tables

# Term used by the packaged product search; callers pass their own.
DEFAULT_SEARCH_TERM = "pril"


def protection_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and marketed product: last patent expiry, last exclusivity end and the later."""
    c = Conformed.load(spark, data_dir)
    return reports.protection_end_dates(c.products, c.patents, c.exclusivity)


def patent_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents expiring in each calendar month, per release."""
    return reports.patent_expiry_calendar(Conformed.load(spark, data_dir).patents)


def unprotected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products with neither a patent nor an exclusivity in their release."""
    c = Conformed.load(spark, data_dir)
    return reports.unprotected_products(c.products, c.patents, c.exclusivity)


def orphan_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent rows whose product is not listed in the same release."""
    c = Conformed.load(spark, data_dir)
    cols = ["release_id", "source_file", "line_no", "application_number", "product_number", "patent_number"]
    return reports.orphans(c.patents, c.products, cols)


def orphan_exclusivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusivity rows whose product is not listed in the same release."""
    c = Conformed.load(spark, data_dir)
    cols = ["release_id", "source_file", "line_no", "application_number", "product_number", "exclusivity_code"]
    return reports.orphans(c.exclusivity, c.products, cols)


def applicant_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and applicant: product rows, products, marketed and patented products."""
    c = Conformed.load(spark, data_dir)
    return reports.applicant_portfolio(c.products, c.patents)


def ingredient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and ingredient (any case): products, applicants and patents."""
    c = Conformed.load(spark, data_dir)
    return reports.ingredient_coverage(c.products, c.patents)


def gold_fanout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, the ten products with the most enriched rows."""
    c = Conformed.load(spark, data_dir)
    return reports.gold_fanout_top(c.products, c.patents, c.exclusivity)


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines repeated within a release file."""
    return reports.duplicate_listing_rows(Extracts.load(spark, data_dir).products)


def declared_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys of the conformed tables held by more than one row of a release."""
    c = Conformed.load(spark, data_dir)
    return reports.declared_key_conflicts(c.products, c.patents, c.exclusivity)


def late_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that arrived after the next release of their registry had landed."""
    ex = Extracts.load(spark, data_dir)
    nexts = reports.next_release(tables.read_table(spark, data_dir, tables.RELEASES))
    return (
        reports.late_rows(ex.products, nexts, tables.PRODUCT_ENTRIES)
        .unionByName(reports.late_rows(ex.patents, nexts, tables.PATENT_ENTRIES))
        .unionByName(reports.late_rows(ex.exclusivity, nexts, tables.EXCLUSIVITY_ENTRIES))
    )


def search_products(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Products whose search text contains ``term``, ignoring case."""
    return reports.search_products(Conformed.load(spark, data_dir).products, term)


def delisted_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delisted patents per release and whether their product is still listed."""
    c = Conformed.load(spark, data_dir)
    return reports.delisted_patents(c.products, c.patents)


def latest_gold_per_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rows of each registry's most recent extract release."""
    latest = reports.latest_extract_release(tables.read_table(spark, data_dir, tables.RELEASES))
    c = Conformed.load(spark, data_dir)
    keep = latest.select("release_id")
    gold = enrich.enrich(
        c.products.join(keep, "release_id", "left_semi"),
        c.patents.join(keep, "release_id", "left_semi"),
        c.exclusivity.join(keep, "release_id", "left_semi"),
    )
    return gold.join(latest, "release_id", "inner").select("registry", *enrich.GOLD_COLUMNS)


def applicant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant short names with several full names per release, and the reverse."""
    return reports.applicant_name_variants(Extracts.load(spark, data_dir).products)


def protection_end_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products whose protection was extended or shortened since the previous extract release."""
    c = Conformed.load(spark, data_dir)
    releases = tables.read_table(spark, data_dir, tables.RELEASES)
    return protection.protection_end_changes(releases, c.products, c.patents, c.exclusivity)


def use_patent_only_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products that only patents on methods of use still protect."""
    c = Conformed.load(spark, data_dir)
    return protection.use_patent_only_products(tables.read_table(spark, data_dir, tables.RELEASES), c.products, c.patents)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, distinct values, lengths and digit codes of every extract field, per release."""
    ex, lineage = Extracts.load(spark, data_dir), ("release_id", "source_file", "line_no", "extracted_at")
    return (
        profile(ex.products, tables.PRODUCT_ENTRIES, lineage)
        .unionByName(profile(ex.patents, tables.PATENT_ENTRIES, lineage))
        .unionByName(profile(ex.exclusivity, tables.EXCLUSIVITY_ENTRIES, lineage))
    )
