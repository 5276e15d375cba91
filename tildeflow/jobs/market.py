"""Jobs over extracts: competition reports and other forms of the enriched view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tildeflow.functions.text import clean_field
from tildeflow.jobs.conformed import Conformed, Extracts, gold_view
from tildeflow.operators import conform, market, views
from tildeflow.sources import tables


def _marketed(spark: SparkSession, data_dir: str, own: tuple[str, ...]) -> DataFrame:
    """Marketed products with further fields of their extract rows, cleaned alike."""
    entries = Extracts.load(spark, data_dir).products.withColumns({c: clean_field(c) for c in own})
    return conform.active_products(conform.conform_products(entries, ("release_id", *own), conform.entry_status()))


def off_patent_without_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed originals whose patents and exclusivities have all ended and that no generic competes with."""
    c, releases = Conformed.load(spark, data_dir), tables.read_table(spark, data_dir, tables.RELEASES)
    products = _marketed(spark, data_dir, ("appl_type", "df_route"))
    return market.off_patent_without_generic(releases, products, c.patents, c.exclusivity)


def equivalent_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketed products rated therapeutically equivalent, with the size of their group."""
    return market.equivalent_product_groups(_marketed(spark, data_dir, ("df_route",)))


def enriched_view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract release as the rows to insert into and delete from the view before it."""
    return views.enriched_view_changes(tables.read_table(spark, data_dir, tables.RELEASES), gold_view(spark, data_dir))


def current_view_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each registry's current enriched view showed whenever one of its extract releases landed."""
    ex = Extracts.load(spark, data_dir)
    releases = tables.read_table(spark, data_dir, tables.RELEASES)
    return views.view_as_known(releases, ex.products, ex.patents, ex.exclusivity)


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each marketed product as one document with its patents and exclusivities nested inside."""
    c = Conformed.load(spark, data_dir)
    return views.product_documents(c.products, c.patents, c.exclusivity)
