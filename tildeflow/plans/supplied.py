"""Loads of conformed tables that others supply, with fewer columns than ours or with columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tildeflow.functions.text import search_text
from tildeflow.operators import contracts, enrich
from tildeflow.operators.conform import active_products
from tildeflow.plans.loads import Warehouse

_KEYS = "release_id long, application_number string, product_number string"
USUAL = {
    "patents": f"{_KEYS}, patent_number string, patent_expiry_date date, is_drug_substance boolean, "
    "is_drug_product boolean, patent_use_code string, is_delisted boolean, submission_date date",
    "exclusivity": f"{_KEYS}, exclusivity_code string, exclusivity_end_date date",
}


def with_usual_columns(df: DataFrame, table: str) -> DataFrame:
    """``df``, or for a table without columns one without rows that has the usual columns.

    A table that has only keys keeps its rows and gets the usual columns as nulls.
    """
    usual = StructType.fromDDL(USUAL[table])
    if not df.columns:
        return df.sparkSession.createDataFrame([], usual)
    if set(df.columns) - set(enrich.JOIN_KEYS):
        return df
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in usual if f.name not in df.columns])


def load_supplied(
    spark: SparkSession, warehouse: Warehouse, products: DataFrame, patents: DataFrame, exclusivity: DataFrame
) -> DataFrame:
    """Store supplied tables and replace the enriched snapshots of their releases; returns the enriched table.

    All three tables are checked before anything is written: application and product numbers must be text.  Products
    need ``marketing_status``, ``trade_name`` and ``ingredient``; every supplied column passes through unchanged.
    """
    tables = {
        "products": products,
        "patents": with_usual_columns(patents, "patents"),
        "exclusivity": with_usual_columns(exclusivity, "exclusivity"),
    }
    for name, df in tables.items():
        contracts.require_text_keys(df, name)
    named = active_products(products).withColumn("search_vector_text", search_text("trade_name", "ingredient"))
    gold = enrich.join_listings(named, tables["patents"], tables["exclusivity"])
    releases = products.select("release_id")
    for name in ("patents", "exclusivity"):
        releases = releases.union(tables[name].select("release_id"))
    for name, df in tables.items():
        warehouse.replace(contracts.declare_keys(df, name), name, releases)
    warehouse.replace(gold, "gold", releases)
    return warehouse.read(spark, "gold")
