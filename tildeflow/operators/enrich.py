"""The enriched product view: each product joined to its patents and exclusivities.

Joins run within a release on (release_id, application_number,
product_number).  N matching patents and M exclusivities give
max(N,1) x max(M,1) rows per product row; null keys never match.

Skew: one application-product pair may hold a large share of all patent
rows.  Adaptive execution splits such a key only in a join that reads two
shuffles and feeds no further join on the same keys.  So the exclusivities of
a key are gathered into arrays and attached to the products first, the
patents are joined last, and the arrays are unfolded afterwards.  There is an
array for each input partition that holds exclusivities of the key, so none
grows beyond a partition.  The patent
join is an inner join (either side can be split) plus the products with no
patent, found with an anti join against the distinct patent keys; it compares
the keys as one struct, which gives it a shuffle of its own.  Whether a side
is broadcast is left to the planner, which broadcasts only sides whose
measured size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tildeflow.functions.text import search_text
from tildeflow.operators.conform import EXCLUSIVITY_COLUMNS, PATENT_COLUMNS, PRODUCT_COLUMNS, active_products

JOIN_KEYS = ("release_id", "application_number", "product_number")

PATENT_ATTRS = tuple(c for c in PATENT_COLUMNS if c not in JOIN_KEYS)
EXCLUSIVITY_ATTRS = tuple(c for c in EXCLUSIVITY_COLUMNS if c not in JOIN_KEYS)

GOLD_COLUMNS = ("release_id", *PRODUCT_COLUMNS, "search_vector_text", *PATENT_ATTRS, *EXCLUSIVITY_ATTRS)

# Exclusivities of a product while its patents are joined.
GATHERED = "gathered_exclusivities"
PART = "exclusivity_part"
LISTING = "listing_key"


def _keys(scope: Sequence[str]) -> list[str]:
    return [*scope, "application_number", "product_number"]


def _named(columns: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in columns]


def _with_patents(products: DataFrame, patents: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Every product row with each matching patent row, or nulls; all columns of both sides stay."""
    keys = _keys(scope)
    own = [f for f in patents.schema if f.name not in keys]
    left = products.select(F.struct(*keys).alias(LISTING), "*")
    right = patents.dropna(subset=keys).select(F.struct(*keys).alias(LISTING), *_named([f.name for f in own]))
    unmatched = left.join(right.select(LISTING).distinct(), LISTING, "left_anti").select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in own]
    )
    return left.join(right, LISTING).unionByName(unmatched).drop(LISTING)


def gathered(exclusivity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The other columns of each key's rows as arrays, one for each input partition that holds some."""
    own = _named([c for c in exclusivity.columns if c not in keys])
    parted = exclusivity.dropna(subset=keys).withColumn(PART, F.spark_partition_id())
    return parted.groupBy(*keys, PART).agg(F.collect_list(F.struct(*own)).alias(GATHERED)).drop(PART)


def join_listings(
    products: DataFrame, patents: DataFrame, exclusivity: DataFrame, scope: Sequence[str] = ("release_id",)
) -> DataFrame:
    """Products with their patents and exclusivities, whatever other columns the three tables have.

    Apart from the keys, a column name may occur in one table only.
    """
    keys = _keys(scope)
    found = gathered(exclusivity, keys)
    joined = _with_patents(products.join(found, keys, "left"), patents, scope)
    return joined.select("*", F.inline_outer(GATHERED)).drop(GATHERED)


def attach_patents(products: DataFrame, patents: DataFrame, scope: Sequence[str] = ("release_id",)) -> DataFrame:
    """Every conformed product row with each matching patent of its scope, or one null-padded row."""
    return _with_patents(
        products.select(*scope, *PRODUCT_COLUMNS), patents.select(*_keys(scope), *PATENT_ATTRS), scope
    )


def enrich(
    products: DataFrame,
    patents: DataFrame,
    exclusivity: DataFrame,
    include_discontinued: bool = False,
    scope: Sequence[str] = ("release_id",),
) -> DataFrame:
    """The enriched view of conformed products, patents and exclusivities.

    ``scope`` names the columns that delimit one snapshot (a release, or a
    release as delivered by one archive); rows only join within a scope.
    """
    if not include_discontinued:
        products = active_products(products)
    keys = _keys(scope)
    joined = join_listings(
        products.select(*scope, *PRODUCT_COLUMNS),
        patents.select(*keys, *PATENT_ATTRS),
        exclusivity.select(*keys, *EXCLUSIVITY_ATTRS),
        scope,
    )
    with_text = joined.withColumn("search_vector_text", search_text("trade_name", "ingredient"))
    return with_text.select(*scope, *GOLD_COLUMNS[1:])
