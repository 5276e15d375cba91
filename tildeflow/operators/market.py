"""Competition between marketed products: generics of unprotected originals, and groups of equivalent products.

Both compare products within a release by text fields in upper case, and rest on one aggregation per group instead of
joining a group's products with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT = ("release_id", "application_number", "product_number")
SUBSTANCE = ("ingredient", "df_route")
EQUIVALENT = (*SUBSTANCE, "strength", "te_code")


def _upper(products: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` in upper case; rows with a null in one of them go."""
    return products.withColumns({c: F.upper(c) for c in columns}).dropna(subset=list(columns))


def protection(releases: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """Per listed product its latest protection end, and whether anything still holds on the day of publication.

    A patent or exclusivity without an end date holds.
    """
    ends = patents.select(*PRODUCT, F.col("patent_expiry_date").alias("ends_on")).unionByName(
        exclusivity.select(*PRODUCT, F.col("exclusivity_end_date").alias("ends_on"))
    )
    latest = ends.groupBy(*PRODUCT).agg(
        F.max("ends_on").alias("last_protection_end"), F.max(F.col("ends_on").isNull()).alias("endless")
    )
    published = releases.select("release_id", F.to_date("published_at").alias("published_on"))
    holds = F.col("endless") | (F.col("last_protection_end") >= F.col("published_on"))
    return latest.join(published, "release_id").select(*PRODUCT, "last_protection_end", holds.alias("in_force"))


def off_patent_without_generic(
    releases: DataFrame, products: DataFrame, patents: DataFrame, exclusivity: DataFrame
) -> DataFrame:
    """Originals whose protection has ended and whose ingredient and route no generic of the release has.

    ``products`` are marketed and have ``appl_type`` ('N' original, 'A' generic, in any case) and ``df_route``.
    """
    named = _upper(products, SUBSTANCE).withColumn("appl_type", F.upper("appl_type"))
    generics = named.filter("appl_type = 'A'").select("release_id", *SUBSTANCE).distinct()
    originals = named.filter("appl_type = 'N'").select(*PRODUCT, *SUBSTANCE).distinct()
    alone = originals.join(generics, ["release_id", *SUBSTANCE], "left_anti")
    found = alone.join(protection(releases, patents, exclusivity), list(PRODUCT), "left")
    return found.filter(~F.coalesce("in_force", F.lit(False))).select(*PRODUCT, *SUBSTANCE, "last_protection_end")


def equivalent_product_groups(products: DataFrame) -> DataFrame:
    """Each product of each group rated equivalent ('A' codes), with the group's products, applicants and reference.

    ``products`` are marketed and have ``df_route``.
    """
    group = ["release_id", *EQUIVALENT]
    rated = _upper(products, EQUIVALENT).filter(F.col("te_code").startswith("A"))
    members = rated.groupBy(*group, *PRODUCT[1:]).agg(F.max("is_rld").alias("is_rld"))
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("products"), F.max("is_rld").alias("has_reference"))
    applicants = rated.select(*group, "applicant_short").distinct().groupBy(*group).agg(F.count("applicant_short").alias("applicants"))
    return members.join(sizes, group).join(applicants, group).select(
        *group, *PRODUCT[1:], "products", "applicants", "has_reference"
    )
