"""Market protection of products: how it moves between releases, and what kind of patents it rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.operators.conform import active_products
from tildeflow.operators.enrich import JOIN_KEYS
from tildeflow.operators.history import ordered_extract_releases

PRODUCT, PATENT, EXCLUSIVITY = "product", "patent", "exclusivity"


def protection_end_changes(
    releases: DataFrame, products: DataFrame, patents: DataFrame, exclusivity: DataFrame
) -> DataFrame:
    """Marketed products whose last protection date differs between consecutive extract releases.

    Products, patents and exclusivities become items of one table.  Every item counts once for its own release and
    once for the next, so two aggregations compare the releases, and a product with very many patent rows is reduced
    before it is shuffled.
    """
    def items(df: DataFrame, kind: str, value: str | None, end: str | None) -> DataFrame:
        return df.select(
            *JOIN_KEYS, F.lit(kind).alias("kind"), (F.col(value) if value else F.lit(None).cast("string")).alias("value"),
            (F.col(end) if end else F.lit(None).cast("date")).alias("end"),
        )

    listed = items(active_products(products), PRODUCT, None, None).unionByName(
        items(patents, PATENT, "patent_number", "patent_expiry_date")
    ).unionByName(items(exclusivity, EXCLUSIVITY, "exclusivity_code", "exclusivity_end_date"))
    listed = listed.groupBy(*JOIN_KEYS, "kind", "value").agg(F.max("end").alias("end"))

    pair = F.struct("registry", "release_id", "previous_release_id").alias("pair")
    pairs = ordered_extract_releases(releases).filter(F.col("previous_release_id").isNotNull())
    sides = pairs.select("release_id", pair, F.lit(True).alias("now")).unionByName(
        pairs.select(F.col("previous_release_id").alias("release_id"), pair, F.lit(False).alias("now"))
    )
    product = ["pair", "application_number", "product_number"]
    both = listed.join(sides, "release_id").groupBy(*product, "kind", "value").agg(
        F.bool_or("now").alias("current"),
        F.bool_or(~F.col("now")).alias("previous"),
        F.max(F.when(F.col("now"), F.col("end"))).alias("current_end"),
        F.max(F.when(~F.col("now"), F.col("end"))).alias("previous_end"),
    )
    added = F.col("current") & ~F.col("previous") & F.col("value").isNotNull()
    moved = both.groupBy(*product).agg(
        F.bool_or((F.col("kind") == PRODUCT) & F.col("current") & F.col("previous")).alias("in_both"),
        F.max("previous_end").alias("previous_end"),
        F.max("current_end").alias("current_end"),
        F.count_if(added & (F.col("kind") == PATENT)).alias("added_patents"),
        F.count_if(added & (F.col("kind") == EXCLUSIVITY)).alias("added_exclusivities"),
    )
    return moved.filter(F.col("in_both") & ~F.col("previous_end").eqNullSafe(F.col("current_end"))).select(
        "pair.*", "application_number", "product_number", "previous_end", "current_end",
        F.datediff("current_end", "previous_end").alias("days_moved"), "added_patents", "added_exclusivities",
    )


def use_patent_only_products(releases: DataFrame, products: DataFrame, patents: DataFrame) -> DataFrame:
    """Marketed products whose patents in force all cover a method of use, and neither substance nor product.

    A patent is in force up to and on its expiry date, or without one; the release's publication day (UTC) counts.
    """
    published = releases.select("release_id", F.to_date("published_at").alias("published_on"))
    in_force = patents.join(published, "release_id").filter(
        F.col("patent_expiry_date").isNull() | (F.col("patent_expiry_date") >= F.col("published_on"))
    )
    code = F.when(F.col("patent_use_code") != "", F.col("patent_use_code"))
    per_patent = in_force.groupBy(*JOIN_KEYS, "patent_number").agg(
        F.bool_or(F.col("is_drug_substance") | F.col("is_drug_product")).alias("other_claim"),
        F.collect_set(code).alias("codes"),
        F.max("patent_expiry_date").alias("expiry"),
    )
    per_product = per_patent.groupBy(*JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("patents"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))), ",").alias("use_codes"),
        F.max("expiry").alias("last_expiry"),
        F.bool_and(~F.col("other_claim") & (F.size("codes") > 0)).alias("use_only"),
    )
    return per_product.filter("use_only").drop("use_only").join(
        active_products(products).select(*JOIN_KEYS), list(JOIN_KEYS), "left_semi"
    )
