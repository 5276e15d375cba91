"""Reports over conformed tables.

Where a report is defined over the enriched view but only needs per-product
figures (latest dates, row counts), it aggregates patents and exclusivities
per (release, application, product) first and joins the aggregates to the
products, so the patents x exclusivities fan-out of the enriched view is
never materialised and a hot product key ships one partial aggregate per
map task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.functions.identity import product_uuid
from tildeflow.functions.text import clean_field, search_text
from tildeflow.operators.conform import active_products
from tildeflow.operators.contracts import DECLARED_KEYS
from tildeflow.operators.enrich import JOIN_KEYS

PRODUCT_KEY = list(JOIN_KEYS)

# Buckets used to bound per-task work of per-release rankings: ranks are first
# computed within (release, bucket) and only the survivors are ranked per release.
RANK_BUCKETS = 64


def product_keys(products: DataFrame) -> DataFrame:
    """Distinct (release, application, product) pairs of conformed products."""
    return products.select(*PRODUCT_KEY).distinct()


def protection_end_dates(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """Per release and marketed product: last patent expiry, last exclusivity end, and the later."""
    marketed = active_products(products).select(*PRODUCT_KEY, "source_id").distinct()
    last_patent = patents.groupBy(*PRODUCT_KEY).agg(F.max("patent_expiry_date").alias("last_patent_expiry"))
    last_excl = exclusivity.groupBy(*PRODUCT_KEY).agg(F.max("exclusivity_end_date").alias("last_exclusivity_end"))
    joined = marketed.join(last_patent, PRODUCT_KEY, "left").join(last_excl, PRODUCT_KEY, "left")
    return joined.select(
        "release_id",
        "source_id",
        "application_number",
        "product_number",
        "last_patent_expiry",
        "last_exclusivity_end",
        F.greatest("last_patent_expiry", "last_exclusivity_end").alias("protection_end"),
    )


def patent_expiry_calendar(patents: DataFrame) -> DataFrame:
    """Patents expiring per calendar month and release."""
    dated = patents.filter(F.col("patent_expiry_date").isNotNull()).withColumn(
        "expiry_month", F.trunc("patent_expiry_date", "month")
    )
    return dated.groupBy("release_id", "expiry_month").agg(
        F.count(F.lit(1)).alias("patent_rows"),
        F.countDistinct("patent_number").alias("distinct_patents"),
        F.countDistinct("application_number", "product_number").alias("distinct_products"),
    )


def unprotected_products(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """Marketed product rows with neither a patent nor an exclusivity in their release."""
    marketed = active_products(products)
    bare = marketed.join(product_keys(patents), PRODUCT_KEY, "left_anti").join(
        product_keys(exclusivity), PRODUCT_KEY, "left_anti"
    )
    return bare.select("release_id", "source_id", "product_uuid", "trade_name", "ingredient")


def orphans(listing: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose (release, application, product) matches no product row; null keys never match."""
    # Repeated keys on the right change nothing, and without an aggregate there a hot key of the left can be split.
    return listing.join(products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti").select(*columns)


def applicant_portfolio(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Per release and applicant: product rows, distinct products, marketed and patented ones."""
    per_product = products.groupBy("release_id", "applicant_short", "application_number", "product_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("marketing_status") != F.lit("DISCN")).cast("int")).alias("marketed"),
    )
    patented = product_keys(patents).withColumn("patented", F.lit(1))
    flagged = per_product.join(patented, PRODUCT_KEY, "left")
    return flagged.groupBy("release_id", "applicant_short").agg(
        F.sum("rows").alias("product_rows"),
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("marketed"), F.lit(0)).cast("bigint").alias("marketed"),
        F.count("patented").alias("patented"),
    )


def ingredient_key(c: Column | str = "ingredient") -> Column:
    """The ingredient in full upper case, inner spacing kept."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def ingredient_coverage(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Per release and case-insensitive ingredient: distinct products, applicants and patents."""
    keyed = products.filter(F.col("ingredient").isNotNull()).withColumn("ingredient_key", ingredient_key())
    counts = keyed.groupBy("release_id", "ingredient_key").agg(
        F.countDistinct("application_number", "product_number").alias("products"),
        F.countDistinct("applicant_short").alias("applicants"),
    )
    ingredient_products = keyed.select("release_id", "ingredient_key", "application_number", "product_number").distinct()
    patent_numbers = patents.select(*PRODUCT_KEY, "patent_number").distinct()
    covered = (
        ingredient_products.join(patent_numbers, PRODUCT_KEY, "inner")
        .groupBy("release_id", "ingredient_key")
        .agg(F.countDistinct("patent_number").alias("patents"))
    )
    return counts.join(covered, ["release_id", "ingredient_key"], "left").select(
        "release_id",
        "ingredient_key",
        "products",
        "applicants",
        F.coalesce("patents", F.lit(0)).cast("bigint").alias("patents"),
    )


def top_per_release(scored: DataFrame, score: str, tie: str, k: int) -> DataFrame:
    """The k best rows per release by ``score`` descending, then ``tie`` ascending, with a 1-based rank.

    Ranking runs in two rounds so no task ever sorts a whole release: first
    within hash buckets of ``tie``, then over the at most k survivors per bucket.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    bucket = F.pmod(F.xxhash64(tie), F.lit(RANK_BUCKETS))
    first = (
        scored.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("release_id", "_bucket").orderBy(*order)))
        .filter(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("release_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def gold_fanout_top(products: DataFrame, patents: DataFrame, exclusivity: DataFrame, k: int = 10) -> DataFrame:
    """Per release, the k source_ids with the most enriched rows.

    A product row with N matching patents and M exclusivities contributes
    max(N,1) x max(M,1) enriched rows, so the count comes from per-key
    aggregates without building the enriched view.
    """
    marketed = active_products(products).groupBy(*PRODUCT_KEY, "source_id").agg(F.count(F.lit(1)).alias("n_rows"))
    n_pat = patents.groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("n_pat"))
    n_exc = exclusivity.groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("n_exc"))
    scored = (
        marketed.join(n_pat, PRODUCT_KEY, "left")
        .join(n_exc, PRODUCT_KEY, "left")
        .select(
            "release_id",
            "source_id",
            (
                F.col("n_rows")
                * F.greatest(F.coalesce("n_pat", F.lit(0)), F.lit(1))
                * F.greatest(F.coalesce("n_exc", F.lit(0)), F.lit(1))
            ).alias("gold_rows"),
        )
        .groupBy("release_id", "source_id")
        .agg(F.sum("gold_rows").cast("bigint").alias("gold_rows"))
    )
    ranked = top_per_release(scored, "gold_rows", "source_id", k)
    return ranked.select("release_id", F.col("rank").cast("int").alias("rank"), "source_id", "gold_rows")


# The thirteen listing fields of a product line.
LISTING_FIELDS = (
    "ingredient",
    "df_route",
    "trade_name",
    "applicant",
    "strength",
    "appl_type",
    "appl_no",
    "product_no",
    "te_code",
    "approval_date",
    "rld",
    "type",
    "applicant_full_name",
)


def duplicate_listing_rows(entries: DataFrame) -> DataFrame:
    """Product lines repeated (all listing fields equal, nulls equal) under distinct line numbers."""
    groups = entries.groupBy("release_id", "source_file", *LISTING_FIELDS).agg(
        F.min("line_no").alias("first_line_no"), F.countDistinct("line_no").alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "release_id", "source_file", "first_line_no", "appl_no", "product_no", "copies"
    )


def key_conflicts(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Declared key values held by two or more rows of a release; null parts are equal."""
    counted = df.groupBy("release_id", *key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    key_text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key])
    return counted.select(F.lit(table_name).alias("table_name"), "release_id", key_text.alias("key_text"), "rows")


def declared_key_conflicts(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    tables = {"products": products, "patents": patents, "exclusivity": exclusivity}
    found = [key_conflicts(df, name, list(DECLARED_KEYS[name])) for name, df in tables.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def next_release(releases: DataFrame) -> DataFrame:
    """Each release with the following release of its registry (any delivery) and its landing time."""
    w = Window.partitionBy("registry").orderBy("published_at", "release_id")
    return releases.select(
        "release_id",
        F.lead("release_id").over(w).alias("next_release_id"),
        F.lead("landed_at").over(w).alias("next_landed_at"),
    )


def late_rows(entries: DataFrame, nexts: DataFrame, table_name: str) -> DataFrame:
    """Extract rows that arrived after the next release of their registry had landed."""
    joined = entries.select("release_id", "source_file", "line_no", "extracted_at").join(
        nexts.filter(F.col("next_release_id").isNotNull()), "release_id", "inner"
    )
    return joined.filter(F.col("extracted_at") > F.col("next_landed_at")).select(
        F.lit(table_name).alias("table_name"), "release_id", "source_file", "line_no", "extracted_at", "next_release_id"
    )


def _foldings() -> dict[str, str]:
    """Lower-case characters whose full case folding is something else, such as 'ß' (ss) and final sigma."""
    lower = {chr(c).lower() for c in range(0x110000) if not 0xD800 <= c < 0xE000}
    return {c: c.casefold() for c in sorted(lower) if len(c) == 1 and c.casefold() != c}


def case_fold(c: Column) -> Column:
    """Full Unicode case folding, so 'ß' and 'SS' compare equal, and every form of sigma does."""
    found = _foldings()
    single = {a: b for a, b in found.items() if len(b) == 1}
    folded = F.translate(F.lower(c), "".join(single), "".join(single.values()))
    several = {a: b for a, b in found.items() if len(b) > 1}
    expanded = folded
    for a, b in several.items():
        expanded = F.replace(expanded, F.lit(a), F.lit(b))
    # Few texts hold a character that folds to several.
    return F.when(folded.rlike("[" + "".join(several) + "]"), expanded).otherwise(folded)


def search_products(products: DataFrame, term: str) -> DataFrame:
    """Products whose search text contains ``term``, ignoring case."""
    needle = term.strip()
    if not needle:
        raise ValueError("search term must not be empty")
    texts = products.select(
        "release_id", "source_id", search_text("trade_name", "ingredient").alias("search_vector_text")
    ).filter(F.col("search_vector_text").isNotNull())
    hits = texts.filter(case_fold(F.col("search_vector_text")).contains(case_fold(F.lit(needle)))).distinct()
    return hits.select("release_id", "source_id", product_uuid(F.col("source_id")).alias("product_uuid"), "search_vector_text")


def delisted_patents(products: DataFrame, patents: DataFrame) -> DataFrame:
    """Distinct delisted patent listings per release and whether their product is listed."""
    delisted = patents.filter(F.col("is_delisted")).select(*PRODUCT_KEY, "patent_number").distinct()
    listed = product_keys(products).withColumn("product_listed", F.lit(True))
    return delisted.join(listed, PRODUCT_KEY, "left").select(
        *PRODUCT_KEY, "patent_number", F.coalesce("product_listed", F.lit(False)).alias("product_listed")
    )


def latest_extract_release(releases: DataFrame) -> DataFrame:
    """Each registry's latest extract release, by publication time then release id."""
    w = Window.partitionBy("registry").orderBy(F.col("published_at").desc(), F.col("release_id").desc())
    return (
        releases.filter(F.col("delivery") == "extract")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("registry", "release_id")
    )


def applicant_name_variants(entries: DataFrame) -> DataFrame:
    """Per release, applicant short names written with several full names, and full names with several short ones.

    Both names are cleaned as conformed text; rows missing either name are
    left out.  ``kind`` is 'short' (name is a short name, variants counts its
    distinct full names) or 'full' (the reverse).  Only counts are kept, so no
    group's names are gathered into one row.
    """
    pairs = entries.select(
        "release_id",
        clean_field("applicant").alias("short"),
        clean_field("applicant_full_name").alias("full"),
    ).filter(F.col("short").isNotNull() & F.col("full").isNotNull())
    by_short = pairs.groupBy("release_id", F.col("short").alias("name")).agg(
        F.countDistinct("full").alias("variants")
    ).withColumn("kind", F.lit("short"))
    by_full = pairs.groupBy("release_id", F.col("full").alias("name")).agg(
        F.countDistinct("short").alias("variants")
    ).withColumn("kind", F.lit("full"))
    return (
        by_short.unionByName(by_full)
        .filter(F.col("variants") >= 2)
        .select("release_id", "kind", "name", "variants")
    )
