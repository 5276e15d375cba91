"""Other forms of the enriched view: changes between releases, its state at earlier times, and nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.functions.text import search_text
from tildeflow.operators import conform, enrich
from tildeflow.operators.history import EXTRACT, ordered_extract_releases

VIEW_COLUMNS = enrich.GOLD_COLUMNS[1:]


def enriched_view_changes(releases: DataFrame, view: DataFrame) -> DataFrame:
    """Rows to insert into and delete from the previous extract release's view to get each release's view.

    Equal rows of a release are counted first.  Each count speaks for its own release and, negated, against the next one,
    so one aggregation finds the differences, nulls included, and no views are joined.
    """
    order = ordered_extract_releases(releases)
    counts = view.groupBy("release_id", *VIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    steps = order.select("release_id", F.struct("registry", "release_id", "previous_release_id").alias("step"), F.lit(1).alias("sign"))
    against = order.filter("previous_release_id is not null").select(
        F.col("previous_release_id").alias("release_id"), F.struct("registry", "release_id", "previous_release_id").alias("step"), F.lit(-1).alias("sign")
    )
    signed = counts.join(steps.unionByName(against), "release_id").withColumn("copies", F.col("copies") * F.col("sign"))
    changes = signed.groupBy("step", *VIEW_COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
    kind = F.when(F.col("copies") > 0, F.lit("insert")).otherwise(F.lit("delete"))
    return changes.select("step.*", kind.alias("change"), F.abs("copies").alias("copies"), *VIEW_COLUMNS)


def known_releases(releases: DataFrame) -> DataFrame:
    """For every time an extract release landed, the registry's latest extract release that had landed by then."""
    until_now = Window.partitionBy("registry").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.struct("published_at", "release_id")).over(until_now)
    return releases.filter(F.col("delivery") == EXTRACT).select(
        "registry", F.col("landed_at").alias("as_of"), latest["release_id"].alias("release_id")
    ).distinct()


def view_as_known(releases: DataFrame, products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """The current enriched view of each registry as it was whenever an extract release landed.

    The three tables hold extract rows; those extracted after a point in time are unknown then.
    """
    moments = known_releases(releases)

    def known(entries: DataFrame) -> DataFrame:
        return entries.join(moments, "release_id").filter(F.col("extracted_at") <= F.col("as_of"))

    scope = ["release_id", "registry", "as_of"]
    view = enrich.enrich(
        conform.conform_products(known(products), scope, conform.entry_status()),
        conform.conform_patents(known(patents), scope),
        conform.conform_exclusivity(known(exclusivity), scope),
        scope=scope,
    )
    return view.select("registry", "as_of", "release_id", *VIEW_COLUMNS)


DOCUMENT = ("release_id", "application_number", "product_number", "marketing_status")


def _listed(rows: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """Each product's distinct rows as a list of structs in ascending order, nulls first."""
    return rows.dropna(subset=list(enrich.JOIN_KEYS)).groupBy(*enrich.JOIN_KEYS).agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias(name)
    )


def product_documents(products: DataFrame, patents: DataFrame, exclusivity: DataFrame) -> DataFrame:
    """One row per marketed product and status, its patents and exclusivities nested inside; lists may be empty.

    Where a product has several rows, the first by file name and line number gives the other columns.
    """
    columns = [c for c in conform.PRODUCT_COLUMNS if c not in (*DOCUMENT, "source_id")]
    first = F.min_by(F.struct(*columns), F.struct("source_file", "line_no")).alias("first")
    found = conform.active_products(products).groupBy(*DOCUMENT).agg(first).select(*DOCUMENT, "first.*")
    for rows, fields, name in (
        (patents, enrich.PATENT_ATTRS, "patents"), (exclusivity, enrich.EXCLUSIVITY_ATTRS, "exclusivities")
    ):
        lists = _listed(rows, fields, name)
        found = found.join(lists, list(enrich.JOIN_KEYS), "left")
        found = found.withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    text = search_text("trade_name", "ingredient").alias("search_vector_text")
    shown = [c for c in conform.PRODUCT_COLUMNS if c not in ("source_id", "product_uuid")]
    return found.select("release_id", *shown, "product_uuid", text, "patents", "exclusivities")
