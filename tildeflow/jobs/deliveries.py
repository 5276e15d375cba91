"""Jobs over all releases of a registry, whether they came as extracts, loose files or archives.

A release is usable if its delivery gives at least one conformed product row.  Of an archive release's downloads only the
one fetched last that gives product rows counts.  Missing, corrupt and empty deliveries are passed over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.functions.text import base_name, strip_line
from tildeflow.jobs import landed
from tildeflow.jobs.conformed import Extracts
from tildeflow.operators import conform, enrich, versions
from tildeflow.operators.raw_replay import conform_raw_lines
from tildeflow.plans import storage
from tildeflow.plans.loads import Warehouse
from tildeflow.session import new_work_dir
from tildeflow.sources import archives as arc
from tildeflow.sources import raw_lines, stored_files, tables

EXTRACT, FOLDER, ARCHIVE = "extract", "folder", "archive"
# A load is one archive row, or everything else that a release brought.
LOAD = ("release_id", "load")
LINEAGE = (*LOAD, "source_file", "line_number")


def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RELEASES)


def delivered_role_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role files of all folder and archive releases, unpacked once: load, source_file, role, status_hint, content."""
    releases = _releases(spark, data_dir)
    found = []
    for delivery, files, load in (
        (FOLDER, landed.folder_role_files(spark, data_dir), F.lit(0).cast("long")),
        (ARCHIVE, landed.archive_role_files(spark, data_dir), F.col("archive_id")),
    ):
        own = releases.filter(F.col("delivery") == delivery).select("release_id")
        found.append(files.join(own, "release_id", "left_semi").select(
            "release_id", load.alias("load"), base_name("path").alias("source_file"), "role", "status_hint", "content"
        ))
    return storage.stage(found[0].unionByName(found[1]), "delivered-files")


def _conformed_files(files: DataFrame) -> conform.ConformedFiles:
    return conform.conform_role_files(files, ["load", "source_file"], new_work_dir(files.sparkSession, "parsed-lines"))


def _extract_rows(spark: SparkSession, data_dir: str) -> conform.ConformedFiles:
    """Conformed rows of extract releases, with the lineage of file rows."""
    own = _releases(spark, data_dir).filter(F.col("delivery") == EXTRACT).select("release_id")
    entries = Extracts.load(spark, data_dir)

    def rows(df: DataFrame) -> DataFrame:
        own_rows = df.join(own, "release_id", "left_semi")
        return own_rows.withColumns({"load": F.lit(0).cast("long"), "line_number": F.col("line_no")})

    return conform.ConformedFiles(
        conform.conform_products(rows(entries.products), LINEAGE, conform.entry_status()),
        conform.conform_patents(rows(entries.patents), LINEAGE),
        conform.conform_exclusivity(rows(entries.exclusivity), LINEAGE),
    )


def usable_products(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Stored product rows of all usable releases, each from the one load that counts."""
    products = storage.stage(_conformed_files(files.filter(F.col("role") == "products")).products, "file-products")
    fetched = tables.read_table(spark, data_dir, tables.RELEASE_ARCHIVES).select(F.col("archive_id").alias("load"), "fetched_at")
    counting = products.select(*LOAD).distinct().join(fetched, "load", "left").groupBy("release_id").agg(
        F.max(F.struct("fetched_at", "load"))["load"].alias("load")
    )
    counting = storage.stage(counting, "counting-loads")
    return storage.stage(
        products.join(counting, list(LOAD), "left_semi").unionByName(_extract_rows(spark, data_dir).products), "usable-products"
    )


def publish_current_view(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Replace the table at ``store`` by the enriched rows of each registry's latest usable release.

    Releases are ordered by publication time, then release_id.  Patents and exclusivities are conformed for the current
    releases only.
    """
    files = delivered_role_files(spark, data_dir)
    products = usable_products(spark, data_dir, files)
    loads = products.select(*LOAD).distinct()
    latest = F.max(F.struct("published_at", "release_id", "load", "delivery")).alias("latest")
    current = _releases(spark, data_dir).join(loads, "release_id").groupBy("registry").agg(latest)
    current = storage.stage(current.select("registry", "latest.release_id", "latest.load", "latest.delivery"), "current-releases")

    def of_current(df: DataFrame) -> DataFrame:
        return df.join(current, list(LOAD), "left_semi")

    others = _conformed_files(of_current(files.filter(F.col("role") != "products")))
    extracts = _extract_rows(spark, data_dir)
    view = enrich.enrich(
        of_current(products),
        others.patents.unionByName(of_current(extracts.patents)),
        others.exclusivity.unionByName(of_current(extracts.exclusivity)),
    )
    view = view.join(current.drop("load"), "release_id").select("registry", "delivery", *enrich.GOLD_COLUMNS)
    view.write.mode("overwrite").parquet(store)
    return spark.read.schema(view.schema).parquet(store)


def registry_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry's current enriched view, from its latest usable release of any delivery."""
    return publish_current_view(spark, data_dir, new_work_dir(spark, "current-view"))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product, merged from the usable releases of one kind of delivery after the other."""
    products = usable_products(spark, data_dir, delivered_role_files(spark, data_dir))
    details = storage.stage(versions.release_details(products), "product-details")
    usable = _releases(spark, data_dir).join(products.select("release_id").distinct(), "release_id", "left_semi")
    history = versions.VersionHistory(spark, new_work_dir(spark, "product-versions"))
    for delivery in (EXTRACT, FOLDER, ARCHIVE):
        history.merge(details, usable.filter(F.col("delivery") == delivery))
    return history.table()


def replay_raw_lines(spark: SparkSession, warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Renew the enriched snapshots of all releases that have stored raw lines, reading nothing but those lines.

    ``archives`` (archive_id, fetched_at) tells which archive of a release was fetched last.
    """
    schema = f"archive_id long, {raw_lines.RAW_LINE_SCHEMA}"
    lines = spark.read.schema(schema).parquet(warehouse.path("raw_lines"))
    rows = conform_raw_lines(lines, archives)
    view = enrich.enrich(rows.products, rows.patents, rows.exclusivity)
    warehouse.replace(view, "gold", lines.select("release_id").distinct())
    return warehouse.read(spark, "gold")


def raw_layer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw lines of all landed files and archives, then rebuild the enriched view from them alone."""
    warehouse, ts = Warehouse(new_work_dir(spark, "warehouse")), storage.run_timestamp()
    for lines in (landed.folder_raw_lines(spark, data_dir, ts), landed.archive_raw_lines(spark, data_dir, ts)):
        storage.append(lines, warehouse.path("raw_lines"), ["role"])
    archives = tables.read_table(spark, data_dir, tables.RELEASE_ARCHIVES).select("archive_id", "fetched_at")
    return replay_raw_lines(spark, warehouse, archives)


def load_stored_archives(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """The enriched view of the release archives lying in a storage folder, each joined within itself.

    Files that are no readable archives are listed in the table ``unreadable_archives`` (archive_id, release_id, reason);
    they and archives without product rows give no rows.
    """
    opened = storage.stage(arc.open_role_files(stored_files.stored_archives(spark, folder)), "opened-archives")
    unreadable = arc.unreadable(opened)
    warehouse.replace(unreadable, "unreadable_archives", unreadable.select("release_id"))
    rows = conform.conform_role_files(
        landed.role_files_of(opened), ["archive_id", "member_index"], new_work_dir(spark, "parsed-lines")
    )
    return enrich.enrich(rows.products, rows.patents, rows.exclusivity, scope=("release_id", "archive_id"))


def load_large_file(spark: SparkSession, path: str, role: str, store: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the non-blank lines of one file of any size to the raw-line table at ``store``; return this run's rows."""
    ts = F.lit(storage.run_timestamp(run_ts)).cast("timestamp")
    source_hash, marked = stored_files.digest(spark, path)
    lines = stored_files.numbered_lines(spark, path, marked)
    rows = lines.select(
        F.lit(path.rsplit("/", 1)[-1]).alias("source_file"), ts.alias("ingestion_ts"), F.lit(source_hash).alias("source_hash"),
        "line_number", strip_line("line").alias("data"), F.lit(role).alias("role"),
    ).filter(F.col("data") != "")
    storage.append(rows, store, ["role"])
    stored = storage.read_stored(spark, store, rows.columns, rows.schema)
    return stored.filter((F.col("ingestion_ts") == ts) & (F.col("source_hash") == source_hash))
