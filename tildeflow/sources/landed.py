"""Landed files and archive entries: candidates, roles, fingerprints and completeness.

A *candidate set* is what one delivery offers: all loose files of a folder
release, or the safe entries of one archive row.  Roles are decided within a
set from lower-cased base names.  Sets are small (the files of one release),
so windows partitioned by set stay bounded however many releases there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.functions.text import base_name, status_hint

FOLDER = "folder"
ARCHIVE = "archive"

PRODUCTS = "products"
PATENT = "patent"
EXCLUSIVITY = "exclusivity"

# Base names (lower case) that carry each role.  A set with products.txt uses
# it alone for products; otherwise the split files rx.txt, otc.txt and
# disc.txt all do.
PRODUCT_FILE = "products.txt"
SPLIT_PRODUCT_FILES = ("rx.txt", "otc.txt", "disc.txt")
PATENT_FILE = "patent.txt"
EXCLUSIVITY_FILE = "exclusivity.txt"

CANDIDATE_COLUMNS = ("release_id", "source", "object_id", "member_index", "path", "content")


def folder_candidates(files: DataFrame, with_content: bool = True) -> DataFrame:
    """Loose landed files as candidates of their release's set."""
    content = F.col("content") if with_content else F.lit(None).cast("binary")
    return files.select(
        "release_id",
        F.lit(FOLDER).alias("source"),
        F.col("file_id").alias("object_id"),
        F.lit(None).cast("int").alias("member_index"),
        F.col("file_path").alias("path"),
        content.alias("content"),
    )


def archive_candidates(safe_entries: DataFrame) -> DataFrame:
    """Safe archive entries as candidates of their archive's set."""
    return safe_entries.select(
        "release_id",
        F.lit(ARCHIVE).alias("source"),
        F.col("archive_id").alias("object_id"),
        "member_index",
        F.col("member_path").alias("path"),
        "content",
    )


def _set_key() -> list:
    # A folder release is one set; every archive row is its own set.
    return [
        F.col("source"),
        F.when(F.col("source") == FOLDER, F.col("release_id")).otherwise(F.col("object_id")).alias("_set"),
    ]


def resolve_roles(candidates: DataFrame) -> DataFrame:
    """Candidates that carry a role, with role and (for product files) status hint.

    Of several candidates with one lower-cased base name in a set only the
    later counts: the higher member index, or the greater path.
    """
    named = candidates.select("*", *_set_key(), F.lower(base_name("path")).alias("_name"))
    latest = Window.partitionBy("source", "_set", "_name").orderBy(
        F.col("member_index").desc_nulls_last(), F.col("path").desc()
    )
    whole_set = Window.partitionBy("source", "_set")
    ranked = named.withColumn("_r", F.row_number().over(latest)).withColumn(
        "_has_products", F.max((F.col("_name") == PRODUCT_FILE).cast("int")).over(whole_set)
    )
    role = (
        F.when(F.col("_name") == PATENT_FILE, F.lit(PATENT))
        .when(F.col("_name") == EXCLUSIVITY_FILE, F.lit(EXCLUSIVITY))
        .when((F.col("_has_products") == 1) & (F.col("_name") == PRODUCT_FILE), F.lit(PRODUCTS))
        .when((F.col("_has_products") == 0) & F.col("_name").isin(*SPLIT_PRODUCT_FILES), F.lit(PRODUCTS))
    )
    resolved = ranked.filter(F.col("_r") == 1).withColumn("role", role).filter(F.col("role").isNotNull())
    hint = F.when(F.col("role") == PRODUCTS, status_hint(base_name("path")))
    return resolved.withColumn("status_hint", hint).drop("_set", "_name", "_r", "_has_products")


def fingerprints(candidates: DataFrame) -> DataFrame:
    """Byte length and lower-case hex MD5 of every candidate with content."""
    return candidates.filter(F.col("content").isNotNull()).select(
        "source",
        "object_id",
        "member_index",
        "release_id",
        "path",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("md5"),
    )


def completeness(releases: DataFrame, roles: DataFrame, chosen_archives: DataFrame) -> DataFrame:
    """ok / warning / error per file-delivered release from the roles its chosen set fills.

    ``chosen_archives`` has one (release_id, archive_id) per archive release:
    its readable archive fetched last.  Folder releases use their files.
    """
    delivered = releases.filter(F.col("delivery").isin(FOLDER, ARCHIVE)).select("release_id", "delivery")
    folder_roles = roles.filter(F.col("source") == FOLDER).select("release_id", "role")
    archive_roles = roles.filter(F.col("source") == ARCHIVE).join(
        chosen_archives.select("release_id", F.col("archive_id").alias("object_id")), ["release_id", "object_id"]
    )
    per_release = (
        folder_roles.withColumn("source", F.lit(FOLDER))
        .unionByName(archive_roles.select("release_id", "role", F.lit(ARCHIVE).alias("source")))
        .groupBy("release_id", "source")
        .agg(
            F.max((F.col("role") == PRODUCTS).cast("int")).alias("p"),
            F.max((F.col("role") == PATENT).cast("int")).alias("t"),
            F.max((F.col("role") == EXCLUSIVITY).cast("int")).alias("e"),
        )
    )
    joined = delivered.join(
        per_release, (delivered.release_id == per_release.release_id) & (delivered.delivery == per_release.source), "left"
    ).select(
        delivered.release_id,
        delivered.delivery,
        F.coalesce(F.col("p") == 1, F.lit(False)).alias("has_products"),
        F.coalesce(F.col("t") == 1, F.lit(False)).alias("has_patent"),
        F.coalesce(F.col("e") == 1, F.lit(False)).alias("has_exclusivity"),
    )
    status = (
        F.when(~F.col("has_products"), F.lit("error"))
        .when(~F.col("has_patent") | ~F.col("has_exclusivity"), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status)


def latest_readable_archive(archives: DataFrame, opened: DataFrame) -> DataFrame:
    """Per release, its readable archive with the latest fetch time (ties: higher id)."""
    readable = archives.select("archive_id", "release_id", "fetched_at").join(
        opened.filter(F.col("reason").isNotNull()).select("archive_id"), "archive_id", "left_anti"
    )
    w = Window.partitionBy("release_id").orderBy(F.col("fetched_at").desc(), F.col("archive_id").desc())
    return (
        readable.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("release_id", "archive_id")
    )
