"""Conforming raw listing rows into typed product, patent and exclusivity records.

Raw rows carry every field as text under its lower-case source name
(``appl_no``, ``product_no``, ...), whether they come from field-level
extracts or from delimited files bound by header.  Conforming cleans each
field, pads keys, parses dates, derives flags, status and identifiers, and
drops rows without a usable key.  Every step is a column expression, so a
conform is a single narrow projection and filter with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tildeflow.functions.dates import parse_listing_date
from tildeflow.functions.identity import product_uuid, source_id
from tildeflow.functions.text import clean_field, pad_key, status_hint, y_flag, yes_flag
from tildeflow.sources import delimited, tables

# Source fields of each raw listing, lower-case.
PRODUCT_FIELDS = (
    "ingredient",
    "trade_name",
    "applicant",
    "strength",
    "appl_no",
    "product_no",
    "te_code",
    "approval_date",
    "rld",
    "type",
)
PATENT_FIELDS = (
    "appl_no",
    "product_no",
    "patent_no",
    "patent_expire_date_text",
    "drug_substance_flag",
    "drug_product_flag",
    "patent_use_code",
    "delist_flag",
    "submission_date",
)
EXCLUSIVITY_FIELDS = ("appl_no", "product_no", "exclusivity_code", "exclusivity_date")

# Conformed columns, in output order (lineage columns come first).
PRODUCT_COLUMNS = (
    "ingredient",
    "trade_name",
    "applicant_short",
    "strength",
    "application_number",
    "product_number",
    "te_code",
    "approval_date",
    "is_rld",
    "marketing_status",
    "source_id",
    "product_uuid",
)
PATENT_COLUMNS = (
    "application_number",
    "product_number",
    "patent_number",
    "patent_expiry_date",
    "is_drug_substance",
    "is_drug_product",
    "patent_use_code",
    "is_delisted",
    "submission_date",
)
EXCLUSIVITY_COLUMNS = ("application_number", "product_number", "exclusivity_code", "exclusivity_end_date")

APPLICATION_WIDTH = 6
PRODUCT_WIDTH = 3

ENTRY_LINEAGE = ("release_id", "source_file", "line_no")
FILE_LINEAGE = ("release_id", "file_id", "line_number")


def _application(c: str = "appl_no") -> Column:
    return pad_key(clean_field(c), APPLICATION_WIDTH)


def _product(c: str = "product_no") -> Column:
    return pad_key(clean_field(c), PRODUCT_WIDTH)


def entry_status(source_file: Column | str = "source_file", type_col: Column | str = "type") -> Column:
    """Status of an extract row: the cleaned type for products.txt, else the file-name hint."""
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(F.lower(name) == "products.txt", clean_field(type_col)).otherwise(status_hint(name))


def conform_products_all(raw: DataFrame, lineage: Sequence[str], status: Column) -> DataFrame:
    """Conformed product rows before the key filter, with all output columns."""
    typed = raw.select(
        *lineage,
        clean_field("ingredient").alias("ingredient"),
        clean_field("trade_name").alias("trade_name"),
        clean_field("applicant").alias("applicant_short"),
        clean_field("strength").alias("strength"),
        _application().alias("application_number"),
        _product().alias("product_number"),
        clean_field("te_code").alias("te_code"),
        parse_listing_date("approval_date").alias("approval_date"),
        yes_flag(clean_field("rld")).alias("is_rld"),
        status.alias("marketing_status"),
    )
    key = source_id(F.col("application_number"), F.col("product_number"), F.col("marketing_status"))
    return typed.select("*", key.alias("source_id"), product_uuid(key).alias("product_uuid"))


def has_product_key() -> Column:
    return F.col("source_id").isNotNull() & (F.col("source_id") != "")


def _present(c: str) -> Column:
    # clean_field(c) is not null exactly when the raw text is neither null nor empty.
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def conform_products(raw: DataFrame, lineage: Sequence[str], status: Column) -> DataFrame:
    """Typed product records; rows without application, product or status are dropped.

    The key test is stated on the raw fields, where it is cheap: a present
    application number pads to at least six characters, so the joined key is
    non-null and non-empty exactly when application, product and status are
    all present.  A filter on the conformed key would be pushed below any
    earlier exchange and evaluate the whole conform twice.
    """
    kept = raw.filter(_present("appl_no") & _present("product_no") & status.isNotNull())
    return conform_products_all(kept, lineage, status)


def conform_patents_all(raw: DataFrame, lineage: Sequence[str]) -> DataFrame:
    return raw.select(
        *lineage,
        _application().alias("application_number"),
        _product().alias("product_number"),
        clean_field("patent_no").alias("patent_number"),
        parse_listing_date("patent_expire_date_text").alias("patent_expiry_date"),
        y_flag(clean_field("drug_substance_flag")).alias("is_drug_substance"),
        y_flag(clean_field("drug_product_flag")).alias("is_drug_product"),
        clean_field("patent_use_code").alias("patent_use_code"),
        y_flag(clean_field("delist_flag")).alias("is_delisted"),
        parse_listing_date("submission_date").alias("submission_date"),
    )


def has_patent_key() -> Column:
    return F.col("application_number").isNotNull() & F.col("patent_number").isNotNull()


def conform_patents(raw: DataFrame, lineage: Sequence[str]) -> DataFrame:
    """Typed patent records; rows without application or patent number are dropped."""
    return conform_patents_all(raw.filter(_present("appl_no") & _present("patent_no")), lineage)


def conform_exclusivity_all(raw: DataFrame, lineage: Sequence[str]) -> DataFrame:
    return raw.select(
        *lineage,
        _application().alias("application_number"),
        _product().alias("product_number"),
        clean_field("exclusivity_code").alias("exclusivity_code"),
        parse_listing_date("exclusivity_date").alias("exclusivity_end_date"),
    )


def has_exclusivity_key() -> Column:
    return F.col("application_number").isNotNull() & F.col("exclusivity_code").isNotNull()


def conform_exclusivity(raw: DataFrame, lineage: Sequence[str]) -> DataFrame:
    """Typed exclusivity records; rows without application number or code are dropped."""
    return conform_exclusivity_all(raw.filter(_present("appl_no") & _present("exclusivity_code")), lineage)


# Extract tables (one row per data line, fields already named).


def products_from_entries(entries: DataFrame) -> DataFrame:
    return conform_products(entries, ENTRY_LINEAGE, entry_status())


def patents_from_entries(entries: DataFrame) -> DataFrame:
    return conform_patents(entries, ENTRY_LINEAGE)


def exclusivity_from_entries(entries: DataFrame) -> DataFrame:
    return conform_exclusivity(entries, ENTRY_LINEAGE)


def product_key_rejects(entries: DataFrame) -> DataFrame:
    """Extract product rows dropped by conforming, with the first missing key part."""
    conformed = conform_products_all(entries, ENTRY_LINEAGE, entry_status())
    reason = (
        F.when(F.col("application_number").isNull(), F.lit("application"))
        .when(F.col("product_number").isNull(), F.lit("product"))
        .when(F.col("marketing_status").isNull(), F.lit("status"))
    )
    return conformed.filter(~has_product_key() | F.col("source_id").isNull()).select(
        *ENTRY_LINEAGE, reason.alias("reason")
    )


def patent_key_rejects(entries: DataFrame) -> DataFrame:
    """Extract patent rows dropped for a missing application or patent number."""
    conformed = conform_patents_all(entries, ENTRY_LINEAGE)
    reason = F.when(F.col("application_number").isNull(), F.lit("application")).otherwise(F.lit("patent"))
    return conformed.filter(~has_patent_key()).select(*ENTRY_LINEAGE, reason.alias("reason"))


def exclusivity_key_rejects(entries: DataFrame) -> DataFrame:
    """Extract exclusivity rows dropped for a missing application number or code."""
    conformed = conform_exclusivity_all(entries, ENTRY_LINEAGE)
    reason = F.when(F.col("application_number").isNull(), F.lit("application")).otherwise(F.lit("code"))
    return conformed.filter(~has_exclusivity_key()).select(*ENTRY_LINEAGE, reason.alias("reason"))


def active_products(products: DataFrame) -> DataFrame:
    """Products whose status is not exactly 'DISCN' (case-sensitive); a null status goes."""
    return products.filter(F.col("marketing_status") != F.lit("DISCN"))


# Delimited role files (one row per file, bytes in ``content``).


@dataclass(frozen=True)
class ConformedFiles:
    """Conformed products, patents and exclusivities parsed from role files."""

    products: DataFrame
    patents: DataFrame
    exclusivity: DataFrame


def conform_role_files(role_files: DataFrame, ids: Sequence[str], stage_dir: str | None = None) -> ConformedFiles:
    """Parse and conform role files, each bound to its own header.

    ``role_files`` has release_id, role, status_hint, content and the ``ids``
    columns naming a file; lineage of the output is (release_id, *ids,
    line_number).  Product status is the cleaned type when the file's header
    has a type column, else the file's status hint.

    The lines of all role files are parsed once.  With ``stage_dir`` they are
    written there and read back, so the three record types and every join
    branch that uses them read the parsed lines instead of decoding,
    splitting and shuffling the files again.
    """
    lineage = ("release_id", *ids, "line_number")
    lines = delimited.data_lines(
        delimited.with_header(role_files), ["release_id", *ids, "role", "status_hint"], spread_keys=list(ids)
    )
    if stage_dir is not None:
        lines.write.mode("errorifexists").parquet(stage_dir)
        lines = role_files.sparkSession.read.schema(lines.schema).parquet(stage_dir)
    return conform_lines(lines, lineage)


def conform_lines(lines: DataFrame, lineage: Sequence[str]) -> ConformedFiles:
    """Conform parsed data lines: ``lineage``, role, status_hint, header_names and fields."""
    lines = lines.withColumn("has_type", F.array_contains("header_names", "type"))

    def bound(role: str, names: Sequence[str]) -> DataFrame:
        of_role = lines.filter(F.col("role") == role)
        return delimited.bind_fields(of_role, names, [*lineage, "status_hint", "has_type"])

    status = F.when(F.col("has_type"), clean_field("type")).otherwise(F.col("status_hint"))
    return ConformedFiles(
        conform_products(bound("products", PRODUCT_FIELDS), lineage, status),
        conform_patents(bound("patent", PATENT_FIELDS), lineage),
        conform_exclusivity(bound("exclusivity", EXCLUSIVITY_FIELDS), lineage),
    )
