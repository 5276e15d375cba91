"""Jobs over landed files and release archives: entries, roles, raw lines and delimited parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tildeflow.functions.paths import is_safe_member_path, unsafe_reason
from tildeflow.functions.text import base_name
from tildeflow.operators import conform, enrich
from tildeflow.plans import storage
from tildeflow.session import new_work_dir
from tildeflow.sources import archives as arc
from tildeflow.sources import delimited, landed, raw_lines, tables

# Expected fields per role, lower case; product files named products.txt also
# carry type.
EXPECTED_FIELDS = {
    landed.PRODUCTS: (
        "ingredient",
        "trade_name",
        "applicant",
        "strength",
        "appl_no",
        "product_no",
        "te_code",
        "approval_date",
        "rld",
    ),
    landed.PATENT: conform.PATENT_FIELDS,
    landed.EXCLUSIVITY: conform.EXCLUSIVITY_FIELDS,
}


# Archives.


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RELEASE_ARCHIVES)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RELEASE_FILES)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file entry of every readable release archive."""
    opened = arc.open_archives(_archives(spark, data_dir))
    return arc.members(opened).select("archive_id", "release_id", "member_path", "member_index", "size_bytes")


def archive_safe_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive entries whose path stays inside the archive root, with base names."""
    entries = arc.safe_members(arc.members(arc.open_archives(_archives(spark, data_dir))))
    return entries.select("archive_id", "release_id", "member_path", "member_index", "member_name")


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that are missing or cannot be opened as ZIP archives."""
    archives = _archives(spark, data_dir)
    bad = arc.unreadable(arc.open_archives(archives))
    return bad.join(archives.select("archive_id", "archive_name"), "archive_id").select(
        "archive_id", "release_id", "archive_name", "reason"
    )


def _safe_entries(spark: SparkSession, data_dir: str, with_content: bool) -> DataFrame:
    return arc.safe_members(arc.members(arc.open_archives(_archives(spark, data_dir), with_content)))


def _archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe archive entries as candidates, without their bytes."""
    return landed.archive_candidates(_safe_entries(spark, data_dir, False))


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates without content (cheap to shuffle)."""
    folder = landed.folder_candidates(_files(spark, data_dir), with_content=False)
    return folder.unionByName(_archive_listing(spark, data_dir))


ROLE_COLUMNS = ("release_id", "source", "object_id", "member_index", "path", "role", "status_hint")


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files and archive entries that carry products, patents or exclusivities."""
    return landed.resolve_roles(_candidates(spark, data_dir)).select(*ROLE_COLUMNS)


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 and size of every landed file with content and every safe archive entry."""
    folder = landed.folder_candidates(_files(spark, data_dir))
    archive = landed.archive_candidates(_safe_entries(spark, data_dir, True))
    return landed.fingerprints(folder.unionByName(archive))


def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """ok / warning / error per file-delivered release by the roles its files fill."""
    archives = _archives(spark, data_dir)
    chosen = landed.latest_readable_archive(archives, arc.open_archives(archives))
    roles = landed.resolve_roles(_candidates(spark, data_dir))
    return landed.completeness(tables.read_table(spark, data_dir, tables.RELEASES), roles, chosen)


def _folder_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each loose file (content-free), keyed by file_id."""
    roles = landed.resolve_roles(landed.folder_candidates(_files(spark, data_dir), with_content=False))
    return roles.select(F.col("object_id").alias("file_id"), "role", "status_hint")


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content cannot be read, with the role they would have had."""
    files = _files(spark, data_dir).filter(F.col("content").isNull()).select("file_id", "release_id", "file_path")
    return files.join(_folder_roles(spark, data_dir).select("file_id", "role"), "file_id", "left").select(
        "file_id", "release_id", "file_path", "role"
    )


def folder_role_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose role files with content: file_id, release_id, path, role, status_hint, content.

    The roles are stored first.  So the planner knows how small they are and sends them to the files, whose bytes stay.
    """
    files = _files(spark, data_dir).filter(F.col("content").isNotNull())
    return files.join(storage.stage(_folder_roles(spark, data_dir), "file-roles"), "file_id").select(
        "file_id", "release_id", F.col("file_path").alias("path"), "role", "status_hint", "content"
    )


ARCHIVE_FILE_COLUMNS = ("archive_id", "release_id", "member_index", "path", "role", "status_hint", "content")


def role_files_of(opened: DataFrame) -> DataFrame:
    """The role files with content among the rows of opened archives, keyed by archive and entry."""
    files = opened.filter(F.col("content").isNotNull())
    return files.withColumn("path", F.col("member_path")).select(*ARCHIVE_FILE_COLUMNS)


def archive_role_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe role entries of readable archives with content; each archive is opened once."""
    return role_files_of(arc.open_role_files(_archives(spark, data_dir)))


# Raw lines.


def folder_raw_lines(spark: SparkSession, data_dir: str, run_ts: dt.datetime, keep_file_id: bool = False) -> DataFrame:
    keep = ["release_id", "file_id"] if keep_file_id else ["release_id"]
    return raw_lines.raw_lines(folder_role_files(spark, data_dir), keep, run_ts)


def bronze_folder_ingest(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append every non-blank line of each release's role files to a raw-line table; return this run's rows."""
    ts = storage.run_timestamp(run_ts)
    store = new_work_dir(spark, "raw-lines")
    lines = folder_raw_lines(spark, data_dir, ts)
    storage.append(lines, store, ["role"])
    stored = storage.read_stored(spark, store, raw_lines.RAW_LINE_COLUMNS, lines.schema)
    return stored.filter(F.col("ingestion_ts") == F.lit(ts))


ARCHIVE_RAW_LINE_COLUMNS = ("archive_id", *raw_lines.RAW_LINE_COLUMNS)


def archive_raw_lines(spark: SparkSession, data_dir: str, run_ts: dt.datetime) -> DataFrame:
    return raw_lines.raw_lines(archive_role_files(spark, data_dir), ["archive_id", "release_id"], run_ts)


def bronze_archive_ingest(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Unpack each archive in memory and append the non-blank lines of its role files; return this run's rows."""
    ts = storage.run_timestamp(run_ts)
    store = new_work_dir(spark, "archive-raw-lines")
    lines = archive_raw_lines(spark, data_dir, ts)
    storage.append(lines, store, ["role"])
    stored = storage.read_stored(spark, store, ARCHIVE_RAW_LINE_COLUMNS, lines.schema)
    return stored.filter(F.col("ingestion_ts") == F.lit(ts))


def encoding_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed files holding U+FFFD replacement characters."""
    lines = folder_raw_lines(spark, data_dir, storage.run_timestamp())
    bad = F.length("data") - F.length(F.regexp_replace("data", "�", ""))
    return lines.select("release_id", "source_file", "line_number", bad.cast("int").alias("bad_chars")).filter(
        F.col("bad_chars") > 0
    )


# Delimited parsing.


def _parsed_lines(
    spark: SparkSession,
    data_dir: str,
    keep=("file_id", "release_id", "role", "status_hint", "path"),
    role: str | None = None,
) -> DataFrame:
    files = folder_role_files(spark, data_dir)
    if role is not None:
        files = files.filter(F.col("role") == role)
    return delimited.data_lines(delimited.with_header(files), list(keep), spread_keys=["file_id"])


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every data line of the landed role files, bound to its file's header."""
    lines = _parsed_lines(spark, data_dir, ("file_id", "release_id"))
    return delimited.long_fields(lines, ["file_id", "release_id"])


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed role file: its header and which expected fields it lacks or adds."""
    files = delimited.with_header(folder_role_files(spark, data_dir).filter(F.length("content") > 0))
    expected = (
        F.when(F.col("role") == landed.PRODUCTS, F.array(*[F.lit(f) for f in EXPECTED_FIELDS[landed.PRODUCTS]]))
        .when(F.col("role") == landed.PATENT, F.array(*[F.lit(f) for f in EXPECTED_FIELDS[landed.PATENT]]))
        .otherwise(F.array(*[F.lit(f) for f in EXPECTED_FIELDS[landed.EXCLUSIVITY]]))
    )
    expected = F.when(
        F.lower(base_name("path")) == landed.PRODUCT_FILE, F.concat(expected, F.array(F.lit("type")))
    ).otherwise(expected)
    header = F.coalesce(F.col("header_names"), F.array().cast("array<string>"))
    return files.select(
        "file_id",
        "release_id",
        "role",
        F.array_join(header, ",").alias("header_text"),
        F.array_join(F.array_except(expected, header), ",").alias("missing_fields"),
        F.array_join(F.array_except(header, expected), ",").alias("extra_fields"),
    )


def ragged_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of landed role files whose field count differs from the header's."""
    return delimited.ragged(_parsed_lines(spark, data_dir, ("file_id", "release_id")), ["file_id", "release_id"])


def _conformed_files(spark: SparkSession, data_dir: str) -> conform.ConformedFiles:
    return conform.conform_role_files(
        folder_role_files(spark, data_dir), ["file_id"], stage_dir=new_work_dir(spark, "parsed-lines")
    )


def silver_products_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed product records of every landed product file, bound by header name."""
    return _conformed_files(spark, data_dir).products


def silver_patents_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed patent records of every landed patent file."""
    return _conformed_files(spark, data_dir).patents


def silver_exclusivity_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed exclusivity records of every landed exclusivity file."""
    return _conformed_files(spark, data_dir).exclusivity


def gold_view_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view of releases landed as loose files."""
    c = _conformed_files(spark, data_dir)
    return enrich.enrich(c.products, c.patents, c.exclusivity)


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed role file: raw lines, data lines, conformed rows and rows dropped."""
    files = folder_role_files(spark, data_dir).select("file_id", "release_id", "role")
    raw = (
        folder_raw_lines(spark, data_dir, storage.run_timestamp(), keep_file_id=True)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("raw_lines"))
    )
    c = _conformed_files(spark, data_dir)
    conformed = (
        c.products.select("file_id")
        .unionByName(c.patents.select("file_id"))
        .unionByName(c.exclusivity.select("file_id"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("conformed"))
    )
    joined = files.join(raw, "file_id", "left").join(conformed, "file_id", "left")
    raw_n = F.coalesce("raw_lines", F.lit(0)).cast("bigint")
    data_n = F.when(raw_n > 0, raw_n - 1).otherwise(F.lit(0)).cast("bigint")
    conf_n = F.coalesce("conformed", F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "release_id",
        "role",
        raw_n.alias("raw_lines"),
        data_n.alias("data_lines"),
        conf_n.alias("conformed"),
        (data_n - conf_n).alias("dropped"),
    )


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each file-delivered release contains: files, bytes, role files and rejected entries."""
    files = _files(spark, data_dir)
    folder_roles = _folder_roles(spark, data_dir).select("file_id", F.lit(1).alias("has_role"))
    folder = (
        files.select("file_id", "release_id", F.coalesce(F.length("content"), F.lit(0)).alias("n"))
        .join(folder_roles, "file_id", "left")
        .groupBy("release_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("bigint").alias("total_bytes"),
            F.count("has_role").alias("role_files"),
        )
        .select(
            F.lit(landed.FOLDER).alias("source"),
            F.col("release_id").alias("object_id"),
            "release_id",
            "files",
            "total_bytes",
            "role_files",
            F.lit(0).cast("bigint").alias("unsafe_entries"),
            F.lit(True).alias("readable"),
        )
    )
    opened = arc.open_archives(_archives(spark, data_dir))
    entries = arc.members(opened)
    safe = arc.safe_members(entries)
    roles = landed.resolve_roles(landed.archive_candidates(safe))
    role_counts = roles.groupBy(F.col("object_id").alias("archive_id")).agg(F.count(F.lit(1)).alias("role_files"))
    entry_counts = entries.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.sum((~is_safe_member_path(F.col("member_path"))).cast("int")).alias("unsafe_entries"),
    )
    status = opened.groupBy("archive_id", "release_id").agg(F.max(F.col("reason").isNull().cast("int")).alias("ok"))
    archive = (
        status.join(entry_counts, "archive_id", "left")
        .join(role_counts, "archive_id", "left")
        .select(
            F.lit(landed.ARCHIVE).alias("source"),
            F.col("archive_id").alias("object_id"),
            "release_id",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
            F.coalesce("role_files", F.lit(0)).cast("bigint").alias("role_files"),
            F.coalesce("unsafe_entries", F.lit(0)).cast("bigint").alias("unsafe_entries"),
            (F.col("ok") == 1).alias("readable"),
        )
    )
    return folder.unionByName(archive)


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose payload equals one fetched earlier, with that first archive's id."""
    archives = _archives(spark, data_dir).filter(F.col("payload").isNotNull())
    hashed = archives.select(
        "archive_id",
        "release_id",
        "fetched_at",
        F.md5("payload").alias("md5"),
        F.sha2("payload", 256).alias("sha256"),
        F.length("payload").alias("n"),
    )
    first = hashed.groupBy("md5", "sha256", "n").agg(
        F.min(F.struct("fetched_at", "archive_id"))["archive_id"].alias("duplicate_of")
    )
    return (
        hashed.join(first, ["md5", "sha256", "n"])
        .filter(F.col("archive_id") != F.col("duplicate_of"))
        .select("archive_id", "release_id", "duplicate_of", "md5")
    )


BRONZE_DEDUPE_COLUMNS = ("archive_id", "release_id", "source_file", "source_hash", "line_number", "data", "role")


def dedupe_raw_lines(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """One row per (release, file, hash, line number): the one from the earliest-fetched archive."""
    fetched = archives.select("archive_id", "fetched_at")
    keyed = lines.join(fetched, "archive_id")
    kept = keyed.groupBy("release_id", "source_file", "source_hash", "line_number").agg(
        F.min(F.struct("fetched_at", "archive_id", "data", "role")).alias("k")
    )
    return kept.select(
        F.col("k.archive_id").alias("archive_id"),
        "release_id",
        "source_file",
        "source_hash",
        "line_number",
        F.col("k.data").alias("data"),
        F.col("k.role").alias("role"),
    )


def bronze_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive raw-line table without lines stored twice by repeated archive loads."""
    ts = storage.run_timestamp()
    store = new_work_dir(spark, "archive-raw-lines")
    lines = archive_raw_lines(spark, data_dir, ts)
    storage.append(lines, store, ["role"])
    stored = storage.read_stored(spark, store, ARCHIVE_RAW_LINE_COLUMNS, lines.schema)
    deduped_path = new_work_dir(spark, "archive-raw-lines-deduped")
    deduped = dedupe_raw_lines(stored, _archives(spark, data_dir))
    storage.append(deduped, deduped_path, ["role"])
    return storage.read_stored(spark, deduped_path, BRONZE_DEDUPE_COLUMNS, deduped.schema)


def unsafe_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of readable archives rejected because their path leaves the archive root, with the reason."""
    entries = arc.members(arc.open_archives(_archives(spark, data_dir)))
    return entries.select(
        "archive_id", "release_id", "member_path", "member_index", unsafe_reason(F.col("member_path")).alias("reason")
    ).filter(F.col("reason").isNotNull())


# Lower-case base names that can carry a role.
ROLE_NAMES = (landed.PRODUCT_FILE, *landed.SPLIT_PRODUCT_FILES, landed.PATENT_FILE, landed.EXCLUSIVITY_FILE)


def skipped_inputs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file, archive entry and archive that loads leave out, with the reason.

    Reasons: 'unreadable' (a file without content), 'unsafe_<why>' (an entry
    whose path leaves the archive root), 'superseded' (a role file name that
    lost to a later copy, or split product files when products.txt is
    present), 'no_role' (any other name), 'damaged' (an archive entry with a
    role that cannot be unpacked), and 'archive_missing' or 'archive_corrupt'
    for whole archives.
    """
    # Loose files have no member index; -1 stands in so the key has no nulls.
    entry = F.coalesce(F.col("member_index"), F.lit(-1)).alias("entry")
    candidates = _candidates(spark, data_dir).select("*", entry)
    roles = landed.resolve_roles(candidates.drop("entry")).select("source", "object_id", entry)
    name = F.lower(base_name("path"))
    without_role = candidates.join(roles, ["source", "object_id", "entry"], "left_anti").select(
        "source",
        "object_id",
        "member_index",
        "release_id",
        "path",
        F.when(name.isin(*ROLE_NAMES), F.lit("superseded")).otherwise(F.lit("no_role")).alias("reason"),
    )
    folder_roles = roles.filter(F.col("source") == landed.FOLDER).select(F.col("object_id").alias("file_id"))
    unreadable = (
        _files(spark, data_dir)
        .filter(F.col("content").isNull())
        .join(folder_roles, "file_id", "left_semi")
        .select(
            F.lit(landed.FOLDER).alias("source"),
            F.col("file_id").alias("object_id"),
            F.lit(None).cast("int").alias("member_index"),
            "release_id",
            F.col("file_path").alias("path"),
            F.lit("unreadable").alias("reason"),
        )
    )
    unsafe = unsafe_archive_entries(spark, data_dir).select(
        F.lit(landed.ARCHIVE).alias("source"), F.col("archive_id").alias("object_id"), "member_index", "release_id",
        F.col("member_path").alias("path"), F.concat(F.lit("unsafe_"), "reason").alias("reason"),
    )
    archive_roles = roles.filter(F.col("source") == landed.ARCHIVE).select(
        F.col("object_id").alias("archive_id"), F.col("entry").alias("member_index")
    )
    damaged = (
        _safe_entries(spark, data_dir, True)
        .filter(F.col("reason") == arc.DAMAGED)
        .join(archive_roles, ["archive_id", "member_index"], "left_semi")
        .select(
            F.lit(landed.ARCHIVE).alias("source"), F.col("archive_id").alias("object_id"), "member_index", "release_id",
            F.col("member_path").alias("path"), "reason",
        )
    )
    archives = unreadable_archives(spark, data_dir).select(
        F.lit(landed.ARCHIVE).alias("source"), F.col("archive_id").alias("object_id"),
        F.lit(None).cast("int").alias("member_index"), "release_id", F.col("archive_name").alias("path"),
        F.concat(F.lit("archive_"), "reason").alias("reason"),
    )
    return without_role.unionByName(unreadable).unionByName(unsafe).unionByName(damaged).unionByName(archives)
