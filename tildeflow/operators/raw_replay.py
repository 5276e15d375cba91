"""Conforming stored raw lines, as after a change of the conforming rules, without the files they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.functions.lines import drop_bom, split_fields
from tildeflow.functions.text import status_hint
from tildeflow.operators import conform
from tildeflow.plans import storage
from tildeflow.sources.delimited import field_names

# A file is what one load stored under one name; loose files have no archive.
FILE = ("release_id", "archive_id", "source_file")


def stored_once(lines: DataFrame) -> DataFrame:
    """Lines of each file as last stored, each line once, however often its load was stored."""
    lines = lines.withColumn("archive_id", F.coalesce("archive_id", F.lit(-1)))
    last = lines.groupBy(*FILE).agg(F.max("ingestion_ts").alias("ingestion_ts"))
    lines = lines.join(storage.stage(last, "stored-files"), [*FILE, "ingestion_ts"], "left_semi")
    return lines.groupBy(*FILE, "line_number").agg(F.min(F.struct("data", "role")).alias("line")).select(*FILE, "line_number", "line.*")


def conform_raw_lines(lines: DataFrame, archives: DataFrame) -> conform.ConformedFiles:
    """Conformed rows of raw lines (release_id, archive_id, source_file, ingestion_ts, line_number, data, role).

    Of a release's archives that have lines of product files only the one fetched last counts (``archives``: archive_id,
    fetched_at; ties: the higher id), and lines of its other archives are left out.  The first line of a file is its
    header, after a leading byte-order mark; a line that holds nothing else is no line.
    """
    data = F.when(F.col("line_number") == 1, drop_bom(F.col("data"))).otherwise(F.col("data"))
    lines = storage.stage(stored_once(lines).withColumn("data", data).filter(F.col("data") != ""), "stored-lines")
    products = lines.filter((F.col("role") == "products") & (F.col("archive_id") >= 0)).select("release_id", "archive_id").distinct()
    counting = products.join(archives, "archive_id", "left").groupBy("release_id").agg(
        F.max(F.struct("fetched_at", "archive_id"))["archive_id"].alias("archive_id")
    )
    loose = lines.filter(F.col("archive_id") < 0).select("release_id", "archive_id").distinct()
    counting = storage.stage(counting.unionByName(loose), "counting-archives")
    headers = lines.groupBy(*FILE).agg(F.min(F.struct("line_number", "data")).alias("header"))
    headers = headers.join(counting, ["release_id", "archive_id"], "left_semi").select(
        *FILE, F.col("header.line_number").alias("header_line"), field_names(F.col("header.data")).alias("header_names")
    )
    # Headers are few; stored, they are sent to the lines instead of dealing the lines out by file.
    rows = lines.join(storage.stage(headers, "stored-headers"), list(FILE)).filter(F.col("line_number") > F.col("header_line"))
    hint = F.when(F.col("role") == "products", status_hint("source_file"))
    rows = rows.select(*FILE, "line_number", "role", hint.alias("status_hint"), "header_names", split_fields(F.col("data")).alias("fields"))
    return conform.conform_lines(rows, [*FILE, "line_number"])
