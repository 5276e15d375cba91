"""Streaming jobs stop and restart between arrivals and still equal their batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tildeflow.jobs import conformed, landed
from tildeflow.session import new_work_dir
from tildeflow.sources import tables
from tildeflow.streaming.conformed import ConformedProductStream
from tildeflow.streaming.enriched import EnrichedViewStream
from tildeflow.streaming.raw_lines import FILE_SCHEMA, RawLineStream
from tildeflow.streaming.tracking import CompletenessStream, PatentListingStream


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def land(df, landing, order, drops, first):
    """Write drops ``first`` of ``df`` (ordered by ``order``) into ``landing``, one file each."""
    numbered = df.withColumn("_drop", F.ntile(drops).over(Window.orderBy(*order)))
    for d in first:
        numbered.filter(F.col("_drop") == d).drop("_drop").coalesce(1).write.parquet(f"{landing}/drop-{d:03d}")


def test_product_stream_restart(spark, folder):
    entries = tables.read_table(spark, folder, tables.PRODUCT_ENTRIES)
    root = new_work_dir(spark, "t-stream")
    landing = f"{root}/landing"
    job = ConformedProductStream(spark, f"{root}/job")
    order = ["extracted_at", "release_id", "source_file", "line_no"]
    land(entries, landing, order, 4, [1, 2])
    job.run(f"{landing}/*", entries.schema)
    land(entries, landing, order, 4, [3, 4])
    job.run(f"{landing}/*", entries.schema)
    job.run(f"{landing}/*", entries.schema)
    batch = conformed.silver_products(spark, folder)
    assert spark_rows(job.table(batch.schema).select(*batch.columns)) == spark_rows(batch)


def test_raw_line_stream_restart_and_late_file(spark, folder):
    files = tables.read_table(spark, folder, tables.RELEASE_FILES)
    root = new_work_dir(spark, "t-raw-stream")
    landing = f"{root}/landing"
    job = RawLineStream(spark, f"{root}/job")
    # The newest file lands first and the older ones after it: late files are still taken.
    land(files, landing, [F.col("modified_at").desc(), "file_id"], 4, [1])
    job.run(f"{landing}/*")
    land(files, landing, [F.col("modified_at").desc(), "file_id"], 4, [2, 3, 4])
    job.run(f"{landing}/*")
    got = job.table().drop("ingestion_ts")
    batch = landed.bronze_folder_ingest(spark, folder).drop("ingestion_ts")
    assert spark_rows(got) == spark_rows(batch)
    assert job.table().select("ingestion_ts").distinct().count() >= 2
    assert [r.file_path for r in job.unreadable().collect()] == [
        r.file_path for r in landed.unreadable_files(spark, folder).collect()
    ]


def test_raw_line_stream_removes_lines_of_files_without_role(spark, tmp_path):
    """Made-up files: products.txt supersedes rx.txt of its release, and a later copy supersedes a patent file."""
    time = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def drop(name, *files):
        rows = [(i, release, path, time, content) for i, release, path, content in files]
        spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{name}")

    def stored():
        found = spark.read.parquet(job.lines_dir).filter(F.col("data").isNotNull())
        return sorted((r.release_id, r.file_id, r.line_number, r.data) for r in found.collect())

    job = RawLineStream(spark, f"{tmp_path}/job")
    drop("a", (1, 1, "in/rx.txt", b"h\nx"), (2, 1, "in/a/patent.txt", b"p"), (3, 2, "in/rx.txt", b"other"), (4, 1, "readme.md", b"-"))
    job.run(f"{tmp_path}/landing/*")
    assert stored() == [(1, 1, 1, "h"), (1, 1, 2, "x"), (1, 2, 1, "p"), (2, 3, 1, "other")]
    untouched = {p.name for p in (tmp_path / "job/lines/release_id=2/file_id=3").iterdir()}
    drop("b", (5, 1, "in/products.txt", b"new"), (6, 1, "in/b/patent.txt", None))
    job.run(f"{tmp_path}/landing/*")
    left = [(1, 5, 1, "new"), (2, 3, 1, "other")]
    assert stored() == left
    assert [(r.file_id, r.role) for r in job.unreadable().collect()] == [(6, "patent")]
    job.process_batch(spark.read.schema(FILE_SCHEMA).parquet(f"{tmp_path}/landing/b"), 1)
    assert stored() == left
    assert sorted((r.release_id, r.data) for r in job.table().collect()) == [(1, "new"), (2, "other")]
    assert {p.name for p in (tmp_path / "job/lines/release_id=2/file_id=3").iterdir()} == untouched


def test_completeness_stream(spark, folder):
    files = tables.read_table(spark, folder, tables.RELEASE_FILES).select("file_id", "release_id", "file_path", "modified_at")
    releases = tables.read_table(spark, folder, tables.RELEASES)
    root = new_work_dir(spark, "t-complete")
    job = CompletenessStream(spark, f"{root}/job")
    land(files, f"{root}/landing", ["modified_at"], 4, [1])
    job.run(f"{root}/landing/*", files.schema)
    first = spark_rows(job.table(releases))
    assert job.table(releases.limit(0)).count() == 0
    land(files, f"{root}/landing", ["modified_at"], 4, [2, 3, 4])
    job.run(f"{root}/landing/*", files.schema)
    batch = landed.release_completeness(spark, folder).filter(F.col("delivery") == "folder")
    assert spark_rows(job.table(releases)) == spark_rows(batch)
    assert first != spark_rows(batch)


def test_patent_listing_stream(spark, folder):
    entries = tables.read_table(spark, folder, tables.PATENT_ENTRIES)
    releases = tables.read_table(spark, folder, tables.RELEASES)
    root = new_work_dir(spark, "t-listing")
    job = PatentListingStream(spark, f"{root}/job")
    # The latest rows come first, so listings are corrected by late ones.
    order = [F.desc("extracted_at"), "release_id", "line_no"]
    land(entries, f"{root}/landing", order, 5, [1, 2, 3])
    job.run(f"{root}/landing/*", entries.schema, releases.limit(0))
    assert job.table().count() == 0  # no release is known yet
    land(entries, f"{root}/landing", order, 5, [4, 5])
    job.run(f"{root}/landing/*", entries.schema, releases)
    job.renew(releases, releases.select("registry").distinct())
    got = job.table()
    stored = spark.read.parquet(job.updates_dir).drop("batch_id")
    assert stored.count() == stored.distinct().count()
    key = ["registry", "application_number", "product_number", "patent_number"]
    assert got.count() == got.select(*key).distinct().count()
    patents = conformed.silver_patents(spark, folder).filter(F.col("product_number").isNotNull())
    raw = entries.select("release_id", "source_file", "line_no", "extracted_at").distinct()
    expected = (
        patents.join(raw, ["release_id", "source_file", "line_no"])
        .join(releases.select("release_id", "registry"), "release_id")
        .groupBy(*key)
        .agg(F.min(F.struct("extracted_at", "release_id")).alias("f"))
        .select(*key, F.col("f.release_id").alias("first_release_id"), F.col("f.extracted_at").alias("first_extracted_at"))
    )
    assert spark_rows(got) == spark_rows(expected)


def test_batches_do_not_grow_with_files(spark, tmp_path):
    """Made-up rows: nine files that wait are taken in one batch, a later one in a second, and a limit still holds."""
    schema = "release_id long, file_path string"
    spark.range(9).selectExpr("id AS release_id", "'a/patent.txt' AS file_path").repartition(9, "release_id").write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/landing/first")
    files = spark.createDataFrame([], schema).schema
    for name, limit, batches in (("all", None, 1), ("some", 5, 2)):
        job = CompletenessStream(spark, f"{tmp_path}/{name}")
        job.run(f"{tmp_path}/landing/*", files, limit)
        assert len(list((tmp_path / name / "updates").iterdir())) == batches
        assert spark.read.parquet(job.updates_dir).select("release_id").distinct().count() == 9
    spark.createDataFrame([(9, "a/patent.txt")], schema).coalesce(1).write.parquet(f"{tmp_path}/landing/second")
    job = CompletenessStream(spark, f"{tmp_path}/all")
    job.run(f"{tmp_path}/landing/*", files)
    assert {p.name for p in (tmp_path / "all/updates").iterdir()} == {"batch_id=0", "batch_id=1"}


@pytest.mark.parametrize("newest_first, drops", [(False, 2), (True, 3)])
def test_enriched_view_stream(spark, newest_first, drops):
    """Rows in order or newest first, cut differently, with a restart."""
    order = [F.desc("extracted_at") if newest_first else F.asc("extracted_at"), "line_no"]
    path = data_dir("odd")
    names = {"products": tables.PRODUCT_ENTRIES, "patents": tables.PATENT_ENTRIES, "exclusivity": tables.EXCLUSIVITY_ENTRIES}
    entries = {kind: tables.read_table(spark, path, name) for kind, name in names.items()}
    root = new_work_dir(spark, "t-enriched")
    landing = {kind: f"{root}/{kind}/*" for kind in entries}
    schemas = {kind: df.schema for kind, df in entries.items()}
    # All patents come with the last part of the other tables.
    for some in (range(1, drops), [drops]):
        for kind, df in entries.items():
            if kind == "patents":
                some_of_kind = range(1, drops + 1) if drops in some else []
            else:
                some_of_kind = some
            land(df, f"{root}/{kind}", order, drops, some_of_kind)
        (spark.createDataFrame([], schemas["patents"]).coalesce(1).write.mode("ignore").parquet(f"{root}/patents/none"))
        job = EnrichedViewStream(spark, f"{root}/job", schemas)
        job.run(landing, files_per_batch=2)
    assert spark_rows(job.table()) == spark_rows(conformed.gold_view(spark, path))


def test_enriched_view_stream_renews_only_affected_releases(spark, tmp_path):
    """Made-up rows of two releases; the second batch brings a patent for one of them, and is then run again."""
    entries = {
        "products": "release_id long, source_file string, ingredient string, trade_name string, applicant string, strength string, "
        "appl_no string, product_no string, te_code string, approval_date string, rld string, type string",
        "patents": "release_id long, appl_no string, product_no string, patent_no string, patent_expire_date_text string, "
        "drug_substance_flag string, drug_product_flag string, patent_use_code string, delist_flag string, submission_date string",
        "exclusivity": "release_id long, appl_no string, product_no string, exclusivity_code string, exclusivity_date string",
    }
    product = ("products.txt", "I", "T", "A", "1MG", "1", "1", None, None, "Yes", "RX")
    rows = {"products": [(1, *product), (2, *product)], "patents": [], "exclusivity": [(2, "1", "1", "E", None)]}
    for kind, schema in entries.items():
        spark.createDataFrame(rows[kind], schema).coalesce(1).write.parquet(f"{tmp_path}/{kind}/first")
    schemas = {kind: spark.createDataFrame([], schema).schema for kind, schema in entries.items()}
    job = EnrichedViewStream(spark, f"{tmp_path}/job", schemas)
    landing = {kind: f"{tmp_path}/{kind}/*" for kind in entries}
    job.run(landing, files_per_batch=5)
    assert sorted((r.release_id, r.patent_number, r.exclusivity_code) for r in job.table().collect()) == [(1, None, None), (2, None, "E")]
    untouched = {p.name for p in (tmp_path / "job/view/release_id=2").iterdir()}
    patent = spark.createDataFrame([(1, "1", "1", "P", *[None] * 6)], entries["patents"])
    patent.coalesce(1).write.parquet(f"{tmp_path}/patents/second")
    job.run(landing, files_per_batch=5)
    again = spark.read.parquet(f"{tmp_path}/job/rows/batch_id=1").checkpoint()
    job.process_batch(again.select(*job.row_schema.names), 1)
    assert sorted((r.release_id, r.patent_number, r.exclusivity_code) for r in job.table().collect()) == [(1, "P", None), (2, None, "E")]
    assert {p.name for p in (tmp_path / "job/view/release_id=2").iterdir()} == untouched
