"""Build small landed data folders for tests (the contents are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)

RELEASES = pa.schema([
    ("release_id", pa.int64()), ("registry", pa.string()), ("release_label", pa.string()), ("edition", pa.int32()),
    ("published_at", pa.timestamp("us", tz="UTC")), ("landed_at", pa.timestamp("us", tz="UTC")),
    ("delivery", pa.string()), ("source_url", pa.string()),
])
FILES = pa.schema([
    ("file_id", pa.int64()), ("release_id", pa.int64()), ("file_path", pa.string()),
    ("modified_at", pa.timestamp("us", tz="UTC")), ("content", pa.binary()),
])
ARCHIVES = pa.schema([
    ("archive_id", pa.int64()), ("release_id", pa.int64()), ("archive_name", pa.string()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("payload", pa.binary()),
])
_ENTRY_COMMON = [("release_id", pa.int64()), ("source_file", pa.string()), ("line_no", pa.int64()),
                 ("extracted_at", pa.timestamp("us", tz="UTC"))]
PRODUCT_ENTRIES = pa.schema(_ENTRY_COMMON + [(c, pa.string()) for c in (
    "ingredient", "df_route", "trade_name", "applicant", "strength", "appl_type", "appl_no", "product_no",
    "te_code", "approval_date", "rld", "type", "applicant_full_name")])
PATENT_ENTRIES = pa.schema(_ENTRY_COMMON + [(c, pa.string()) for c in (
    "appl_type", "appl_no", "product_no", "patent_no", "patent_expire_date_text", "drug_substance_flag",
    "drug_product_flag", "patent_use_code", "delist_flag", "submission_date")])
EXCLUSIVITY_ENTRIES = pa.schema(_ENTRY_COMMON + [(c, pa.string()) for c in (
    "appl_type", "appl_no", "product_no", "exclusivity_code", "exclusivity_date")])

SCHEMAS = {
    "releases": RELEASES, "release_files": FILES, "release_archives": ARCHIVES,
    "product_entries": PRODUCT_ENTRIES, "patent_entries": PATENT_ENTRIES, "exclusivity_entries": EXCLUSIVITY_ENTRIES,
}


def zip_bytes(members: list[tuple[str, bytes | None]]) -> bytes:
    """A ZIP holding the members in order; a None body makes a directory entry."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in members:
            if body is None:
                z.writestr(zipfile.ZipInfo(name if name.endswith("/") else name + "/"), b"")
            else:
                z.writestr(name, body)
    return buf.getvalue()


def write_folder(tables: dict[str, list[dict]]) -> str:
    """Write the given tables (missing ones empty) as Parquet files of a fresh data folder."""
    folder = tempfile.mkdtemp(prefix="tildeflow-landing-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(rows, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def release(release_id: int, delivery: str, registry: str = "RG-T", day: int = 0) -> dict:
    ts = T0 + dt.timedelta(days=day)
    return {"release_id": release_id, "registry": registry, "release_label": ts.strftime("%Y-%m"), "edition": 1,
            "published_at": ts, "landed_at": ts + dt.timedelta(hours=1), "delivery": delivery, "source_url": None}
