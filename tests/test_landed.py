"""Landed files and archives: entries, roles, raw lines and delimited parsing against plain Python."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.landing import T0, release, write_folder, zip_bytes
from tildeflow.functions.paths import is_safe_member_path, stays_inside
from tildeflow.jobs import landed

# Made-up listing files for the tests.
PRODUCTS = (
    "﻿ Ingredient ~TRADE_NAME~Applicant~Strength~Appl_No~Product_No~Approval_Date~RLD~Type~Notes\r\n"
    "ASPIRIN~ASPRO~ACME~10MG~1234~1~Jan 1, 2020~Yes~RX~x\r\n"
    "\r\n"
    "   \r\n"
    '"IBU~PROFEN"~"SAY ""HI"""~ACME~5MG~000002~002~Feb 30, 2020~no~OTC\n'
    "SHORT~ROW\n"
    "TOO~MANY~FIELDS~1MG~000003~003~Mar 3, 2021~YES~DISCN~n~extra~more\n"
    "BAD\x80BYTE~B~C~1MG~000004~004~~~RX~\n"
    "NOAPP~N~C~1MG~~005~~~RX~\n"
).encode("utf-8", errors="surrogateescape")
PRODUCTS = PRODUCTS.replace(b"BAD\xc2\x80BYTE", b"BAD\x80BYTE")
PATENT = b"Appl_No~Product_No~Patent_No~Patent_Expire_Date_Text~Delist_Flag\n001234~001~P1~Jan 2, 2030~Y\n~001~P2~~\n"
RX = b"Ingredient~Trade_Name~Applicant~Strength~Appl_No~Product_No~TE_Code~Approval_Date~RLD\nA~B~C~D~9~1~~~No\n"
OTC = b"Ingredient~Trade_Name~Applicant~Strength~Appl_No~Product_No~TE_Code~Approval_Date~RLD\nE~F~G~H~8~2~~~Yes\n"


@pytest.fixture(scope="module")
def folder():
    files = [
        # Release 1: full folder with a readme and an unreadable file.
        (11, 1, "landing/r1/products.txt", PRODUCTS),
        (12, 1, "landing/r1/patent.txt", PATENT),
        (13, 1, "landing/r1/exclusivity.txt", b""),
        (14, 1, "landing/r1/readme.txt", None),
        # Release 2: split product files only, one upper-case name, two copies of rx.txt.
        (21, 2, "landing/r2/RX.txt", RX),
        (22, 2, "landing/r2/a/rx.txt", RX),
        (23, 2, "landing/r2/otc.txt", OTC),
        # Release 3: only a patent file.
        (31, 3, "landing/r3/patent.txt", PATENT),
    ]
    archives = [
        (101, 4, zip_bytes([("data/", None), ("old/products.txt", RX), ("data/products.txt", PRODUCTS),
                            ("../evil.txt", b"x"), ("/abs.txt", b"y"), ("patent.txt", PATENT), ("readme.txt", b"hello")])),
        (102, 4, zip_bytes([("data/", None), ("old/products.txt", RX), ("data/products.txt", PRODUCTS),
                            ("../evil.txt", b"x"), ("/abs.txt", b"y"), ("patent.txt", PATENT), ("readme.txt", b"hello")])),
        (103, 5, zip_bytes([])),
        (104, 5, zip_bytes([("products.txt", PRODUCTS)])[:40]),
        (105, 5, None),
    ]
    tables = {
        "releases": [release(1, "folder", day=1), release(2, "folder", day=2), release(3, "folder", day=3),
                     release(4, "archive", day=4), release(5, "archive", day=5), release(6, "folder", day=6)],
        "release_files": [
            {"file_id": f, "release_id": r, "file_path": p, "modified_at": T0, "content": c} for f, r, p, c in files
        ],
        "release_archives": [
            {"archive_id": a, "release_id": r, "archive_name": f"a{a}.zip", "fetched_at": T0, "payload": p}
            for a, r, p in archives
        ],
    }
    return {"dir": write_folder(tables), "files": files, "archives": archives}


def python_members(archives):
    out = []
    for archive_id, release_id, payload in archives:
        if payload is None:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(payload))
        except zipfile.BadZipFile:
            continue
        infos = [i for i in z.infolist() if not i.is_dir()]
        out += [(archive_id, release_id, i.filename, n, i.file_size) for n, i in enumerate(infos)]
    return sorted(out)


def test_archive_members(spark, folder):
    got = sorted(tuple(r) for r in landed.archive_members(spark, folder["dir"]).collect())
    assert got == python_members(folder["archives"])


def test_safe_members_and_unreadable(spark, folder):
    safe = sorted((r.archive_id, r.member_path, r.member_name) for r in landed.archive_safe_members(spark, folder["dir"]).collect())
    assert safe == sorted(
        (a, p, p.split("/")[-1]) for a in (101, 102) for p in ("old/products.txt", "data/products.txt", "patent.txt", "readme.txt")
    )
    bad = sorted((r.archive_id, r.reason) for r in landed.unreadable_archives(spark, folder["dir"]).collect())
    assert bad == [(104, "corrupt"), (105, "missing")]


def test_unsafe_entries(spark, folder):
    got = sorted((r.archive_id, r.member_path, r.reason) for r in landed.unsafe_archive_entries(spark, folder["dir"]).collect())
    assert got == sorted(
        (a, p, reason) for a in (101, 102) for p, reason in (("../evil.txt", "escapes_root"), ("/abs.txt", "absolute"))
    )


def test_fingerprints(spark, folder):
    rows = {(r.source, r.object_id, r.member_index): r for r in landed.file_fingerprints(spark, folder["dir"]).collect()}
    assert rows[("folder", 11, None)].md5 == hashlib.md5(PRODUCTS).hexdigest()
    assert rows[("folder", 13, None)].md5 == "d41d8cd98f00b204e9800998ecf8427e"
    assert ("folder", 14, None) not in rows
    readme = rows[("archive", 101, 5)]
    assert (readme.md5, readme.size_bytes) == ("5d41402abc4b2a76b9719d911017c592", 5)
    assert not any(k[0] == "archive" and k[1] == 101 and rows[k].path.startswith(("..", "/")) for k in rows)


def test_roles(spark, folder):
    got = sorted(
        (r.source, r.object_id, r.role, r.status_hint) for r in landed.resolve_roles(spark, folder["dir"]).collect()
    )
    assert got == sorted([
        ("folder", 11, "products", "RX"), ("folder", 12, "patent", None), ("folder", 13, "exclusivity", None),
        ("folder", 22, "products", "RX"), ("folder", 23, "products", "OTC"), ("folder", 31, "patent", None),
        ("archive", 101, "products", "RX"), ("archive", 101, "patent", None),
        ("archive", 102, "products", "RX"), ("archive", 102, "patent", None),
    ])
    # The later of two products.txt entries (data/ after old/) holds the role.
    archive_products = [r for r in landed.resolve_roles(spark, folder["dir"]).collect()
                        if r.source == "archive" and r.role == "products"]
    assert {r.path for r in archive_products} == {"data/products.txt"}


def test_completeness(spark, folder):
    got = sorted(tuple(r) for r in landed.release_completeness(spark, folder["dir"]).collect())
    assert got == [
        (1, "folder", True, True, True, "ok"),
        (2, "folder", True, False, False, "warning"),
        (3, "folder", False, True, False, "error"),
        (4, "archive", True, True, False, "warning"),
        (5, "archive", False, False, False, "error"),
        (6, "folder", False, False, False, "error"),
    ]


def test_unreadable_files(spark, folder):
    assert [tuple(r) for r in landed.unreadable_files(spark, folder["dir"]).collect()] == [
        (14, 1, "landing/r1/readme.txt", None)
    ]


def python_raw_lines(content: bytes):
    text = content.decode("utf-8", errors="replace")
    for n, line in enumerate(re.split(r"\r\n|\r|\n", text), start=1):
        if line.strip():
            yield n, line.strip()


def test_bronze_folder_matches_python(spark, folder):
    got = sorted(
        (r.release_id, r.source_file, r.line_number, r.data, r.role, r.source_hash)
        for r in landed.bronze_folder_ingest(spark, folder["dir"]).collect()
    )
    roles = {11: "products", 12: "patent", 13: "exclusivity", 22: "products", 23: "products", 31: "patent"}
    expected = sorted(
        (r, p.split("/")[-1], n, line, roles[f], hashlib.md5(c).hexdigest())
        for f, r, p, c in folder["files"] if f in roles
        for n, line in python_raw_lines(c)
    )
    assert got == expected
    header = [g for g in got if g[1] == "products.txt" and g[2] == 1][0]
    assert header[3].startswith("﻿")
    assert any("�" in g[3] for g in got)


def python_fields(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = line.find("~", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def python_scan(content: bytes):
    text = content.decode("utf-8", errors="replace")
    text = text[1:] if text.startswith("﻿") else text
    lines = [(n, l) for n, l in enumerate(re.split(r"\r\n|\r|\n", text), start=1) if l != ""]
    if not lines:
        return []
    names = [f.strip().lower() for f in python_fields(lines[0][1])]
    out = []
    for n, line in lines[1:]:
        fields = python_fields(line)
        for i, name in enumerate(names):
            value = fields[i] if i < len(fields) else None
            out.append((n, i, name, value if value else None))
    return out


def test_delimited_scan_matches_python(spark, folder):
    got = sorted(
        (r.file_id, r.line_number, r.field_index, r.field_name, r.value)
        for r in landed.delimited_scan(spark, folder["dir"]).collect()
    )
    roles = {11, 12, 13, 22, 23, 31}
    expected = sorted((f, *row) for f, r, p, c in folder["files"] if f in roles for row in python_scan(c))
    assert got == expected


def test_ragged_and_drift(spark, folder):
    ragged = sorted(tuple(r) for r in landed.ragged_rows_report(spark, folder["dir"]).collect() if r.file_id == 11)
    assert ragged == [(11, 1, 4, 1, 10), (11, 1, 5, 9, 10), (11, 1, 6, 2, 10), (11, 1, 7, 12, 10)]
    drift = {r.file_id: r for r in landed.header_drift_report(spark, folder["dir"]).collect()}
    assert drift[11].missing_fields == "te_code" and drift[11].extra_fields == "notes"
    assert drift[12].missing_fields == "drug_substance_flag,drug_product_flag,patent_use_code,submission_date"
    assert 13 not in drift


def test_silver_from_files(spark, folder):
    rows = {(r.file_id, r.line_number): r for r in landed.silver_products_from_files(spark, folder["dir"]).collect()}
    a = rows[(11, 2)]
    assert (a.application_number, a.product_number, a.marketing_status, a.is_rld, a.te_code) == (
        "001234", "001", "RX", True, None
    )
    assert str(a.approval_date) == "2020-01-01"
    q = rows[(11, 5)]
    assert (q.ingredient, q.trade_name, q.approval_date, q.is_rld) == ("IBU~PROFEN", 'SAY "HI"', None, False)
    assert (11, 6) not in rows and (11, 9) not in rows
    assert rows[(11, 7)].marketing_status == "DISCN"
    assert rows[(23, 2)].marketing_status == "OTC" and rows[(22, 2)].marketing_status == "RX"
    patents = [tuple(r) for r in landed.silver_patents_from_files(spark, folder["dir"]).collect() if r.file_id == 12]
    assert len(patents) == 1 and patents[0][3:6] == ("001234", "001", "P1")


def test_skipped_inputs(spark, folder):
    got = sorted(
        (r.source, r.object_id, r.member_index, r.reason)
        for r in landed.skipped_inputs_report(spark, folder["dir"]).collect()
    )
    expected = [
        ("folder", 14, None, "no_role"),
        ("folder", 21, None, "superseded"),
    ]
    for a in (101, 102):
        expected += [("archive", a, 0, "superseded"), ("archive", a, 5, "no_role"),
                     ("archive", a, 2, "unsafe_escapes_root"), ("archive", a, 3, "unsafe_absolute")]
    expected += [("archive", 104, None, "archive_corrupt"), ("archive", 105, None, "archive_missing")]
    assert got == sorted(expected, key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2], t[3]))


def test_damaged_encoding(spark, folder):
    got = landed.encoding_damage_report(spark, folder["dir"]).collect()
    assert [(r.release_id, r.line_number, r.bad_chars) for r in got] == [(1, 8, 1)]


def test_files_to_enriched_view(spark, folder):
    assert landed.silver_exclusivity_from_files(spark, folder["dir"]).count() == 0
    gold = landed.gold_view_from_files(spark, folder["dir"]).collect()
    listed = [(r.release_id, r.application_number, r.patent_number) for r in gold if r.patent_number]
    assert listed == [(1, "001234", "P1")]
    counts = {r.file_id: r for r in landed.bronze_silver_reconciliation(spark, folder["dir"]).collect()}
    assert tuple(counts[12])[3:] == (3, 2, 1, 1)
    assert tuple(counts[13])[3:] == (0, 0, 0, 0)


@pytest.fixture(scope="module")
def archives(spark):
    """One archive fetched twice, and one whose product file was corrupted for the test."""
    good = zip_bytes([("products.txt", RX), ("patent.txt", PATENT)])
    start = 30 + len("products.txt")
    damaged = good[:start] + bytes(b ^ 0xFF for b in good[start : start + 20]) + good[start + 20 :]
    rows = [(1, 1, 0, good), (2, 1, 1, good), (3, 2, 0, damaged)]
    return write_folder({
        "releases": [release(1, "archive"), release(2, "archive")],
        "release_archives": [
            {"archive_id": a, "release_id": r, "archive_name": f"a{a}.zip", "fetched_at": T0.replace(hour=h), "payload": p}
            for a, r, h, p in rows
        ],
    })


def test_damaged_entry_is_reported(spark, archives):
    got = landed.skipped_inputs_report(spark, archives).collect()
    assert [(r.object_id, r.path, r.reason) for r in got] == [(3, "products.txt", "damaged")]
    assert landed.unreadable_archives(spark, archives).count() == 0


def test_archive_fetched_twice(spark, archives):
    assert [tuple(r)[:3] for r in landed.duplicate_archives(spark, archives).collect()] == [(2, 1, 1)]
    lines = landed.bronze_archive_ingest(spark, archives).groupBy("archive_id").count().collect()
    assert sorted(map(tuple, lines)) == [(1, 5), (2, 5), (3, 3)]
    kept = landed.bronze_dedupe(spark, archives).groupBy("archive_id").count().collect()
    assert sorted(map(tuple, kept)) == [(1, 5), (3, 3)]
    manifest = landed.release_manifest(spark, archives).orderBy("object_id").first()
    assert tuple(manifest) == ("archive", 1, 1, 2, len(RX) + len(PATENT), 2, 0, True)


@pytest.mark.parametrize("where", ["sf0.01", "odd", None])
def test_archive_roles_are_those_of_the_general_rule(spark, folder, where):
    """Roles decided while an archive is open equal those resolved over the list of all entries."""
    path = data_dir(where) if where else folder["dir"]
    general = landed.resolve_roles(spark, path).filter("source = 'archive'")
    general = general.selectExpr("object_id", "release_id", "member_index", "path", "role", "status_hint")
    opened = landed.archive_role_files(spark, path).drop("content")
    assert spark_rows(opened) == spark_rows(general)
    assert landed.bronze_archive_ingest(spark, path).count() > 0
    assert landed.archive_role_files(spark, path)._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_paths_that_leave_the_root(spark):
    paths = ["a/b", "/a", "\\a", "C:x", "..", "a/../..", "a/../b", "./x", "a//..//b", "", "a/./../..", "é:a"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    safe = {r.path for r in rows.filter(is_safe_member_path(F.col("path"))).collect()}
    assert {p for p in paths if stays_inside(p)} == safe
