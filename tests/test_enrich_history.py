"""Enriched view edge cases, merged histories and reruns of loads, on made-up extract rows."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tests.landing import T0, release, write_folder
from tildeflow.jobs import conformed, history
from tildeflow.operators import enrich
from tildeflow.session import new_work_dir


def product(rel, line, appl, prod, status, source="products.txt", strength="1MG", trade="T", ingredient="I"):
    return {"release_id": rel, "source_file": source, "line_no": line, "extracted_at": T0, "ingredient": ingredient,
            "df_route": None, "trade_name": trade, "applicant": "A", "strength": strength, "appl_type": "N",
            "appl_no": appl, "product_no": prod, "te_code": None, "approval_date": "Jan 1, 2000", "rld": "Yes",
            "type": status, "applicant_full_name": None}


def patent(rel, line, appl, prod, number, expiry="Jan 1, 2030", delist="N"):
    return {"release_id": rel, "source_file": "patent.txt", "line_no": line, "extracted_at": T0, "appl_type": "N",
            "appl_no": appl, "product_no": prod, "patent_no": number, "patent_expire_date_text": expiry,
            "drug_substance_flag": "Y", "drug_product_flag": None, "patent_use_code": None, "delist_flag": delist,
            "submission_date": None}


def excl(rel, line, appl, prod, code, end="Jan 1, 2031"):
    return {"release_id": rel, "source_file": "exclusivity.txt", "line_no": line, "extracted_at": T0,
            "appl_type": "N", "appl_no": appl, "product_no": prod, "exclusivity_code": code, "exclusivity_date": end}


@pytest.fixture(scope="module")
def scenario():
    # Made up for the tests: shared patents, padded keys, a hidden status in three spellings, and orphans.
    tables = {
        "releases": [release(1, "extract", day=1), release(2, "extract", day=2), release(3, "extract", day=3)],
        "product_entries": [
            product(1, 2, "20417", "2", "OTC"), product(1, 3, "20417", "3", "OTC"), product(1, 4, "88", "12", "discn"),
            product(1, 5, "610", "1", " DISCN "), product(1, 6, "611", "1", "DISCN"),
            product(1, 7, None, "1", "RX"), product(1, 9, "7", "1", "RX", strength=None),
            # Release 2: one product with 2 patents and 3 exclusivities, and a status change.
            product(2, 2, "9", "1", "RX"), product(2, 3, "20417", "3", "DISCN"),
            # Release 3: same product as release 2, listed twice.
            product(3, 2, "9", "1", "RX"), product(3, 3, "9", "1", "RX"),
        ],
        "patent_entries": [
            patent(1, 2, "20417", "002", "Q7"), patent(1, 3, "20417", "3", "Q7"), patent(1, 4, "020417", "3", "Q8"),
            patent(1, 5, "20417", "4", "UNLISTED"), patent(1, 6, "88", None, "NOPRODUCT"), patent(1, 7, "611", "1", "Q9"),
            patent(2, 2, "9", "1", "P9"), patent(2, 3, "9", "1", "P10", expiry=None),
            patent(3, 2, "9", "1", "P9", expiry="Feb 2, 2032"),
        ],
        "exclusivity_entries": [
            excl(1, 2, "20417", "3", "X1"), excl(1, 3, "20417", "3", "X2"), excl(1, 4, "88", "12", "X1"),
            excl(2, 2, "9", "1", "A"), excl(2, 3, "9", "1", "B"), excl(2, 4, "9", "1", "C"),
        ],
    }
    return write_folder(tables)


def test_gold_main_scenario(spark, scenario):
    gold = conformed.gold_view(spark, scenario).filter(F.col("release_id") == 1)
    got = sorted(((r.application_number, r.marketing_status, r.patent_number, r.exclusivity_code) for r in gold.collect()), key=str)
    assert got == [
        ("000007", "RX", None, None), ("000088", "discn", None, "X1"), ("020417", "OTC", "Q7", "X1"),
        ("020417", "OTC", "Q7", "X2"), ("020417", "OTC", "Q7", None), ("020417", "OTC", "Q8", "X1"),
        ("020417", "OTC", "Q8", "X2"),
    ]
    with_disc = conformed.gold_with_discontinued(spark, scenario).filter(F.col("release_id") == 1)
    assert with_disc.count() == 9


def test_fanout_and_flags(spark, scenario):
    gold = conformed.gold_view(spark, scenario).filter(F.col("release_id") == 2).collect()
    assert len(gold) == 2 * 3
    assert {r.is_drug_substance for r in gold} == {True} and {r.is_drug_product for r in gold} == {False}
    bare = conformed.gold_view(spark, scenario).filter((F.col("release_id") == 1) & (F.col("application_number") == "000088")).collect()
    assert bare[0].is_drug_substance is None and bare[0].is_delisted is None


def test_empty_sides_keep_types(spark, scenario):
    c = conformed.Conformed.load(spark, scenario)
    gold = enrich.enrich(c.products, c.patents.limit(0), c.exclusivity.limit(0))
    assert dict(gold.dtypes)["patent_expiry_date"] == "date"
    assert dict(gold.dtypes)["is_delisted"] == "boolean"
    assert gold.filter(F.col("patent_number").isNotNull()).count() == 0
    assert enrich.enrich(c.products.limit(0), c.patents, c.exclusivity).count() == 0


def test_violations(spark, scenario):
    rows = {(r.table_name, r.release_id, r.line_no): r.violations for r in conformed.silver_violations(spark, scenario).collect()}
    assert rows == {("products", 1, 9): "strength", ("patents", 1, 6): "product_number"}


def _history_rows(spark, folder):
    return spark_rows(history.product_history_upsert(spark, folder))


def test_product_history_merge_is_idempotent_and_order_free(spark, scenario):
    from tildeflow.operators import history as H
    from tildeflow.sources import tables

    rows = history.product_history_rows(spark, scenario)
    releases = tables.read_table(spark, scenario, "releases")
    in_order = history.product_history(spark, new_work_dir(spark, "h1"))
    H.merge_rounds(in_order, rows, releases)
    shuffled = history.product_history(spark, new_work_dir(spark, "h2"))
    for rel in (3, 1, 1, 2, 3):
        shuffled.merge(rows, releases.filter(F.col("release_id") == rel))
    a = spark_rows(history.product_history_table(in_order))
    b = spark_rows(history.product_history_table(shuffled))
    assert a == b
    by_uuid = {r[1]: r for r in a}
    nine = [r for r in a if r[2] == "000009001RX"][0]
    assert nine[3:] == (2, 3, 2, True)
    assert len(by_uuid) == len(a)


def test_patent_history_last_expiry(spark, scenario):
    rows = {(r.application_number, r.patent_number): r for r in history.patent_history_upsert(spark, scenario).collect()}
    p9 = rows[("000009", "P9")]
    assert (p9.first_release_id, p9.last_release_id, p9.release_count, str(p9.last_expiry_date)) == (2, 3, 2, "2032-02-02")
    assert rows[("000009", "P10")].last_expiry_date is None
    assert ("000001", "NULLPROD") not in rows


def test_uuid_lineage_and_diff(spark, scenario):
    lineage = [tuple(r) for r in history.product_uuid_lineage(spark, scenario).collect()]
    assert [(r[1], r[3], r[6], r[8]) for r in lineage] == [(2, "020417", "OTC", "DISCN")]
    diff = sorted((r.release_id, r.application_number, r.change) for r in history.release_product_diff(spark, scenario).collect())
    assert (2, "020417", "status_changed") in diff and (2, "000009", "added") in diff
    assert (2, "000088", "removed") in diff and all(d[0] != 1 for d in diff)
    assert [d for d in diff if d[0] == 3] == [(3, "020417", "removed")]


def test_applicant_name_variants(spark):
    from tildeflow.operators import reports

    # Made-up applicant names: ACME written two ways, two short names for one full name.
    rows = [(1, "ACME", "Acme Labs Inc"), (1, " ACME ", "ACME LABORATORIES"), (1, "ACME", "Acme Labs Inc"),
            (1, "BETA", "Beta Pharma"), (1, "BPH", "Beta Pharma"), (1, "SOLO", None), (2, "ACME", "Acme Labs Inc")]
    entries = spark.createDataFrame(rows, "release_id bigint, applicant string, applicant_full_name string")
    got = sorted(tuple(r) for r in reports.applicant_name_variants(entries).collect())
    assert got == [(1, "full", "Beta Pharma", 2), (1, "short", "ACME", 2)]
