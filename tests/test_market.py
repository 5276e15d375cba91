"""Competition reports and other forms of the enriched view, against reference SQL, laws and made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_connection, spark_rows
from tests.landing import T0, release, write_folder
from tildeflow.jobs import market, reference_sql, reports
from tildeflow.jobs.conformed import gold_view
from tildeflow.operators import enrich
from tildeflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (market.off_patent_without_generic, reference_sql.OFF_PATENT_WITHOUT_GENERIC_SQL),
    (market.equivalent_product_groups, reference_sql.EQUIVALENT_PRODUCT_GROUPS_SQL),
    (market.enriched_view_changes, reference_sql.ENRICHED_VIEW_CHANGES_SQL),
])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_connection(path), sql)


def entry(**fields):
    return {"release_id": 1, "source_file": "products.txt", "line_no": 2, "extracted_at": T0, "product_no": "1"} | fields


def test_protection_that_ends_on_the_day_of_publication_holds(spark):
    """Made-up originals 1 to 5 with routes of their own, and a generic for the last."""
    day = T0.date()
    dates = {1: day, 2: day - dt.timedelta(days=1), 3: None, 5: day - dt.timedelta(days=9)}
    fields = {"trade_name": "T", "applicant": "A", "type": "RX", "ingredient": "Straße"}
    found = market.off_patent_without_generic(spark, write_folder({
        "releases": [release(1, "extract")],
        "product_entries": [entry(line_no=n, appl_no=str(n), appl_type="n", df_route=f"r{n}", **fields) for n in range(1, 6)]
        + [entry(line_no=9, appl_no="9", appl_type="A", df_route="R5", **fields)],
        "patent_entries": [entry(source_file="patent.txt", line_no=n, appl_no=str(n), patent_no="P",
                                 patent_expire_date_text=d and f"{d:%b} {d.day}, {d.year}") for n, d in dates.items()],
    }))
    assert {(r.application_number, r.ingredient, r.df_route, r.last_protection_end) for r in found.collect()} == {
        ("000002", "STRASSE", "R2", dates[2]), ("000004", "STRASSE", "R4", None)
    }


def test_changes_in_order_give_the_latest_view(spark):
    path = data_dir("odd")
    rows = market.enriched_view_changes(spark, path)
    names = rows.columns[5:]
    held = Counter()
    for r in rows.collect():
        held[(r.registry, *[str(r[n]) for n in names])] += r.copies if r.change == "insert" else -r.copies
    latest = reports.latest_gold_per_registry(spark, path).collect()
    assert +held == Counter((r.registry, *[str(r[n]) for n in names]) for r in latest) and min(held.values()) >= 0


def test_view_as_known(spark, tmp_path):
    """Each registry's view at each landing equals the current view over the rows known then."""
    path = data_dir("odd")
    view = market.current_view_as_known(spark, path).cache()
    releases = tables.read_table(spark, path, tables.RELEASES)
    landed = releases.filter("delivery = 'extract'").select("registry", "landed_at").distinct().orderBy("landed_at").collect()
    assert {r.as_of for r in view.select("as_of").distinct().collect()} <= {r.landed_at for r in landed}
    for number, at in enumerate((landed[len(landed) // 2], landed[-1])):
        folder = f"{tmp_path}/{number}"
        releases.filter(F.col("landed_at") <= at.landed_at).write.parquet(f"{folder}/releases.parquet")
        for name in (tables.PRODUCT_ENTRIES, tables.PATENT_ENTRIES, tables.EXCLUSIVITY_ENTRIES):
            rows = tables.read_table(spark, path, name)
            rows.filter(F.col("extracted_at") <= at.landed_at).write.parquet(f"{folder}/{name}.parquet")
        expected = reports.latest_gold_per_registry(spark, folder).filter(F.col("registry") == at.registry)
        got = view.filter((F.col("registry") == at.registry) & (F.col("as_of") == at.landed_at)).drop("as_of")
        assert spark_rows(got) == spark_rows(expected)


def test_product_documents(spark):
    path = data_dir("odd")
    found = market.product_documents(spark, path).cache()
    key = ["release_id", "application_number", "product_number", "marketing_status"]
    assert found.count() == found.select(*key).distinct().count()
    view = gold_view(spark, path)
    for name, fields in (("patents", enrich.PATENT_ATTRS), ("exclusivities", enrich.EXCLUSIVITY_ATTRS)):
        nested = found.select(*key, F.inline(name))
        assert spark_rows(nested) == spark_rows(view.filter(F.col(fields[0]).isNotNull()).select(*key, *fields).distinct())
        assert found.filter(F.col(name).isNull()).isEmpty()
        lists = [[tuple((v is not None, v) for v in element) for element in r[name]] for r in found.collect()]
        assert all(values == sorted(values) for values in lists)
    assert spark_rows(found.select(*key).distinct()) == spark_rows(view.select(*key).distinct())
