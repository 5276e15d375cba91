"""Jobs over releases of all deliveries, on made-up listings and on the test data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.landing import T0, release, write_folder, zip_bytes
from tildeflow.jobs import conformed, deliveries, landed
from tildeflow.operators import versions
from tildeflow.session import new_work_dir

HEADER = "Ingredient~Trade_Name~Applicant~Strength~Appl_No~Product_No~TE_Code~Approval_Date~RLD~Type\n"
PATENTS = b"Appl_No~Product_No~Patent_No\n1~1~P\n"


def products(*names, applications=(1,)):
    return (HEADER + "".join(f"I~{n}~A~1MG~{a}~1~~~Yes~RX\n" for n in names for a in applications)).encode()


@pytest.fixture(scope="module")
def mixed():
    """Registry A: the newest releases are corrupt, missing and empty.  B: archives fetched twice.  C: nothing usable."""
    later = T0 + dt.timedelta(days=1)
    entry = {"source_file": "products.txt", "extracted_at": T0, "ingredient": "I", "applicant": "A", "strength": "1MG", "appl_no": "1",
             "product_no": "1", "rld": "Yes", "type": "RX"}
    return write_folder({
        "releases": [
            release(1, "extract", "A", 1), release(2, "folder", "A", 2), release(3, "archive", "A", 3), release(4, "archive", "A", 4),
            release(5, "folder", "A", 5), release(6, "extract", "A", 6), release(7, "archive", "B", 7), release(8, "extract", "B", 1),
            release(9, "folder", "C", 9),
        ],
        "release_files": [
            {"file_id": f, "release_id": r, "file_path": p, "modified_at": T0, "content": c} for f, r, p, c in [
                (1, 2, "x/products.txt", products("folder")), (2, 2, "x/patent.txt", PATENTS), (3, 5, "products.txt", HEADER.encode()),
                (4, 5, "patent.txt", PATENTS), (5, 9, "products.txt", None), (6, 9, "patent.txt", PATENTS),
            ]
        ],
        "release_archives": [
            {"archive_id": a, "release_id": r, "archive_name": "x.zip", "fetched_at": t, "payload": p} for a, r, t, p in [
                (1, 3, T0, zip_bytes([("products.txt", products("x"))])[:50]), (2, 4, T0, None), (3, 4, later, zip_bytes([])),
                (4, 7, later, zip_bytes([("products.txt", products("later")), ("patent.txt", PATENTS)])),
                (5, 7, T0, zip_bytes([("products.txt", products("earlier"))])), (6, 7, later, zip_bytes([("patent.txt", PATENTS)])),
            ]
        ],
        "product_entries": [entry | {"release_id": r, "line_no": n, "trade_name": t} for r, n, t in ((1, 2, "old"), (8, 2, "old"))],
    })


def test_current_view_falls_back_to_the_latest_usable_release(spark, mixed):
    store = new_work_dir(spark, "t-current")
    for _ in range(2):
        view = deliveries.publish_current_view(spark, mixed, store)
        got = sorted((r.registry, r.delivery, r.release_id, r.trade_name, r.patent_number) for r in view.collect())
        assert got == [("A", "folder", 2, "folder", "P"), ("B", "archive", 7, "later", "P")]


def test_current_view_rows_are_those_of_the_single_deliveries(spark):
    path = data_dir("sf0.01")
    view = deliveries.registry_current_view(spark, path)
    for delivery, whole in (("extract", conformed.gold_view), ("folder", landed.gold_view_from_files)):
        own = view.filter(F.col("delivery") == delivery).drop("registry", "delivery")
        current = own.select("release_id").distinct()
        assert spark_rows(own) == spark_rows(whole(spark, path).join(current, "release_id", "left_semi").select(*own.columns))


def versions_by_hand(details, releases):
    """Versions from the details of each release: {(registry, release place): {product: details}}."""
    found = set()
    for registry, order in releases.items():
        for product in {p for r in order for p in details.get(r, {})}:
            run = []
            for r in [*order, None]:
                value = details.get(r, {}).get(product) if r is not None else None
                if run and value != run[-1][1]:
                    found.add((registry, product, run[0][0], run[-1][0], run[-1][0] == order[-1], run[-1][1]))
                    run = []
                if value is not None:
                    run.append((r, value))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_versions_do_not_depend_on_the_order_of_merges(spark, seed):
    draw = random.Random(seed)
    releases = {"A": list(range(1, 9)), "B": [20, 21], "C": [30]}
    everyone = [(r, registry) for registry, order in releases.items() for r in order]
    details = {r: {f"{p:06}": draw.choice(["x", "y"]) for p in range(12) if draw.random() < 0.8} for r, _ in everyone}
    rows = [(r, p, "001", (None, t, None, None, None, None, True, "RX")) for r, named in details.items() for p, t in named.items()]
    kind = "ingredient string, trade_name string, applicant_short string, strength string, te_code string, approval_date date, is_rld boolean, marketing_status string"
    inner = ", ".join(f"{c.split()[0]}: {c.split()[1]}" for c in kind.split(", "))
    rows = spark.createDataFrame(rows, f"release_id long, application_number string, product_number string, details struct<{inner}>")
    listed = spark.createDataFrame([(g, r, T0 + dt.timedelta(days=r)) for r, g in everyone], "registry string, release_id long, published_at timestamp")
    history = versions.VersionHistory(spark, new_work_dir(spark, "t-versions"))
    draw.shuffle(everyone)
    for some in (everyone[:4], everyone[2:8], everyone[8:], everyone):
        history.merge(rows, listed.filter(F.col("release_id").isin([r for r, _ in some])))
    got = {(r.registry, r.application_number, r.first_release_id, r.last_release_id, r.is_current, r.trade_name) for r in history.table().collect()}
    assert got == versions_by_hand(details, releases) and history.table().count() == len(got)
    assert history._current()[0] == 3


def test_product_versions_of_mixed_deliveries(spark, mixed):
    got = {(r.registry, r.first_release_id, r.last_release_id, r.is_current, r.trade_name) for r in deliveries.product_versions(spark, mixed).collect()}
    assert got == {("A", 1, 1, False, "old"), ("A", 2, 2, True, "folder"), ("B", 8, 8, False, "old"), ("B", 7, 7, True, "later")}
