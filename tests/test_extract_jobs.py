"""Extract jobs against their reference SQL, on a regular and an irregular data folder."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_connection
from tildeflow.jobs import conformed as J
from tildeflow.jobs import history as HJ
from tildeflow.jobs import reference_sql as R
from tildeflow.jobs import reports as RJ

CASES = [
    (J.silver_products, R.SILVER_PRODUCTS_SQL),
    (J.silver_patents, R.SILVER_PATENTS_SQL),
    (J.silver_exclusivity, R.SILVER_EXCLUSIVITY_SQL),
    (J.parse_listing_dates, R.PARSE_LISTING_DATES_SQL),
    (J.product_identity, R.PRODUCT_IDENTITY_SQL),
    (J.product_key_rejects, R.PRODUCT_KEY_REJECTS_SQL),
    (J.patent_key_rejects, R.PATENT_KEY_REJECTS_SQL),
    (J.exclusivity_key_rejects, R.EXCLUSIVITY_KEY_REJECTS_SQL),
    (J.active_products, R.ACTIVE_PRODUCTS_SQL),
    (J.silver_violations, R.SILVER_VIOLATIONS_SQL),
    (J.gold_view, R.GOLD_VIEW_SQL),
    (J.gold_with_discontinued, R.GOLD_WITH_DISCONTINUED_SQL),
    (J.join_patents, R.JOIN_PATENTS_SQL),
    (J.gold_violations, R.GOLD_VIOLATIONS_SQL),
    (J.quarantine_summary, R.QUARANTINE_SUMMARY_SQL),
    (RJ.protection_end_dates, R.PROTECTION_END_DATES_SQL),
    (RJ.patent_expiry_calendar, R.PATENT_EXPIRY_CALENDAR_SQL),
    (RJ.unprotected_products, R.UNPROTECTED_PRODUCTS_SQL),
    (RJ.orphan_patents, R.ORPHAN_PATENTS_SQL),
    (RJ.orphan_exclusivities, R.ORPHAN_EXCLUSIVITIES_SQL),
    (RJ.applicant_portfolio, R.APPLICANT_PORTFOLIO_SQL),
    (RJ.ingredient_coverage, R.INGREDIENT_COVERAGE_SQL),
    (RJ.gold_fanout_top, R.GOLD_FANOUT_TOP_SQL),
    (RJ.duplicate_listing_rows, R.DUPLICATE_LISTING_ROWS_SQL),
    (RJ.declared_key_conflicts, R.DECLARED_KEY_CONFLICTS_SQL),
    (RJ.late_extract_rows, R.LATE_EXTRACT_ROWS_SQL),
    (RJ.search_products, R.SEARCH_PRODUCTS_SQL),
    (RJ.delisted_patents, R.DELISTED_PATENTS_SQL),
    (RJ.latest_gold_per_registry, R.LATEST_GOLD_PER_REGISTRY_SQL),
    (RJ.applicant_name_variants, R.APPLICANT_NAME_VARIANTS_SQL),
    (RJ.protection_end_changes, R.PROTECTION_END_CHANGES_SQL),
    (RJ.use_patent_only_products, R.USE_PATENT_ONLY_PRODUCTS_SQL),
    (RJ.field_profile, R.FIELD_PROFILE_SQL),
    (HJ.release_product_diff, R.RELEASE_PRODUCT_DIFF_SQL),
    (HJ.product_uuid_lineage, R.PRODUCT_UUID_LINEAGE_SQL),
    (HJ.product_history_upsert, R.PRODUCT_HISTORY_UPSERT_SQL),
    (HJ.patent_history_upsert, R.PATENT_HISTORY_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_connection(path), sql)
