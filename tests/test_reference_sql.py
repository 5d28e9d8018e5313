"""Each folder job gives the same rows as its reference SQL over the same tables."""

import os

import pytest

from tablecensus.jobs import catalog, demo, history, listing, loading, profiling, staging
from tests.compare import compare

CASES = [
    (catalog.catalog_shared_tables, catalog.CATALOG_SHARED_TABLES_SQL),
    (catalog.catalog_tables, catalog.CATALOG_TABLES_SQL),
    (catalog.row_counts, catalog.ROW_COUNTS_SQL),
    (catalog.table_freshness, catalog.TABLE_FRESHNESS_SQL),
    (catalog.table_profile, catalog.TABLE_PROFILE_SQL),
    (catalog.freshness_fallbacks, catalog.FRESHNESS_FALLBACKS_SQL),
    (catalog.table_schemas, catalog.TABLE_SCHEMAS_SQL),
    (catalog.type_name_styles, catalog.TYPE_NAME_STYLES_SQL),
    (catalog.spec_check, catalog.SPEC_CHECK_SQL),
    (catalog.catalog_listing, catalog.CATALOG_LISTING_SQL),
    (catalog.iso_timestamp_text, catalog.ISO_TIMESTAMP_TEXT_SQL),
    (listing.table_discovery, listing.TABLE_DISCOVERY_SQL),
    (listing.schema_summary, listing.SCHEMA_SUMMARY_SQL),
    (listing.type_distribution, listing.TYPE_DISTRIBUTION_SQL),
    (listing.identifiers_needing_quotes, listing.IDENTIFIERS_NEEDING_QUOTES_SQL),
    (listing.same_name_tables, listing.SAME_NAME_TABLES_SQL),
    (listing.column_name_search, listing.COLUMN_NAME_SEARCH_SQL),
    (listing.catalog_from_listing, listing.CATALOG_FROM_LISTING_SQL),
    (listing.native_column_listing, listing.NATIVE_COLUMN_LISTING_SQL),
    (listing.column_lookup, listing.COLUMN_LOOKUP_SQL),
    (listing.freshness_column_candidates, listing.FRESHNESS_COLUMN_CANDIDATES_SQL),
    (listing.catalog_specs_from_listing, listing.CATALOG_SPECS_FROM_LISTING_SQL),
    (listing.catalog_search_index, listing.CATALOG_SEARCH_INDEX_SQL),
    (catalog.catalog_staleness, catalog.CATALOG_STALENESS_SQL),
    (history.catalog_merge_latest, history.CATALOG_MERGE_LATEST_SQL),
    (history.largest_tables, history.LARGEST_TABLES_SQL),
    (history.row_count_growth, history.ROW_COUNT_GROWTH_SQL),
    (history.schema_drift, history.SCHEMA_DRIFT_SQL),
    (history.staged_catalog_listing, history.STAGED_CATALOG_LISTING_SQL),
    (history.stale_tables, history.STALE_TABLES_SQL),
    (history.new_and_dropped_tables, history.NEW_AND_DROPPED_TABLES_SQL),
    (history.emptied_tables, history.EMPTIED_TABLES_SQL),
    (history.type_change_summary, history.TYPE_CHANGE_SUMMARY_SQL),
    (staging.staged_json_lines, staging.STAGED_JSON_LINES_SQL),
    (staging.staged_json_array, staging.STAGED_JSON_ARRAY_SQL),
    (staging.extract_and_stage_catalog, staging.EXTRACT_AND_STAGE_CATALOG_SQL),
    (staging.catalog_batched_resume, staging.CATALOG_BATCHED_RESUME_SQL),
    (staging.atlas_entities, staging.ATLAS_ENTITIES_SQL),
    (staging.staged_catalog_roundtrip, staging.STAGED_CATALOG_ROUNDTRIP_SQL),
    (staging.staged_catalog_validation, staging.STAGED_CATALOG_VALIDATION_SQL),
    (loading.users_contract_violations, loading.USERS_CONTRACT_VIOLATIONS_SQL),
    (loading.products_contract_violations, loading.PRODUCTS_CONTRACT_VIOLATIONS_SQL),
    (loading.validated_users_load, loading.VALIDATED_USERS_LOAD_SQL),
    (loading.validated_products_load, loading.VALIDATED_PRODUCTS_LOAD_SQL),
    (loading.default_timestamp_fill, loading.DEFAULT_TIMESTAMP_FILL_SQL),
    (demo.synthetic_users, demo.SYNTHETIC_USERS_SQL),
    (demo.synthetic_products, demo.SYNTHETIC_PRODUCTS_SQL),
    (demo.demo_database_setup, demo.DEMO_DATABASE_SETUP_SQL),
    (demo.setup_and_extract_all, demo.SETUP_AND_EXTRACT_ALL_SQL),
    (profiling.column_null_counts, profiling.COLUMN_NULL_COUNTS_SQL),
    (profiling.column_min_max, profiling.COLUMN_MIN_MAX_SQL),
    (profiling.personal_data_columns, profiling.PERSONAL_DATA_COLUMNS_SQL),
    (profiling.daily_arrivals, profiling.DAILY_ARRIVALS_SQL),
    (history.catalog_sync_plan, history.CATALOG_SYNC_PLAN_SQL),
    (history.catalog_as_of, history.CATALOG_AS_OF_SQL),
    (history.tables_stale_together, history.TABLES_STALE_TOGETHER_SQL),
]

SCALES = os.environ.get("TABLECENSUS_TEST_SCALES", "sf0.001").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    diff = compare(job(spark, folder), sql, folder)
    assert not diff, diff


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__module__.endswith(("listing", "history", "loading"))],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    diff = compare(job(spark, folder), sql, folder)
    assert not diff, diff
