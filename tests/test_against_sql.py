"""Every query with reference SQL equals that SQL on the small and the odd-rows tables."""

import pytest

from lotpulse.plans import backfill, dealer_quality, history, ingest, inventory, market, networks, pages, reports, versions
from tests.helpers import assert_same, data_dir, duck

PAIRS = [
    (reports.normalize_listings, reports.NORMALIZED_LISTINGS_SQL),
    (reports.refresh_dealers, reports.REFRESHED_DEALERS_SQL),
    (reports.extract_dealers, reports.EXTRACTED_DEALERS_SQL),
    (reports.unseen_dealers, reports.UNSEEN_DEALER_FILES_SQL),
    (reports.join_violations, reports.JOIN_VIOLATIONS_SQL),
    (reports.enrich_listings, reports.ENRICHED_LISTINGS_SQL),
    (reports.dealer_markups, reports.DEALER_MARKUP_PROFILE_SQL),
    (reports.dealer_markups_full, reports.DEALER_MARKUP_PROFILE_FULL_SQL),
    (reports.low_markup_dealers, reports.LOW_MARKUP_DEALERS_SQL),
    (reports.recent_sample, reports.RECENT_SAMPLE_SQL),
    (reports.sample_cutoff, reports.SAMPLE_CUTOFF_SQL),
    (reports.top_markups, reports.TOP_MARKUPS_SQL),
    (reports.new_without_markup, reports.NEW_WITHOUT_MARKUP_SQL),
    (reports.new_from_low_markup_dealers, reports.NEW_FROM_LOW_MARKUP_DEALERS_SQL),
    (reports.highest_markup_listings, reports.HIGHEST_MARKUP_LISTINGS_SQL),
    (ingest.list_snapshots, ingest.LIST_SNAPSHOTS_SQL),
    (ingest.invalid_paths, ingest.INVALID_PATHS_SQL),
    (ingest.latest_snapshots, ingest.LATEST_SNAPSHOTS_SQL),
    (ingest.rank_snapshots, ingest.RANK_SNAPSHOTS_SQL),
    (ingest.pending_snapshots, ingest.PENDING_SNAPSHOTS_SQL),
    (ingest.late_files, ingest.LATE_FILES_SQL),
    (ingest.reprocess_late_days, ingest.REPROCESSED_LATE_DAYS_SQL),
    (ingest.validate_listings, ingest.VALIDATE_LISTINGS_SQL),
    (ingest.region_overlap, ingest.REGION_OVERLAP_SQL),
    (ingest.unpack_pages, ingest.UNPACKED_PAGES_SQL),
    (ingest.page_errors, ingest.PAGE_ERRORS_SQL),
    (ingest.missing_pages, ingest.MISSING_PAGES_SQL),
    (ingest.dealer_fetch_worklist, ingest.DEALER_FETCH_WORKLIST_SQL),
    (history.vehicle_listing_spans, history.LISTING_SPANS_SQL),
    (history.vehicle_days_on_market, history.DAYS_ON_MARKET_SQL),
    (history.price_changes, history.PRICE_CHANGES_SQL),
    (history.dealer_transfers, history.DEALER_TRANSFERS_SQL),
    (history.removed_listings, history.REMOVED_LISTINGS_SQL),
    (history.sale_hazard, history.SALE_HAZARD_SQL),
    (history.arrival_delays, history.ARRIVAL_DELAYS_SQL),
    (inventory.daily_dealer_markup_stats, inventory.DAILY_DEALER_MARKUP_STATS_SQL),
    (inventory.daily_inventory_by_dealer, inventory.DAILY_INVENTORY_BY_DEALER_SQL),
    (inventory.inventory_by_category, inventory.INVENTORY_BY_CATEGORY_SQL),
    (inventory.conflicting_listings, inventory.CONFLICTING_LISTINGS_SQL),
    (inventory.model_markup_summary, inventory.MODEL_MARKUP_SUMMARY_SQL),
    (inventory.option_popularity, inventory.OPTION_POPULARITY_SQL),
    (inventory.dealer_name_conflicts, inventory.DEALER_NAME_CONFLICTS_SQL),
    (inventory.eta_arrivals, inventory.ETA_ARRIVALS_SQL),
    (inventory.markup_by_region, inventory.MARKUP_BY_REGION_SQL),
    (inventory.markup_histogram, inventory.MARKUP_HISTOGRAM_SQL),
    (inventory.markup_anomalies, inventory.MARKUP_ANOMALIES_SQL),
    (dealer_quality.dealer_contact_gaps, dealer_quality.DEALER_CONTACT_GAPS_SQL),
    (dealer_quality.dealer_doc_changes, dealer_quality.DEALER_DOC_CHANGES_SQL),
    (backfill.backfill_dealer_markups, backfill.MARKUP_HISTORY_SQL),
    (backfill.backfill_new_listing_reports, backfill.NEW_LISTING_REPORT_HISTORY_SQL),
    (backfill.dealer_markup_changes, backfill.DEALER_MARKUP_CHANGES_SQL),
    (backfill.dealer_markup_profile_as_of, backfill.DEALER_PROFILE_HISTORY_SQL),
    (dealer_quality.stale_directory_rows, dealer_quality.STALE_DIRECTORY_ROWS_SQL),
    (market.better_offers, market.BETTER_OFFERS_SQL),
    (market.same_car_price_index, market.SAME_CAR_PRICE_INDEX_SQL),
    (market.markup_breakdown, market.MARKUP_BREAKDOWN_SQL),
    (market.season_markup_changes, market.SEASON_MARKUP_CHANGES_SQL),
    (pages.land_response_pages, pages.LANDED_SEARCHES_SQL),
    (versions.listing_versions, versions.LISTING_VERSIONS_SQL),
    (versions.report_restatements, versions.REPORT_RESTATEMENTS_SQL),
    (networks.dealer_entity_groups, networks.DEALER_ENTITY_GROUPS_SQL),
    (networks.transfer_networks, networks.TRANSFER_NETWORKS_SQL),
]

_ENGINES: dict = {}


def engine(scale):
    if scale not in _ENGINES:
        _ENGINES[scale] = duck(data_dir(scale))
    return _ENGINES[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_equals_sql(spark, scale, query, sql):
    con = engine(scale)
    try:
        df = query(spark, data_dir(scale))
    except ValueError:
        # Reports that compare two snapshots refuse a history with fewer than two.
        assert con.sql(sql).fetchall() == []
        return
    assert_same(df, con, sql)
