"""Physical plans: native expressions only, pruned scans, partial limits before shuffles."""

import pytest

from lotpulse.plans import backfill, history, ingest, inventory, market, reports
from tests.helpers import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    reports.normalize_listings, reports.enrich_listings, reports.dealer_markups_full, reports.recent_sample,
    reports.top_markups, ingest.unpack_pages, ingest.missing_pages, history.vehicle_listing_spans,
    history.price_changes, inventory.daily_dealer_markup_stats, backfill.backfill_dealer_markups,
])
def test_no_python_on_the_data_path(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_small_projections_read_few_columns(spark):
    plan = plan_of(ingest.list_snapshots(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<source_path:string>" in plan


def test_page_filters_reach_the_scan(spark):
    plan = plan_of(ingest.unpack_pages(spark, data_dir("sf0.001")))
    assert "EqualTo(http_status,200)" in plan


def test_per_name_sample_and_daily_top_limit_before_the_shuffle(spark):
    for df in (reports.recent_sample(spark, data_dir("sf0.001")), reports.top_markups(spark, data_dir("sf0.001"))):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_join_check_reads_two_columns(spark):
    plan = plan_of(reports.enrich_listings(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<source_path:string,dealerCd:string>" in plan


@pytest.mark.parametrize("query", [
    reports.new_without_markup, reports.new_from_low_markup_dealers, reports.highest_markup_listings,
    history.removed_listings, inventory.model_markup_summary, inventory.option_popularity, inventory.eta_arrivals,
    inventory.markup_by_region, inventory.markup_anomalies, market.better_offers,
])
def test_reports_on_the_newest_days_skip_older_paths(spark, query):
    assert "GreaterThanOrEqual(source_path," in plan_of(query(spark, data_dir("sf0.001")))
