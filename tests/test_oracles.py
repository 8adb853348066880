"""Jobs against independent DuckDB statements of what they return."""

import glob
import math
import os

import duckdb
import pytest

from classpulse.plans import audience, conversion, entities, events, items, people, resources, sales, visitors, web
from classpulse.plans.oracle_sql import ORACLES

JOBS = {
    "account_history": entities.account_history,
    "repair_clean_events": events.repair_clean_events,
    "check_references": entities.check_references,
    "exercise_results": entities.exercise_results,
    "item_activation": sales.item_activation,
    "peak_sessions": visitors.peak_sessions,
    "buyer_at_payment": sales.buyer_at_payment,
    "audience_history_backfill": people.audience_history_backfill,
    "item_user_downloads": items.item_user_downloads,
    "library_asset_catalog": resources.library_asset_catalog,
    "order_history_landing": entities.order_history_landing,
    "organization_usage": people.organization_usage,
    "purchase_journey": sales.purchase_journey,
    "revenue_by_month": sales.revenue_by_month,
    "visitor_retention": people.visitor_retention,
    "clean_events_daily": events.clean_events_daily,
    "device_sessions": visitors.device_sessions,
    "launch_metrics": visitors.launch_metrics,
    "visitor_daily": visitors.visitor_daily,
    "visitor_lifetime": visitors.visitor_lifetime,
    "new_visitors": visitors.new_visitors,
    "audience_daily": audience.audience_daily,
    "audience_total": audience.audience_total,
    "active_accounts": audience.active_accounts,
    "dedupe_events": events.dedupe_events,
    "filter_events": events.filter_events,
    "current_state": entities.current_state,
    "current_users": entities.current_users,
    "flatten_regions": entities.flatten_regions,
    "order_lines": sales.order_lines,
    "resolution_counts": web.resolution_counts,
    "platform_catalog": resources.platform_catalog,
    "geolocate_events": events.geolocate_events,
    "resolve_device": events.resolve_device,
    "remap_codes": events.remap_codes,
    "profile_clients": events.profile_clients,
    "dwell_time": items.dwell_time,
    "item_sessions": items.item_sessions,
    "item_downloads": items.item_downloads,
    "browser_counts": web.browser_counts,
    "visit_depth": web.visit_depth,
    "visit_frequency": web.visit_frequency,
    "audience_since": audience.audience_since,
    "audience_new": audience.audience_new,
    "period_audience": audience.period_audience,
    "library_catalog": resources.library_catalog,
    "published_items": entities.published_items,
    "assign_event_date": events.assign_event_date,
    "action_trend": items.action_trend,
    "user_area": entities.user_area,
    "dominant_area": entities.dominant_area,
    "sales_fact": sales.sales_fact,
    "sales_daily": sales.sales_daily,
    "cumulative_buyers": sales.cumulative_buyers,
    "tracking_coverage": sales.tracking_coverage,
    "registered_total": conversion.registered_total,
    "item_daily": items.item_daily,
    "unique_ips": web.unique_ips,
    "traffic_ratios": web.traffic_ratios,
    "activity_counts": web.activity_counts,
    "visitor_geography": web.visitor_geography,
    "library_inventory": resources.library_inventory,
    "inventory_summary": resources.inventory_summary,
    "platform_inventory": resources.platform_inventory,
    "new_registrations": conversion.new_registrations,
    "organization_dim": entities.organization_dim,
    "resolve_items": events.resolve_items,
    "read_change_log": entities.read_change_log,
    "export_event_log": events.export_event_log,
    "content_inventory_reports": resources.content_inventory_reports,
    "product_dim": entities.product_dim,
    "sales_cube": sales.sales_cube,
    "item_usage_cube": items.item_usage_cube,
    "buyer_dwell": items.buyer_dwell,
    "buyer_active_days": items.buyer_active_days,
    "events_as_maps": events.events_as_maps,
    "imputed_dwell": items.imputed_dwell,
    "engagement_distribution": audience.engagement_distribution,
    "conform_user_sources": entities.conform_user_sources,
    "source_snapshot_landing": entities.source_snapshot_landing,
    "item_user_daily": items.item_user_daily,
    "item_user_lifetime": items.item_user_lifetime,
    "new_item_users": items.new_item_users,
    "related_items": items.related_items,
    "item_usage_by_area": items.item_usage_by_area,
    "item_usage_trend": items.item_usage_trend,
    "clean_events_backfill_month": events.clean_events_backfill_month,
    "account_sessions": visitors.account_sessions,
    "resource_usage_daily": resources.resource_usage_daily,
    "engagement_summary": audience.engagement_summary,
    "client_combinations": audience.client_combinations,
    "purchase_conversion": conversion.purchase_conversion,
    "buyer_counts": sales.buyer_counts,
    "sales_by_item": sales.sales_by_item,
    "sales_by_area": sales.sales_by_area,
    "event_volume": events.event_volume,
    "account_visitors_daily": visitors.account_visitors_daily,
    "resource_usage_lifetime": resources.resource_usage_lifetime,
    "activity_histogram": web.activity_histogram,
    "top_client_attributes": audience.top_client_attributes,
    "audience_reports_daily": audience.audience_reports_daily,
    "sessions_and_visitors_daily": visitors.sessions_and_visitors_daily,
    "item_usage_daily": items.item_usage_daily,
    "web_traffic_reports": web.web_traffic_reports,
    "sales_reports": sales.sales_reports,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_oracle_has_a_job():
    assert set(JOBS) == set(ORACLES)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, sf001, duck, name):
    got = _rows(JOBS[name](spark, sf001).collect())
    expected = _rows(duck.execute(ORACLES[name]).fetchall())
    assert got == expected
