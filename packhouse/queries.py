"""Registry of queries that can be run by name against a data directory without modifying it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from packhouse.jobs import ingest, maintenance, quarantine, stages
from packhouse.models import bundles, demand, fees, recommendations, repeat, segments
from packhouse.plans import consignments, manifest, packing
from packhouse.reports import (
    audits,
    customers,
    people,
    previews,
    sales,
    shipping,
    sketches,
)
from packhouse.streaming import alerts, firsts, running

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES = (
    manifest.manifest_sort_codes,
    consignments.consignment_manifest,
    manifest.shipping_manifest_order_match,
    packing.order_packing_list,
    packing.order_sku_arrays,
    packing.address_sku_totals,
    packing.sku_pick_list,
    ingest.ingest_batch,
    ingest.ingest_restart,
    maintenance.union_marketplaces,
    maintenance.merge_customers,
    maintenance.upsert_orders,
    maintenance.compact_store,
    quarantine.quarantine_export_lines,
    stages.eleven_customers,
    stages.eleven_orders,
    stages.eleven_deliveries,
    stages.naver_customers,
    stages.naver_orders,
    stages.naver_deliveries,
    stages.coupang_customers,
    stages.coupang_orders,
    stages.coupang_deliveries,
    stages.always_customers,
    stages.always_orders,
    stages.always_deliveries,
    stages.auction_customers,
    stages.auction_orders,
    stages.auction_deliveries,
    audits.batch_reconciliation,
    audits.catalogue_audit,
    audits.manifest_exclusions,
    audits.order_match_overcount,
    audits.double_shipment_alerts,
    audits.order_revisions,
    customers.customer_address_history,
    customers.customer_value,
    customers.cohort_retention,
    customers.platform_overlap,
    people.customer_households,
    people.gift_referral_chains,
    people.split_phoneless_customers,
    previews.line_lookups,
    previews.sort_customers,
    previews.sort_orders,
    previews.max_recorded_at,
    previews.sum_order_qty,
    previews.expand_option_skus,
    previews.group_address_sku,
    sales.settlement_reconciliation,
    sales.daily_platform_sales,
    sales.settlement_rollup,
    sales.top_options,
    sales.sku_revenue,
    sales.sku_demand_trend,
    shipping.clean_messages,
    shipping.mixed_recipient_addresses,
    shipping.consolidation_savings,
    shipping.ship_lead_times,
    shipping.postal_zone_volume,
    shipping.similar_addresses,
    sketches.approx_reach,
    sketches.approx_order_value_quantiles,
    sketches.heavy_hitters,
    sketches.approx_export_profile,
    bundles.frequent_sku_bundles,
    demand.sku_demand_forecast,
    fees.fee_rate_model,
    recommendations.sku_recommendations,
    repeat.repeat_purchase_scores,
    segments.customer_segments,
    alerts.stream_unpaired_lines,
    alerts.stream_buyer_sessions,
    firsts.stream_new_customers,
    firsts.stream_first_uploads,
    running.stream_order_status,
    running.stream_hourly_sales,
    running.stream_sku_demand,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
