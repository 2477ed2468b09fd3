"""Every job with reference SQL, for the comparison tests."""

from adlens.plans import geo, identity, ingest, lookups, profiles, reports

JOBS = {
    "region_funnel_sql": reports.region_funnel_sql,
    "region_funnel": reports.region_funnel,
    "carrier_funnel": reports.carrier_funnel,
    "network_funnel": reports.network_funnel,
    "device_funnel": reports.device_funnel,
    "os_funnel": reports.os_funnel,
    "channel_funnel": reports.channel_funnel,
    "media_funnel": reports.media_funnel,
    "media_funnel_no_backfill": reports.media_funnel_no_backfill,
    "all_dimension_funnels": reports.all_dimension_funnels,
    "carrier_funnel_independent": reports.carrier_funnel_independent,
    "network_funnel_independent": reports.network_funnel_independent,
    "device_funnel_independent": reports.device_funnel_independent,
    "os_funnel_independent": reports.os_funnel_independent,
    "channel_funnel_independent": reports.channel_funnel_independent,
    "media_funnel_independent": reports.media_funnel_independent,
    "region_counts": reports.region_counts,
    "ingest_log": ingest.ingest_log_job,
    "region_counts_sql": ingest.region_counts_sql,
    "read_log_by_region": ingest.read_log_by_region_job,
    "region_counts_json": ingest.region_counts_json,
    "region_counts_from_partitioned": ingest.region_counts_from_partitioned,
    "raw_to_region_funnel": ingest.raw_to_region_funnel,
    "app_dictionary": lookups.app_dictionary,
    "publish_app_dictionary": lookups.publish_app_dictionary,
    "user_tag_weights": profiles.user_tag_weights,
    "user_tag_weights_intended": profiles.user_tag_weights_intended,
    "daily_profiles_store": profiles.daily_profiles_store,
    "daily_profiles_lookup_text": profiles.daily_profiles_lookup_text,
    "device_tags_as_written": profiles.device_tags_as_written,
    "device_tags_corrected": profiles.device_tags_corrected,
    "user_business_areas_refreshed": profiles.user_business_areas_refreshed,
    "raw_to_daily_profiles": profiles.raw_to_daily_profiles,
    "identity_edges": identity.identity_edges,
    "identity_vertices": identity.identity_vertices,
    "identity_components": identity.identity_components,
    "identity_component_members": identity.identity_component_members,
    "advertiser_reach_frequency": identity.advertiser_reach_frequency,
    "unified_profiles": profiles.unified_profiles,
    "unified_tag_weights": profiles.unified_tag_weights,
    "profile_preview": profiles.profile_preview,
    "lookalike_audience": profiles.lookalike_audience,
    "geo_cells_for_points": geo.geo_cells_for_points,
    "point_business_areas": geo.point_business_areas,
    "unresolved_geo_cells": geo.unresolved_geo_cells,
    "valid_geo_responses": geo.valid_geo_responses,
    "geo_response_areas": geo.geo_response_areas,
    "refresh_geo_cache": geo.refresh_geo_cache,
    "poi_type_counts": geo.poi_type_counts,
    "poi_area_counts": geo.poi_area_counts,
}


def reference_sql():
    out = {}
    out.update(reports.report_reference_sql())
    out.update(ingest.ingest_reference_sql())
    out.update(lookups.lookup_reference_sql())
    out.update(profiles.profile_reference_sql())
    out.update(identity.identity_reference_sql())
    out.update(geo.geo_reference_sql())
    return out
