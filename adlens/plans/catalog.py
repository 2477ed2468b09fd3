"""Every batch job by name, for the command-line runner."""

from __future__ import annotations

from adlens.plans import geo, identity, ingest, lookups, profiles, region_report, reports

JOBS = {
    # Reports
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
    "region_reach_approx": reports.region_reach_approx,
    "region_counts": reports.region_counts,
    "region_funnel_text": reports.region_funnel_text,
    "session_journeys": reports.session_journeys,
    "region_report_update": region_report.region_report_update,
    # Ingest and exports
    "ingest_log": ingest.ingest_log_job,
    "landing_file_report": ingest.landing_file_report,
    "raw_to_region_funnel": ingest.raw_to_region_funnel,
    "region_counts_sql": ingest.region_counts_sql,
    "read_log_by_region": ingest.read_log_by_region_job,
    "region_counts_json": ingest.region_counts_json,
    "region_counts_from_partitioned": ingest.region_counts_from_partitioned,
    # Lookups
    "app_dictionary": lookups.app_dictionary,
    "publish_app_dictionary": lookups.publish_app_dictionary,
    # Profiles
    "user_tag_weights": profiles.user_tag_weights,
    "user_tag_weights_by_day": profiles.user_tag_weights_by_day,
    "profile_store_all_days": profiles.profile_store_all_days,
    "stored_profile_history": profiles.stored_profile_history,
    "tag_audiences": profiles.tag_audiences,
    "user_tag_weights_intended": profiles.user_tag_weights_intended,
    "daily_profiles_store": profiles.daily_profiles_store,
    "daily_profiles_lookup_text": profiles.daily_profiles_lookup_text,
    "device_tags_as_written": profiles.device_tags_as_written,
    "device_tags_corrected": profiles.device_tags_corrected,
    "user_business_areas_refreshed": profiles.user_business_areas_refreshed,
    "raw_to_daily_profiles": profiles.raw_to_daily_profiles,
    "unified_profiles": profiles.unified_profiles,
    "unified_tag_weights": profiles.unified_tag_weights,
    "profile_preview": profiles.profile_preview,
    "lookalike_audience": profiles.lookalike_audience,
    # Identity
    "identity_edges": identity.identity_edges,
    "identity_vertices": identity.identity_vertices,
    "identity_components": identity.identity_components,
    "identity_component_members": identity.identity_component_members,
    "identity_merges_by_day": identity.identity_merges_by_day,
    "advertiser_reach_frequency": identity.advertiser_reach_frequency,
    "identity_component_sizes": identity.identity_component_sizes,
    # Location
    "geo_cells_for_points": geo.geo_cells_for_points,
    "point_business_areas": geo.point_business_areas,
    "unresolved_geo_cells": geo.unresolved_geo_cells,
    "valid_geo_responses": geo.valid_geo_responses,
    "geo_response_areas": geo.geo_response_areas,
    "refresh_geo_cache": geo.refresh_geo_cache,
    "resolve_new_geo_cells": geo.resolve_new_geo_cells,
    "poi_type_counts": geo.poi_type_counts,
    "poi_area_counts": geo.poi_area_counts,
}
