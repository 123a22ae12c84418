"""Input table schemas: three fact logs, the touches behind attributions and the lookups (all columns nullable)."""

from __future__ import annotations

from pyspark.sql.types import StructType

from cohortlens.sources.casts import schema_of

LOG_CONVERSIONS = schema_of(
    "log_id bigint, advertiser_id bigint, site_id bigint, package_name string, log_created timestamp_ntz, "
    "log_type string, log_status string, debug_mode int, test_profile_id bigint, campaign_id bigint, "
    "event_type string, site_event_id bigint, install_id_unique1 bigint, install_created timestamp_ntz, "
    "install_interval_day int, install_publisher_id bigint, install_ad_network_id bigint, is_reengagement int, "
    "reengagement_id bigint, reengagement_created timestamp_ntz, reengagement_interval_day int, "
    "reengagement_publisher_id bigint, reengagement_ad_network_id bigint, reengagement_attributable_type string, "
    "reengagement_attributable_id_unique1 bigint, installs int, opens int, events int, "
    "revenues_usd decimal(18,6), costs decimal(18,6), device_type string, device_carrier string, "
    "country_code string, region_code string, postal_code string"
)

LOG_ATTRIBUTABLES = schema_of(
    "log_id bigint, advertiser_id bigint, site_id bigint, publisher_id bigint, campaign_id bigint, "
    "log_created timestamp_ntz, log_type string, device_type string, clicks int, costs decimal(18,6), "
    "debug_mode int, test_profile_id bigint"
)

LOG_ATTRIBUTIONS = schema_of(
    "attribution_id bigint, advertiser_id bigint, site_id bigint, publisher_id bigint, "
    "attributed_publisher_id bigint, conversion_id bigint, conversion_type string, "
    "conversion_created timestamp_ntz, is_nonwindowed_attribution int"
)

ATTRIBUTION_TOUCHES = schema_of("attribution_id bigint, touch_id bigint")

LOOKUPS: dict[str, StructType] = {
    "sites": schema_of("id bigint, name string, advertiser_id bigint, status string, mobile_app_type string"),
    "publishers": schema_of("id bigint, name string, status string, ad_network_id bigint"),
    "campaigns": schema_of("id bigint, name string, advertiser_id bigint"),
    "site_events": schema_of("id bigint, name string, advertiser_id bigint"),
    "countries": schema_of("code string, name string"),
    "regions": schema_of("code string, name string"),
    "postal_codes": schema_of(
        "postal_code string, country_code string, region_code string, latitude double, longitude double"
    ),
    "report_ranges": schema_of(
        "report_name string, range_start date, range_end date, refreshed_at timestamp_ntz, outcome string"
    ),
}

INPUT_SCHEMAS: dict[str, StructType] = {
    "log_conversions": LOG_CONVERSIONS,
    "log_attributables": LOG_ATTRIBUTABLES,
    "log_attributions": LOG_ATTRIBUTIONS,
    "attribution_touches": ATTRIBUTION_TOUCHES,
    **LOOKUPS,
}
