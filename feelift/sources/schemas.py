"""Declared schemas of the twelve raw sources."""

POINT_TYPE = "struct<lon double, lat double>"
POLYGON = f"array<array<{POINT_TYPE}>>"  # closed rings: the exterior ring first, then any holes

SCHEMAS = {
    "experiment_setups": """
        test_id bigint, entity_id string, country_code string, test_name string,
        vendor_group_id bigint, matching_vendor_ids array<string>, zone_ids array<bigint>,
        variations array<struct<variant string, scheme_id bigint, share double>>
    """,
    "countries": f"""
        country_code string, platforms array<struct<entity_id string>>,
        cities array<struct<
            id bigint, name string, is_active boolean,
            zones array<struct<id bigint, name string, is_active boolean, shape {POLYGON}>>>>
    """,
    "entities": """
        country_iso string, country_name string, region string,
        platforms array<struct<entity_id string>>
    """,
    "vendor_directory": "vendor_code string, entity_id string, vertical_type string",
    "pricing_logs": f"""
        entity_id string, country_code string, endpoint string, created_date date, created_at timestamp,
        vendors array<struct<
            id string, vertical_parent string,
            meta_data struct<vendor_price_scheme_type string, scheme_id bigint>>>,
        customer struct<
            user_id string, location {POINT_TYPE}, session struct<id string, timestamp timestamp>,
            experiments array<struct<id bigint, variant string>>>
    """,
    "app_sessions": f"""
        events_ga_session_id string, created_date date, entity_id string, country_code string,
        platform string, brand string, fullvisitor_id string, visit_id string, has_transaction boolean,
        total_transactions bigint, ga_dps_session_id string, ga_location {POINT_TYPE},
        sessions struct<
            dps_session_timestamp timestamp, endpoint string, perseus_client_id string, variant string,
            experiment_id bigint, vertical_parent string, customer_status string, location string,
            variant_concat string, location_concat string, customer_status_concat string>,
        events array<struct<
            event_action string, vendor_code string, vertical_type string, event_time timestamp,
            transaction_id string, expedition_type string>>,
        dps_zone array<struct<city_id bigint, city_name string, id bigint, name string, timezone string>>
    """,
    "session_orders": """
        order_id bigint, entity_id string, platform_order_code string, created_date date,
        order_placed_at timestamp, region string, country_code string, city_name string, city_id bigint,
        zone_name string, zone_id bigint, variant string, experiment_id bigint, perseus_client_id string,
        ga_session_id string, dps_sessionid string, dps_customer_tag string, scheme_id bigint,
        vendor_price_scheme_type string, vendor_id string, chain_id string, chain_name string,
        vertical_type string, vendor_vertical_parent string, delivery_status string,
        is_own_delivery boolean, exchange_rate double, delivery_fee_local double,
        dps_travel_time_fee_local double, dps_minimum_order_value_local double,
        dps_surge_fee_local double, dps_delivery_fee_local double, dps_delivery_fee_eur double,
        service_fee double, gmv_local double, gfv_local double, standard_fee double,
        commission_local double, commission_eur double, commission_base_local double,
        joker_vendor_fee_local double, joker_vendor_fee_eur double,
        is_delivery_fee_covered_by_discount boolean, is_delivery_fee_covered_by_voucher boolean,
        dps_mean_delay double, dps_mean_delay_zone_id bigint, dps_travel_time double,
        travel_time_distance_km double, delivery_distance_m double, to_customer_time double,
        actual_dt double
    """,
    "warehouse_orders": """
        order_id string, global_entity_id string, is_joker boolean, payment_method string,
        payment_type string, delivery_location struct<longitude double, latitude double>,
        value struct<
            delivery_fee_local double, delivery_fee_vat_local double, voucher_dh_local double,
            voucher_other_local double, discount_dh_local double, discount_other_local double,
            joker_customer_discount_local double, joker_vendor_fee_local double, gbv_local double,
            customer_paid_local double, mov_local double, mov_customer_fee_local double>
    """,
    "order_details": """
        uuid string, global_entity_id string, code string, created_date_utc date,
        service_fee_total_local double, container_price_local double, delivery_fee_local double,
        delivery_fee_forced_local double, delivery_fee_original_local double,
        delivery_fee_vat_rate double, product_vat_groups string, vat_rate double,
        delivery_fee_vat_local double, products_vat_amount_local double, vat_amount_local double,
        minimum_delivery_value_local double
    """,
    "order_subscriptions": "uuid string, created_date_utc date, is_free_delivery_subscription_order boolean",
    "logistics_orders": """
        order_id bigint, entity struct<id string>, platform_order_code string, created_date date
    """,
    "delivery_timings": """
        order_id bigint, entity_id string, costs double, costs_eur double, created_date date
    """,
}

# The date column of each source that has one.
DATE_COLUMNS = {
    "pricing_logs": "created_date",
    "app_sessions": "created_date",
    "session_orders": "created_date",
    "order_details": "created_date_utc",
    "order_subscriptions": "created_date_utc",
    "logistics_orders": "created_date",
    "delivery_timings": "created_date",
}

INCREMENTAL_SOURCES = (*DATE_COLUMNS, "warehouse_orders")
DELIVERY_SOURCES = ("delivery_timings", "logistics_orders")

# Rows in these sources affect only their own date, whereas cost and pricing rows can affect other dates.
SAME_DAY_SOURCES = (
    "session_orders",
    "app_sessions",
    "order_details",
    "order_subscriptions",
)
