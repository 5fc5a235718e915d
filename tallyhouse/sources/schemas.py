"""Explicit schemas for the raw tables. Schema inference is never used."""

RAW_SCHEMAS = {
    "installs": "usr_id string, platform string, install_time string, received_at timestamp_ntz",
    "launch_resume": (
        "usr_id string, session_id bigint, client_time string, event_client_time_local string, "
        "time_spent int, time_between_sessions int, received_at timestamp_ntz"
    ),
    "ftue": (
        "usr_id string, ftue_steps string, ftue_stage string, action_order int, "
        "client_time string, time_spent int, received_at timestamp_ntz"
    ),
    "toy_unlock": (
        "usr_id string, session_id bigint, client_time string, toy_amount int, toy_name string, "
        "unlock_cause string, isnewtoy boolean, toy_unlocked_method string, "
        "received_at timestamp_ntz"
    ),
    "customer_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, exclusions string, "
        "extras string, order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string, rating int"
    ),
    "signups": "account_id bigint, account_kind string, signup_date date",
    "menu": "product_id bigint, product_name string, price int, toppings string",
    "pizza_toppings": "topping_id bigint, topping_name string",
    "deaths": (
        "continent string, location_name string, report_date date, population bigint, "
        "total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint"
    ),
    "vaccinations": "location_name string, report_date date, new_vaccinations bigint",
    "housing": (
        "unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz, "
        "sale_price bigint, legal_reference string, sold_as_vacant string, "
        "owner_address string, tax_district string"
    ),
}
