"""Declared schemas of the input tables."""

EVENT = """
    event_id string, name string, user_id string, device string, path string, referrer string,
    session_id string, duration_ms bigint, amount bigint,
    occurred_at timestamp_ntz, received_at timestamp_ntz
"""
LAKE_EVENTS = f"{EVENT}, dt date"
TOOL_EVENTS = "event_id string, name string, event_day date, logged_at timestamp_ntz"

INGEST_REQUESTS = """
    request_id bigint, route string, received_at timestamp_ntz,
    device_id string, user_agent string, origin string, event_texts array<string>
"""
LANDING_LINES = "file_path string, line_no bigint, line_text string"

ORDER = """
    order_id bigint, user_id string, status string, amount bigint,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""
ORDER_CHANGES = f"change_seq bigint, op string, {ORDER}, logged_at timestamp_ntz"

EVENT_OUTBOX = """
    outbox_id bigint, event_type string, publisher string, aggregate_id bigint, payload string,
    status string, created_at timestamp_ntz, updated_at timestamp_ntz
"""
DELIVERY_LOG = """
    record_seq bigint, outbox_id bigint, queue_name string, step string, http_status int,
    logged_at timestamp_ntz
"""

BENEFITS = "benefit_id bigint, name string, starts_on date, ends_on date, budget bigint"
PAYMENTS = """
    payment_id bigint, benefit_id bigint, amount int, discount int, refunded int,
    paid_at timestamp_ntz
"""
CATALOG_ITEMS = """
    item_id bigint, price int, discounts array<struct<condition_id int, created_at timestamp_ntz>>
"""

REQUEST_LOG = """
    call_id bigint, attempt_no int, label string, platform string, app_version string,
    channel string, arrived_at timestamp_ntz, latency_ms double, outcome string
"""
SERVER_WORK = """
    call_id bigint, attempt_no int, server_id bigint, workers int,
    started_at timestamp_ntz, finished_at timestamp_ntz
"""

TABLES = {
    "lake_events": LAKE_EVENTS,
    "tool_events": TOOL_EVENTS,
    "ingest_requests": INGEST_REQUESTS,
    "landing_lines": LANDING_LINES,
    "order_snapshot": ORDER,
    "order_changes": ORDER_CHANGES,
    "event_outbox": EVENT_OUTBOX,
    "delivery_log": DELIVERY_LOG,
    "benefits": BENEFITS,
    "payments": PAYMENTS,
    "catalog_items": CATALOG_ITEMS,
    "request_log": REQUEST_LOG,
    "server_work": SERVER_WORK,
}
