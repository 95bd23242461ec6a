"""Schema definitions for the input tables."""

ADVERTISERS_SCHEMA = "id string, name string, domain string"

CAMPAIGNS_SCHEMA = "id string, advertiser_id string, category string, bid_price decimal(10,4), frequency_cap int, active boolean"

CREATIVES_SCHEMA = "id string, campaign_id string, width int, height int, markup string"

INVENTORY_LINES_SCHEMA = (
    "upload_id bigint, file_name string, line_no int, line_text string"
)

REQUEST_BODIES_SCHEMA = "record_id bigint, ts_millis bigint, body string"

BID_REQUESTS_SCHEMA = """
    record_id bigint, ts_millis bigint, id string,
    imp array<struct<id: string, banner: struct<w: int, h: int, pos: int>,
                     bidfloor: double, bidfloorcur: string, tagid: string, secure: int>>,
    site struct<id: string, domain: string, cat: array<string>, page: string>,
    device struct<ua: string, ip: string, devicetype: int, os: string,
                  geo: struct<country: string, region: string, city: string>>,
    usr struct<id: string, buyeruid: string, yob: int, gender: string>,
    tmax int, cur array<string>, bcat array<string>, badv array<string>, bapp array<string>,
    enrich_ok boolean
"""

AUCTION_RESULTS_SCHEMA = """
    record_id bigint, arrived_ms bigint, request_id string, user_id string, imp_id string, ts_millis bigint,
    outcome string, winner_campaign_id string, winner_price double, candidates_initial int,
    candidates_after_blocking int, candidates_after_freq_compsep int, candidates_after_floor int
"""

IMPRESSIONS_SCHEMA = """
    record_id bigint, arrived_ms bigint, user_id string, campaign_id string, creative_id string,
    category string, price double, ts_millis bigint
"""

IMPRESSION_FRAMES_SCHEMA = (
    "record_id bigint, arrived_ms bigint, msg_key string, payload binary"
)

HISTORY_MEMBERS_TYPE = "array<struct<member: string, score: double>>"

STATE_ENTRIES_SCHEMA = f"store_key string, counter_text string, expires_ms bigint, members {HISTORY_MEMBERS_TYPE}"

TRACE_SPANS_SCHEMA = """
    trace_id string, span_id bigint, parent_span_id bigint, service string, span_name string,
    start_us bigint, duration_us bigint, outcome string, user_id string, slot_size string,
    candidates_in int, candidates_out int
"""

METRIC_SAMPLES_SCHEMA = """
    instance string, service string, metric string, tag string, area string, le string,
    ts_millis bigint, reading double
"""

TABLE_SCHEMAS = {
    "advertisers": ADVERTISERS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "creatives": CREATIVES_SCHEMA,
    "inventory_lines": INVENTORY_LINES_SCHEMA,
    "request_bodies": REQUEST_BODIES_SCHEMA,
    "bid_requests": BID_REQUESTS_SCHEMA,
    "auction_results": AUCTION_RESULTS_SCHEMA,
    "impressions": IMPRESSIONS_SCHEMA,
    "impression_frames": IMPRESSION_FRAMES_SCHEMA,
    "state_entries": STATE_ENTRIES_SCHEMA,
    "trace_spans": TRACE_SPANS_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
}
