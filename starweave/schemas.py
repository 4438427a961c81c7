"""Schemas of the stored tables and column names shared across the library."""

PAIR_KEY = ("user_id", "business_id")
BUSINESS_PAIR_KEY = ("business_id_1", "business_id_2")

SIMILAR_ITEMS_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"
CF_PREDICTIONS_SCHEMA = (
    "request_id bigint, user_id string, business_id string, rule int, prediction double"
)
HYBRID_PREDICTIONS_SCHEMA = (
    "request_id bigint, user_id string, business_id string, "
    "cf_score double, model_score double, prediction double"
)

# A text file stored as a table: one row per line, numbered in file order.
LINE_TABLE_SCHEMA = "line_no bigint, line string"

# Timestamps are stored as UTC without a time zone, so results do not depend on the session's zone.
TABLE_SCHEMAS = {
    "ratings": "rating_id bigint, user_id string, business_id string, stars double",
    "requests": "request_id bigint, user_id string, business_id string, requested_at timestamp_ntz",
    "businesses": (
        "business_id string, stars double, review_count bigint, business_name string, "
        "categories array<string>"
    ),
    "user_accounts": "user_id string, average_stars double, display_name string",
    "reviews": (
        "review_id bigint, user_id string, business_id string, stars double, "
        "written_at timestamp_ntz, received_at timestamp_ntz, text string"
    ),
    "rating_changes": (
        "change_id bigint, user_id string, business_id string, change_type string, stars double, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_lines": LINE_TABLE_SCHEMA,
    "request_lines": LINE_TABLE_SCHEMA,
    "business_lines": LINE_TABLE_SCHEMA,
    "user_lines": LINE_TABLE_SCHEMA,
    "review_lines": LINE_TABLE_SCHEMA,
}
