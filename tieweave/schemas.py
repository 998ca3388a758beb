"""Schema definitions for the message wire format and the dataset tables."""

# JSON fields of an edge message: sender, receiver and event time in epoch milliseconds.
WIRE_EDGE = "user_id_1 bigint, user_id_2 bigint, timestamp bigint"

EDGES = "user_id_1 bigint, user_id_2 bigint, event_ms bigint, kind string, coins bigint"

MESSAGES = "msg_offset bigint, msg_partition bigint, broker_ts timestamp, msg_key binary, payload binary"

CONNECTIONS = (
    "source_user bigint, friend bigint, connection_strength bigint, batch_id bigint"
)

USER_FEATURES = (
    "user_id bigint, display_name string, lang string, view_count bigint, is_mature boolean, "
    "is_partner boolean, bio string, created_at timestamp, updated_at timestamp, churned boolean"
)

FEATURE_CHANGES = (
    "change_id bigint, user_id bigint, changed_at timestamp, is_delete boolean, "
    "lang string, view_count bigint, is_mature boolean, is_partner boolean"
)

LOOKUP_REQUESTS = (
    "request_id bigint, session_id bigint, requested_at timestamp, raw_user_id string"
)

NODE_SELECTIONS = "selection_id bigint, user_id bigint"

VIEW_FILTERS = "filter_id bigint, item_type string, property_name string, match_values array<string>"

TABLES = {
    "initial_edges": EDGES,
    "edge_messages": MESSAGES,
    "stored_connections": CONNECTIONS,
    "user_features": USER_FEATURES,
    "feature_changes": FEATURE_CHANGES,
    "lookup_requests": LOOKUP_REQUESTS,
    "node_selections": NODE_SELECTIONS,
    "view_filters": VIEW_FILTERS,
}
