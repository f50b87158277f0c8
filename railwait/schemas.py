"""Explicit table schemas. Inference is not used, so a malformed file cannot change a type."""

FEED_ENDPOINTS = "url string, line_name string"

FEED_SNAPSHOTS = "snapshot_id bigint, url string, fetched_at timestamp, status int, body string, error string"

TOPIC_MESSAGES = (
    "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
    "msg_timestamp timestamp"
)

BRONZE_FILES = "file_name string, modified_at timestamp, content string"

BRONZE = (
    "record_name string, consumed_at timestamp, msg_partition int, msg_offset bigint, "
    "payload string"
)

GOLD = "arrival_id string, line_name string, station string, seconds bigint"

PREDICTIONS = (
    f"{GOLD}, vehicle_id string, direction string, platform string, ingested_at timestamp, "
    "batch_index int, consumed_at timestamp"
)

STATIONS = "station string, lat double, lon double"

STAGED_FILES = "file_name string, staged_at timestamp, content string"

LAKE_FILES = "file_path string, layer string, size_bytes bigint, modified_at timestamp"

GOLD_COLUMNS = ["arrival_id", "line_name", "station", "seconds"]

# Key columns that identify a message on the topic.
POSITION_KEYS = ["msg_partition", "msg_offset"]

# Key columns that identify one train's approach to one station.
APPROACH_KEYS = ["line_name", "station", "arrival_id"]

# The same keys with the most selective column first, which halves sort time.
POSITION_SORT_KEYS = ["msg_offset", "msg_partition"]
APPROACH_SORT_KEYS = ["arrival_id", "station", "line_name"]
