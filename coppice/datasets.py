"""Schemas and settings for the input datasets: viewing sessions, network connections and the training run log."""

from coppice.specs import CsvLayout, FeatureSpec, TreeSettings

# The viewing export columns used by the subscription-plan classifier.
VIEWING = FeatureSpec(
    columns=(
        "subscription_plan",
        "watch_duration_minutes",
        "progress_percentage",
        "age",
        "monthly_spend",
        "device_type",
        "action",
        "quality",
        "user_rating",
        "genre_primary",
        "is_active",
    ),
    label="subscription_plan",
    categories=("device_type", "action", "quality", "user_rating", "genre_primary"),
    flags=("is_active",),
)

# The 42 fields of a connection record, in capture file column order.
CONNECTIONS = FeatureSpec(
    columns=(
        "duration",
        "protocol_type",
        "service",
        "flag",
        "src_bytes",
        "dst_bytes",
        "land",
        "wrong_fragment",
        "urgent",
        "hot",
        "num_failed_logins",
        "logged_in",
        "num_compromised",
        "root_shell",
        "su_attempted",
        "num_root",
        "num_file_creations",
        "num_shells",
        "num_access_files",
        "num_outbound_cmds",
        "is_host_login",
        "is_guest_login",
        "count",
        "srv_count",
        "serror_rate",
        "srv_serror_rate",
        "rerror_rate",
        "srv_rerror_rate",
        "same_srv_rate",
        "diff_srv_rate",
        "srv_diff_host_rate",
        "dst_host_count",
        "dst_host_srv_count",
        "dst_host_same_srv_rate",
        "dst_host_diff_srv_rate",
        "dst_host_same_src_port_rate",
        "dst_host_srv_diff_host_rate",
        "dst_host_serror_rate",
        "dst_host_srv_serror_rate",
        "dst_host_rerror_rate",
        "dst_host_srv_rerror_rate",
        "label",
    ),
    label="label",
    categories=("protocol_type", "service", "flag", "land"),
)

VIEWING_CSV = CsvLayout(VIEWING.columns, has_header=True)
CONNECTION_CSV = CsvLayout(CONNECTIONS.columns, has_header=False)

# Load test sizing: the replication factor for viewing rows, and the number of connection rows to replicate.
VIEWING_REPLICATION_FACTOR = 32
SWEEP_BASE_ROWS = 50_000

PLAN_TREE_SETTINGS = TreeSettings()

# The service column has about 60 distinct values, too many for 32 bins.
ATTACK_TREE_SETTINGS = TreeSettings(max_bins=64)

# The only connection label that does not trigger an alert.
BENIGN = "benign"


def _string_schema_ddl(spec: FeatureSpec) -> str:
    return ", ".join(f"`{name}` string" for name in spec.columns)


VIEWING_FEED_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, session_id bigint, viewer_id bigint, watched_at timestamp_ntz, "
    f"title string, {_string_schema_ddl(VIEWING)}, review_text string"
)

CONNECTION_FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, observed_at timestamp_ntz, sensor string, {_string_schema_ddl(CONNECTIONS)}"

FIT_RUNS_SCHEMA = (
    "run_id bigint, sweep_id bigint, launch_id bigint, started_at timestamp_ntz, logged_at timestamp_ntz, "
    "multiplier int, n_rows bigint, fit_seconds double"
)
