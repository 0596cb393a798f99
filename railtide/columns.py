"""Key and column lists shared across jobs."""

# A run is one trip on one service day.
RUN_KEY = ("service_day", "trip_id")
RUN_STOP_KEY = (*RUN_KEY, "stop_id")

# Output columns for a scheduled stop.
SCHEDULE_COLUMNS = (
    *RUN_STOP_KEY,
    "route_id",
    "line",
    "direction_id",
    "stop_sequence",
    "scheduled_ts",
    "trip_stop_count",
)

# Output columns for a stop in the daily delay DataFrame.
DELAY_COLUMNS = (
    *SCHEDULE_COLUMNS,
    "is_matched",
    "mission",
    "data_freshness",
    "observed_ts",
    "delay",
    "business_day",
    "passed_schedule",
    "passed_realtime",
)

# Key of a train at a station in the departure board data.
BOARD_KEY = ("station_id", "day_train_num")

# Key of a run's stop in a replayed point-in-time snapshot.
SNAPSHOT_STOP_KEY = ("service_day", "snapshot_ts", "trip_id", "stop_id")

# Default model features, in coefficient order. Live prediction computes exactly these features.
MODEL_FEATURES = (
    "last_observed_delay",
    "line_station_median_delay",
    "sequence_diff",
    "scheduled_trip_time",
    "rolling_trips_on_line",
    "business_day",
)

# All features usable as numeric model inputs.
NUMERIC_FEATURES = (*MODEL_FEATURES, "line_median_delay", "direction_id")

# All features of a training row, in output column order.
ALL_FEATURES = ("line", "mission", "direction_id", "line_median_delay", *MODEL_FEATURES)
