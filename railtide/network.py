"""Rail network constants, used as defaults by the operators."""

LOCAL_ZONE = "Europe/Paris"

# A service day runs from 03:00 to 02:59, so trains running past midnight belong to the day they departed.
DAY_START_HOUR = 3

# Lines that get a delay model, and lines whose stations are polled.
MODEL_LINES = ("C", "D", "E", "H", "J", "K", "L", "N", "P", "R", "U")
POLLED_LINES = ("C", "D", "E", "H", "J", "K", "N", "P", "U")

# Sentinel that upstream systems use for missing values.
MISSING_TEXT = "Unknown"

# Departure boards are polled every two minutes.
POLL_INTERVAL_MINUTES = 2

# Lookback window: a line's current state is derived from the passages in the last twenty minutes.
RECENT_WINDOW_SECONDS = 1200

# The nightly job reads a service day at 04:00 the next morning; passages up to this cutoff are treated as observed.
SERVICE_DAY_CUTOFF = "28:00:00"

# Upper bound for service times, which use two digits for the hour.
MAX_SERVICE_TIME = "99:59:59"

# A delay of ten minutes or more counts as large.
LARGE_DELAY_SECONDS = 600

# Delays outside these bounds, in seconds, are treated as matching errors rather than real delays.
PLAUSIBLE_DELAY_RANGE = (-3000, 10000)

# Forecast horizon that the models are trained on, in stops ahead of the train.
STOPS_AHEAD_RANGE = (1, 40)
