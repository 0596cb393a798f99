"""Default dates and times for reports. None depends on the system clock."""

# The analysis week, and the time of day for single snapshots.
FIRST_DAY = "2017-02-13"
LAST_DAY = "2017-02-19"
NOON = "12:00:00"

# Train/test split of that week for backtests.
LAST_TRAINING_DAY = "2017-02-16"
FIRST_TEST_DAY = "2017-02-17"

# The six-month period used for calendar expansion and model training.
SEASON_START = "2017-01-01"
SEASON_END = "2017-07-01"

# Snapshot interval for training sets, in minutes.
TEMPO = 30

# The service day for which landed polls are replayed.
LIVE_DAY = "2017-02-20"

# A service day with an overnight daylight saving time (DST) transition.
CLOCK_CHANGE_DAY = "2017-03-25"
