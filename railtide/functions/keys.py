"""Join keys for matching trains and stations between the timetable and the departure boards.

Boards provide an 8-digit station code and a train number. The timetable embeds the code's first 7 digits at the
end of its stop ids, and the train number in characters 6 to 11 of its trip ids.
"""

from railtide.functions import Sql
from railtide.functions.parsing import parse_day

STATION_ID_LENGTH = 7
BOARD_CODE_LENGTH = 8
DAY_STRING_LENGTH = 8


def station_id_from_stop(stop_id: Sql) -> Sql:
    """Extract the station id suffix from a timetable stop id."""
    return f"substr({stop_id}, -{STATION_ID_LENGTH})"


def station_id_from_code(code: Sql) -> Sql:
    """Extract the station id prefix from a 7- or 8-digit station code."""
    return f"substr({code}, 1, {STATION_ID_LENGTH})"


def train_num_from_trip(trip_id: Sql) -> Sql:
    """Extract the train number from a timetable trip id."""
    return f"substr({trip_id}, 6, 6)"


def day_train_num(day_string: Sql, train_num: Sql) -> Sql:
    """Build the ``yyyyMMdd_<train number>`` key. It includes the service day because train numbers repeat daily."""
    return f"concat({day_string}, '_', {train_num})"


def day_string_from_key(key: Sql) -> Sql:
    """Extract the ``yyyyMMdd`` prefix from a ``day_train_num`` key without validating it."""
    return f"substr({key}, 1, {DAY_STRING_LENGTH})"


def service_day_from_key(key: Sql) -> Sql:
    """Parse the service day from a ``day_train_num`` key; null if the key is malformed."""
    return f"if(substr({key}, 9, 1) = '_', {parse_day(day_string_from_key(key))}, NULL)"


def train_num_from_key(key: Sql) -> Sql:
    """Extract the train number from a ``day_train_num`` key."""
    return f"substr({key}, 10)"
