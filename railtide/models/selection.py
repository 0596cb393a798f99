"""Filter the stored training rows and split them into training and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtide.columns import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RUN_KEY,
    SNAPSHOT_STOP_KEY,
)
from railtide.functions import Sql
from railtide.functions.logic import all_finite, all_of, is_in, is_between
from railtide.network import MODEL_LINES, PLAUSIBLE_DELAY_RANGE, STOPS_AHEAD_RANGE
from railtide.periods import DayRange
from railtide.relational import with_columns

_SPLIT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class Selection:
    """Filter criteria for training rows. All bounds are inclusive and reject nulls.

    Selected rows cover at most the eleven model lines, so per-line aggregates are small enough to collect or
    broadcast regardless of data volume.
    """

    days: DayRange
    tempo: int = 30
    lines: Sequence[str] = MODEL_LINES
    features: Sequence[str] = MODEL_FEATURES
    stops_ahead: tuple[int, int] = STOPS_AHEAD_RANGE
    label: tuple[int, int] = PLAUSIBLE_DELAY_RANGE
    seconds_ahead: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        if unsupported := sorted(set(self.lines) - set(MODEL_LINES)):
            raise ValueError(
                f"models exist for lines {', '.join(MODEL_LINES)}, not for {unsupported}"
            )
        if not self.features or set(self.features) - set(NUMERIC_FEATURES):
            raise ValueError(
                f"features are some of {', '.join(NUMERIC_FEATURES)}, not {list(self.features)}"
            )

    def apply(self, training_df: DataFrame) -> DataFrame:
        """Keep rows within all bounds whose features are all finite. Day and tempo filters enable partition pruning."""
        return training_df.where(self.condition())

    def condition(self) -> Sql:
        """Return the SQL predicate for this selection."""
        bounds = {
            "sequence_diff": self.stops_ahead,
            "label": self.label,
            "scheduled_trip_time": self.seconds_ahead,
        }
        base_filters = [
            f"tempo = {self.tempo:d}",
            self.days.holds("service_day"),
            is_in("line", self.lines),
        ]
        range_filters = [
            is_between(name, bound)
            for name, bound in bounds.items()
            if bound is not None
        ]
        return all_of([*base_filters, *range_filters, all_finite(self.features)])


def with_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = 1, by_run: bool = False
) -> DataFrame:
    """Add an ``is_test`` flag based on a seeded hash of each row's key.

    Unlike ``randomSplit``, this is independent of partitioning, so task retries and reruns produce the same split.
    ``by_run`` holds out entire runs, which prevents near-duplicate rows from leaking between training and test sets.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"the test share lies between 0 and 1, unlike {test_fraction}")
    bucket_expr = f"pmod(xxhash64({seed:d}, {', '.join(RUN_KEY if by_run else SNAPSHOT_STOP_KEY)}), {_SPLIT_BUCKETS})"
    return with_columns(
        df, is_test=f"{bucket_expr} < {int(test_fraction * _SPLIT_BUCKETS)}"
    )
