"""Validation and deduplication rules for the four raw telemetry feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import null_conditions
from tallyhouse.functions.evaluation import prevent_inlining
from tallyhouse.functions.text import normalize_label
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import drop_invalid_rows, enforce_types
from tallyhouse.operators.dedupe import dedupe_earliest, dedupe_earliest_strict
from tallyhouse.operators.quality import require_present


@dataclass(frozen=True)
class Feed:
    """Cleaning rules for one raw telemetry table.

    Rows are deduplicated on `key`, keeping the earliest `time` and using the `ties` columns as
    tiebreakers. A row is invalid if its timestamp is unparseable, a `required` column is null or a
    `non_negative` column is negative.
    """

    name: str
    key: tuple[str, ...]
    ties: tuple[str, ...]
    time: str = "client_time"
    other_times: tuple[str, ...] = ()
    required: tuple[str, ...] = ("usr_id",)
    non_negative: tuple[str, ...] = ()

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the time columns as timestamps, keeping all rows. Unparseable values become null."""
        parsed_df = raw_df.withColumn(
            self.time, prevent_inlining(parse_time(F.col(self.time)))
        )
        return enforce_types(
            parsed_df, dict.fromkeys(self.other_times, "timestamp_ntz")
        )

    def invalid_rules(self) -> list[str]:
        """Return SQL predicates on typed rows. A row that matches any of them is invalid."""
        return null_conditions([*self.required, self.time]) + [
            f"{name} < 0" for name in self.non_negative
        ]

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Parse timestamps and drop invalid rows."""
        return drop_invalid_rows(self.typed(raw_df), self.invalid_rules())

    def clean(self, raw_df: DataFrame, drop_ties: bool = False) -> DataFrame:
        """Return the earliest valid row per key, verifying unique keys and non-null timestamps.

        Invalid rows are dropped before deduplication so they cannot displace a valid row. With
        `drop_ties`, an event is excluded entirely if its two earliest rows share a timestamp.
        """
        if drop_ties:
            events = dedupe_earliest_strict(self.valid(raw_df), self.key, self.time)
        else:
            events = dedupe_earliest(
                self.valid(raw_df), self.key, self.time, self.ties, verify=True
            )
        return require_present(events, [self.time])


INSTALLS = Feed("installs", key=("usr_id",), ties=("platform",), time="install_time")
LAUNCHES = Feed(
    "launch_resume",
    key=("usr_id", "session_id"),
    ties=("time_spent", "time_between_sessions", "event_client_time_local"),
    other_times=("event_client_time_local",),
    non_negative=("time_spent",),
)
ONBOARDING = Feed(
    "ftue",
    key=("usr_id", "ftue_steps", "action_order", "ftue_stage"),
    ties=("time_spent",),
    required=("usr_id", "action_order"),
    non_negative=("time_spent",),
)
UNLOCKS = Feed(
    "toy_unlock",
    key=("usr_id", "session_id", "toy_name"),
    ties=("toy_amount", "unlock_cause", "isnewtoy", "toy_unlocked_method"),
    non_negative=("toy_amount",),
)
FEEDS = (INSTALLS, LAUNCHES, ONBOARDING, UNLOCKS)


def is_ftue_stage(stage: str) -> Column:
    """Match onboarding events of a stage such as `start`, ignoring case and trailing spaces."""
    return normalize_label("ftue_stage") == stage
