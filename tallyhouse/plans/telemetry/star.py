"""Star schema definitions: two dimensions, three facts, and their derivation from raw feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.dedupe import dedupe_earliest, first_per_key
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.plans.telemetry.feeds import (
    INSTALLS,
    LAUNCHES,
    ONBOARDING,
    UNLOCKS,
    Feed,
)
from tallyhouse.sources.raw import RawTables

USER_CONSTRAINTS = Constraints(
    primary_key=("usr_id",),
    required=("platform",),
    max_lengths={"usr_id": 50, "platform": 20},
)
STEP_CONSTRAINTS = Constraints(
    required=("ftue_steps",),
    max_lengths={"ftue_steps": 100},
    ranges={"action_order": (0, 255)},
)


@dataclass(frozen=True)
class FactSpec:
    """Definition of a fact table: its source feed, schema and constraints."""

    name: str
    feed: Feed
    columns: Mapping[str, str]
    constraints: Constraints
    renamed: Mapping[str, str] = field(default_factory=dict)

    def events(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the feed's valid rows with the fact's column names, plus `extra_columns`."""
        renames = {self.feed.time: "event_time", **self.renamed}
        return (
            self.feed.valid(raw_df)
            .withColumnsRenamed(renames)
            .select(*self.columns, *extra_columns)
        )

    def candidates(
        self, events_df: DataFrame, verify: bool = False, inherit: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate to the earliest event per key. A later event never replaces a rejected one."""
        return dedupe_earliest(
            events_df, self.feed.key, "event_time", self.ties, verify, inherit
        )

    def well_formed(self, events_df: DataFrame) -> DataFrame:
        """Return the deduplicated events that satisfy every constraint except the foreign key."""
        keyed_df = events_df.filter(all_not_null(self.feed.key))
        earliest_df = first_per_key(keyed_df, self.feed.key, ["event_time", *self.ties])
        return self.conform(earliest_df.filter(self.constraints.row_passes()))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns of accepted rows and cast them to the declared types."""
        return df.selectExpr(*self.typed_columns)

    @property
    def typed_columns(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        ]

    @property
    def ties(self) -> list[str]:
        """Tiebreaker columns for events with the same key and timestamp."""
        names = (self.renamed.get(name, name) for name in self.feed.ties)
        return [name for name in names if name in self.columns]


FACT_SESSIONS = FactSpec(
    "fact_sessions",
    LAUNCHES,
    columns={
        "usr_id": "string",
        "session_id": "bigint",
        "event_time": "timestamp_ntz",
        "time_spent": "int",
        "time_between_sessions": "int",
    },
    constraints=Constraints(
        foreign_key=("usr_id",),
        required=("session_id", "time_spent"),
        max_lengths={"usr_id": 50},
    ),
)
FACT_FTUE = FactSpec(
    "fact_ftue",
    ONBOARDING,
    columns={
        "usr_id": "string",
        "ftue_steps": "string",
        "ftue_stage": "string",
        "action_order": "smallint",
        "event_time": "timestamp_ntz",
        "time_spent": "int",
    },
    constraints=Constraints(
        foreign_key=("usr_id",),
        required=("ftue_steps", "ftue_stage", "time_spent"),
        max_lengths={"usr_id": 50, "ftue_steps": 100, "ftue_stage": 50},
        ranges=STEP_CONSTRAINTS.ranges,
    ),
)
FACT_UNLOCKS = FactSpec(
    "fact_toy_unlock",
    UNLOCKS,
    columns={
        "usr_id": "string",
        "session_id": "bigint",
        "event_time": "timestamp_ntz",
        "toy_amount": "smallint",
        "toy_name": "string",
        "unlock_cause": "string",
        "is_new_toy": "boolean",
        "toy_unlocked_method": "string",
    },
    constraints=Constraints(
        foreign_key=("usr_id",),
        required=("session_id", "toy_amount", "toy_name", "is_new_toy"),
        max_lengths={
            "usr_id": 50,
            "toy_name": 100,
            "unlock_cause": 100,
            "toy_unlocked_method": 50,
        },
        ranges={"toy_amount": (0, 32_767)},
    ),
    renamed={"isnewtoy": "is_new_toy"},
)
FACTS = (FACT_SESSIONS, FACT_FTUE, FACT_UNLOCKS)


def deduplicate_installs(valid_installs_df: DataFrame) -> DataFrame:
    """Return each user's earliest install among those that satisfy the dimension's constraints."""
    accepted_df = valid_installs_df.filter(USER_CONSTRAINTS.row_passes())
    return first_per_key(accepted_df, INSTALLS.key, [INSTALLS.time, *INSTALLS.ties])


def to_user_dimension(installs_df: DataFrame) -> DataFrame:
    """Project typed installs onto the user dimension's schema."""
    return installs_df.select(
        "usr_id", "platform", F.to_date("install_time").alias("install_date")
    )


def build_user_dimension(raw_installs_df: DataFrame) -> DataFrame:
    """Return one row per installed user with `usr_id`, `platform` and `install_date`."""
    return to_user_dimension(
        deduplicate_installs(INSTALLS.valid(raw_installs_df).drop("received_at"))
    )


def build_step_dimension(raw_onboarding_df: DataFrame) -> DataFrame:
    """Return the distinct (`ftue_steps`, `action_order`) pairs in valid onboarding events."""
    steps_df = ONBOARDING.valid(raw_onboarding_df).filter(STEP_CONSTRAINTS.row_passes())
    return steps_df.select(
        "ftue_steps", F.col("action_order").try_cast("smallint")
    ).distinct()


@dataclass(frozen=True)
class StagedStar:
    """Star schema tables computed directly from the raw feeds, for use without a warehouse.

    `sessions`, `onboarding` and `unlocks` still include events from unknown users. Metrics that
    take `users` drop those anyway, so this saves a join. For any other use, call `loaded`.
    """

    raw: RawTables

    @cached_property
    def users(self) -> DataFrame:
        return build_user_dimension(self.raw.read(INSTALLS.name))

    @cached_property
    def steps(self) -> DataFrame:
        return build_step_dimension(self.raw.read(ONBOARDING.name))

    @cached_property
    def sessions(self) -> DataFrame:
        return self._well_formed(FACT_SESSIONS)

    @cached_property
    def onboarding(self) -> DataFrame:
        return self._well_formed(FACT_FTUE)

    @cached_property
    def unlocks(self) -> DataFrame:
        return self._well_formed(FACT_UNLOCKS)

    def loaded(self, fact: FactSpec) -> DataFrame:
        """Return exactly the rows that a warehouse load would write to the fact table."""
        fact_df = self._well_formed(fact)
        return salted_lookup(
            fact_df, self.users, ["usr_id"], "left_semi", like=self.feed_of(fact)
        )

    def feed_of(self, fact: FactSpec) -> DataFrame:
        """Read the fact's raw source feed."""
        return self.raw.read(fact.feed.name)

    def _well_formed(self, fact: FactSpec) -> DataFrame:
        return fact.well_formed(fact.events(self.feed_of(fact)))
