"""The persisted star schema: full and incremental loads, and publishing to the catalog."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.constraints import flag_violations
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ordering import add_row_ids
from tallyhouse.operators.quality import checksum
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.telemetry.feeds import FEEDS, INSTALLS, ONBOARDING
from tallyhouse.plans.telemetry.star import (
    FACT_FTUE,
    FACT_SESSIONS,
    FACT_UNLOCKS,
    USER_CONSTRAINTS,
    FactSpec,
    build_step_dimension,
    build_user_dimension,
)
from tallyhouse.plans.telemetry.views import METRIC_VIEWS
from tallyhouse.sources.batched import RetractableTable, BatchedTable
from tallyhouse.sources.catalog import (
    publish_table,
    publish_view,
    register_external_table,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import Store
from tallyhouse.threads import run_concurrently

STEP_KEY = ["ftue_steps", "action_order"]
# Origin of a row in a merge. The lowest value breaks ties between otherwise equal rows, so a
# rejected row whose user has now arrived is revalidated, and a redelivered row is left unchanged.
RELEASED, STORED, ARRIVING = range(3)


class UserDimension:
    """The `dim_users` table and its rejected installs. Incremental loads are insert-only."""

    def __init__(self, store: Store) -> None:
        self.table = BatchedTable(
            store, "dim_users", "usr_id string, platform string, install_date date"
        )
        self.rejects = BatchedTable(
            store,
            "rejected_installs",
            "usr_id string, platform string, install_time timestamp_ntz, "
            "received_at timestamp_ntz, violations string",
        )

    def load(
        self, batch_id: int, raw_installs_df: DataFrame, whole: bool = False
    ) -> None:
        """Insert new users or, if `whole` is set, fully refresh the table from these installs."""
        users_df = build_user_dimension(raw_installs_df)
        if not whole:
            users_df = users_df.join(
                self.table.read(before=batch_id), "usr_id", "left_anti"
            )
        flagged_df = flag_violations(INSTALLS.valid(raw_installs_df), USER_CONSTRAINTS)
        rejected_df = flagged_df.filter(F.col("violations").isNotNull())
        run_concurrently(
            partial(self.table.write, batch_id, users_df, replace=whole),
            partial(self.rejects.write, batch_id, rejected_df, replace=whole),
        )

    def read(self) -> DataFrame:
        """Read the user dimension."""
        return self.table.read()


class StepDimension:
    """The `dim_ftue_steps` table. A step's surrogate key is stable while it stays in the table."""

    def __init__(self, store: Store) -> None:
        self.table = BatchedTable(
            store,
            "dim_ftue_steps",
            "ftue_step_id int, ftue_steps string, action_order smallint",
        )

    def load(
        self, batch_id: int, raw_onboarding_df: DataFrame, whole: bool = False
    ) -> None:
        """Insert new steps, assigning surrogate keys that continue from the current maximum.

        If `whole` is set, the input is the full event history and steps absent from it are deleted.
        """
        if self.table.has(batch_id):
            return
        existing_df = self.read()
        steps_df = build_step_dimension(raw_onboarding_df)
        max_id = existing_df.agg(F.coalesce(F.max("ftue_step_id"), F.lit(0))).scalar()
        output_df = add_row_ids(
            steps_df.join(existing_df, STEP_KEY, "left_anti"), "ftue_step_id"
        ).withColumn("ftue_step_id", (F.col("ftue_step_id") + max_id).cast("int"))
        if whole:
            output_df = output_df.unionByName(
                existing_df.join(steps_df, STEP_KEY, "left_semi")
            )
        self.table.write(batch_id, output_df, replace=whole)

    def read(self) -> DataFrame:
        """Read the step dimension."""
        return self.table.read()


class FactTable:
    """A persisted fact table, stored together with the rows rejected for constraint violations.

    Both are written in one pass as `status` partitions, sorted by event time so that time-range
    scans can skip row groups. Rejected rows still take precedence over later events with the same
    key, and a row rejected only for a missing user is loaded once the install arrives.
    """

    def __init__(self, store: Store, fact: FactSpec, users: UserDimension) -> None:
        self.fact = fact
        self.users = users.table
        # Rejected values may overflow the fact's narrow types, so store wider ones and cast on read.
        column_defs = [
            f"{name} {'int' if dtype == 'smallint' else dtype}"
            for name, dtype in fact.columns.items()
        ]
        schema = (
            f"{', '.join(column_defs)}, received_at timestamp_ntz, violations string"
        )
        self.table = RetractableTable(
            store, fact.name, schema, fact.feed.key, sort_by=["event_time"]
        )

    def load(
        self, batch_id: int, raw_events_df: DataFrame, whole: bool = False
    ) -> None:
        """Merge events into the table. The users of the same batch must be loaded first.

        Only changes are written: events that are the earliest so far for their key, and rejected
        rows whose user has now arrived. If `whole` is set, the events replace the entire table.
        """
        if self.table.has(batch_id):
            return
        events_df = self.fact.events(raw_events_df, "received_at")
        if whole or self.table.is_new():
            candidates_df = self.fact.candidates(events_df, verify=True)
            self.table.write(
                batch_id,
                self._checked(batch_id, candidates_df, raw_events_df),
                replace=True,
            )
            return

        keys = self.table.keys
        existing_df = self.table.read_keys_with_batch(
            broadcast_if_small(raw_events_df.select(keys))
        )
        rejected_df = self.table.read_with_batch().filter(F.col("status") == "rejected")
        retry_df = lookup(
            rejected_df, self.users.read_batch(batch_id), ["usr_id"], "left_semi"
        )
        # Retried rows with a null key column skip deduplication and go straight to validation.
        keyed_df = retry_df.filter(all_not_null(keys))
        null_key_df = retry_df.filter(~all_not_null(keys))

        # The row kept for each key inherits the existing row's batch ID, identifying what it replaces.
        voids_col = F.col("batch").alias("voids")
        combined_df = union_by_name(
            [
                events_df.withColumn("origin", F.lit(ARRIVING)),
                keyed_df.select(
                    *events_df.columns, voids_col, F.lit(RELEASED).alias("origin")
                ),
                existing_df.select(
                    *events_df.columns, voids_col, F.lit(STORED).alias("origin")
                ),
            ]
        )
        deduped_df = self.fact.candidates(combined_df, verify=True, inherit=["voids"])
        changed_df = deduped_df.filter(F.col("origin") != STORED).drop("origin")
        candidates_df = union_by_name(
            [changed_df, null_key_df.select(events_df.columns)]
        )
        validated_df = self._checked(
            batch_id, candidates_df, union_by_name([raw_events_df, rejected_df])
        )
        self.table.amend(batch_id, validated_df, retracted=null_key_df)

    def read(self) -> DataFrame:
        """Read the successfully loaded fact rows."""
        return self.fact.conform(self.table.read().filter(F.col("status") == "loaded"))

    def rejected(self) -> DataFrame:
        """Read the rejected rows with their `violations`."""
        return self.table.read().filter(F.col("status") == "rejected").drop("status")

    def publish(self) -> None:
        """Publish the fact as a view under its own name, and its rejects as `rejected_<feed>`."""
        files_subquery = register_external_table(self.table)
        from_clause = f"{files_subquery} AS stored"
        if self.table.has_retractions():
            from_clause += f"""
                ANTI JOIN (SELECT * FROM {files_subquery} WHERE status = 'retracted') AS retraction
                ON {self.table.retraction_rule}"""
        views = {
            self.fact.name: (self.fact.typed_columns, "loaded"),
            f"rejected_{self.fact.feed.name}": (
                [*self.fact.columns, "received_at", "violations"],
                "rejected",
            ),
        }
        for name, (columns, status) in views.items():
            query = f"SELECT {', '.join(columns)} FROM {from_clause} WHERE status = '{status}'"
            publish_view(self.table.spark, name, query)

    def _checked(
        self, batch_id: int, candidates_df: DataFrame, like: DataFrame
    ) -> DataFrame:
        """Validate the candidates, adding `violations` and `status` columns."""
        users_df = self.users.read(before=batch_id + 1)
        status = F.when(F.col("violations").isNull(), "loaded").otherwise("rejected")
        flagged_df = flag_violations(
            candidates_df, self.fact.constraints, users_df, like
        )
        return flagged_df.withColumn("status", status)


class Warehouse:
    """The five star schema tables, persisted in a single store."""

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self.deliveries = Folder(store.spark, store.path("_deliveries"))
        self.users = UserDimension(store)
        self.steps = StepDimension(store)
        self.sessions = FactTable(store, FACT_SESSIONS, self.users)
        self.onboarding = FactTable(store, FACT_FTUE, self.users)
        self.unlocks = FactTable(store, FACT_UNLOCKS, self.users)
        self.facts = (self.sessions, self.onboarding, self.unlocks)

    def next_batch(self) -> int:
        """Return a batch ID under which no completed or interrupted load has committed data."""
        return max(self._next_batches())

    def load(self, batch_id: int, read_feed: Callable[[str], DataFrame]) -> None:
        """Load the dimensions, then the facts, from one batch of each feed, read by feed name.

        Batch IDs are positive and increasing, and each is bound to the input first loaded under
        it. Replaying the same input resumes an interrupted load or is otherwise a no-op. Reusing
        an ID with different input raises an error.
        """
        next_ids = self._next_batches()
        if len(next_ids) > 1 and batch_id >= max(next_ids):
            raise ValueError(
                f"batch {max(next_ids) - 1} was interrupted; load it again first"
            )
        input_checksum = checksum(*[read_feed(feed.name) for feed in FEEDS])
        if batch_id >= max(next_ids):
            self.deliveries.write_text(str(batch_id), input_checksum)
        elif self.deliveries.read_text(str(batch_id)) != input_checksum:
            raise ValueError(
                f"batch {batch_id} is taken by other rows; the next free number is {max(next_ids)}"
            )
        self._load(batch_id, read_feed, whole=False)

    def rebuild(self, read_feed: Callable[[str], DataFrame]) -> int:
        """Fully refresh every table from the complete feeds and return the batch ID used."""
        batch_id = self.next_batch()
        self.deliveries.write_text(str(batch_id), "rebuild")
        self._load(batch_id, read_feed, whole=True)
        return batch_id

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored dimensions and facts, keyed by table name."""
        return {
            model.table.name: model.read()
            for model in (self.users, self.steps, *self.facts)
        }

    def rejects(self) -> dict[str, DataFrame]:
        """Return the rejected rows with their `violations`, keyed by feed name."""
        rejected_events = {
            table.fact.feed.name: table.rejected() for table in self.facts
        }
        return {INSTALLS.name: self.users.rejects.read(), **rejected_events}

    def publish(self) -> dict[str, str]:
        """Publish the tables, the rejected rows and the metric views in the current database.

        Returns a mapping from each star schema object's name to its kind, `table` or `view`.
        """
        for table in (self.users.table, self.users.rejects, self.steps.table):
            publish_table(table)
        for fact in self.facts:
            fact.publish()
        for name, query in METRIC_VIEWS.items():
            publish_view(self.spark, name, query)
        table_names = [
            model.table.name for model in (self.users, self.steps, *self.facts)
        ]
        return dict.fromkeys(table_names, "table") | dict.fromkeys(METRIC_VIEWS, "view")

    def changes(self, batch_id: int) -> DataFrame:
        """Count the rows that a batch loaded, rejected or retracted in each table."""
        status_by_table = {
            self.users.table: F.lit("loaded"),
            self.users.rejects: F.lit("rejected"),
            self.steps.table: F.lit("loaded"),
            **{fact.table: F.col("status") for fact in self.facts},
        }
        df = union_by_name(
            table.read_batch(batch_id)
            .select(F.lit(table.name), status)
            .toDF("table_name", "status")
            for table, status in status_by_table.items()
        )
        return (
            df.groupBy(df.columns).agg(F.count("*").alias("row_count")).sort(df.columns)
        )

    def user_inventory(self) -> DataFrame:
        """Return each user with the batch that inserted them and their row count in each fact."""
        facts = dict(zip(("session_rows", "ftue_rows", "unlock_rows"), self.facts))
        events_df = union_by_name(
            table.read().select("usr_id", F.lit(1).alias(name))
            for name, table in facts.items()
        )
        counts_df = events_df.groupBy("usr_id").agg(
            *[F.count(name).alias(name) for name in facts]
        )
        users_df = self.users.table.read_with_batch().withColumnRenamed(
            "batch", "load_batch"
        )
        return users_df.join(counts_df, "usr_id", "left").fillna(0, subset=list(facts))

    def _next_batches(self) -> set[int]:
        """Return the tables' next batch IDs, which differ only after an interrupted load."""
        tables = [model.table for model in (self.users, self.steps, *self.facts)]
        return {table.next_batch() for table in (*tables, self.users.rejects)}

    def _load(
        self, batch_id: int, read_feed: Callable[[str], DataFrame], whole: bool
    ) -> None:
        run_concurrently(
            partial(self.users.load, batch_id, read_feed(INSTALLS.name), whole),
            partial(self.steps.load, batch_id, read_feed(ONBOARDING.name), whole),
        )
        fact_loads = [
            partial(table.load, batch_id, read_feed(table.fact.feed.name), whole)
            for table in self.facts
        ]
        if whole or all(fact.table.is_new() for fact in self.facts):
            run_concurrently(*fact_loads)
        else:
            # Run merges sequentially so that the driver builds broadcasts for only one at a time.
            for load_fact in fact_loads:
                load_fact()
