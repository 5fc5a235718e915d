"""Parquet tables loaded in numbered batches, with atomic commits and idempotent writes.

Each batch is written to its own folder, `batch=<n>`, and becomes visible only once a commit file is
written there. The commit file is a manifest of the table's live folders, so a reader opens a single
manifest regardless of the number of batches. Committed folders are immutable: readers always see
complete batches, a failed batch can be retried, and a replayed batch is skipped.

Compaction is size-tiered: recent folders are merged once enough of a similar size accumulate. Both
write amplification and folder count therefore grow logarithmically with the number of batches.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import Store

COMMIT_FILE = "_COMMIT"
# Pointer file with the batch IDs of the most recently started commit and its predecessor.
LATEST_FILE = "_LATEST"
FOLDERS_PER_MERGE = 12
RETRACTED = "retracted"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Commit metadata: batch ID, previous ID, and live folders with sizes in bytes, oldest first."""

    batch: int
    previous: int | None
    folders: dict[str, int]


def _parse_batch_range(folder: str) -> list[int]:
    """Parse the single ID in `batch=7`, or the first and last IDs in a compacted `batch=3-14`."""
    return [int(batch_id) for batch_id in folder.removeprefix("batch=").split("-")]


class BatchedTable:
    """A table in which each batch either appends rows or replaces all existing ones."""

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = store.spark
        self.name = name
        self.file_schema = f"{schema}, batch_number int, batch string"
        self.partition_by = list(partition_by)
        self.file_order = [*partition_by, *sort_by]
        self.folder = Folder(store.spark, store.path(name))

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, or none earlier than batch `before`."""
        return self._newest(before) is None

    def next_batch(self) -> int:
        """Return the lowest positive batch ID greater than every committed one."""
        latest_commit = self._newest()
        return latest_commit.batch + 1 if latest_commit else 1

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed. Raises `ValueError` if its ID was skipped."""
        latest_commit = self._newest()
        if latest_commit is None or latest_commit.batch < batch:
            return False
        if self._read_commit(batch) is None:
            raise ValueError(
                f"{self.name} is at batch {latest_commit.batch}; {batch} comes too late"
            )
        return True

    def write(self, batch: int, df: DataFrame, replace: bool = False) -> None:
        """Write and commit a batch, unless it is already committed."""
        if batch < 0:
            raise ValueError("a batch number must not be negative")
        if not self.has(batch):
            self._write_files(f"batch={batch}", df.withColumn("batch", F.lit(batch)))
            self._commit(batch, replace)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to batch `before`."""
        return self._current(self.live_folders(before)).drop("batch")

    def read_with_batch(self) -> DataFrame:
        """Read the current snapshot, including the `batch` that wrote each row."""
        return self._current(self.live_folders())

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by one committed batch, excluding any removed by compaction."""
        ranges = {folder: _parse_batch_range(folder) for folder in self.live_folders()}
        matching_folders = [
            folder
            for folder, bounds in ranges.items()
            if bounds[0] <= batch <= bounds[-1]
        ]
        return (
            self._scan(matching_folders).filter(F.col("batch") == batch).drop("batch")
        )

    def live_folders(self, before: int | None = None) -> list[str]:
        """List the folders that make up the table snapshot, oldest first."""
        latest_commit = self._newest(before)
        return list(latest_commit.folders) if latest_commit else []

    def superseded_folders(self) -> list[str]:
        """List the folders whose Parquet files are obsolete and can be cleaned up manually.

        They are not deleted here because an active reader may still be using them.
        """
        live_folders = self.live_folders()
        latest_batch = self.next_batch() - 1
        return [
            f"{self.folder.path}/{folder}"
            for (folder,) in self.folder.find("batch=*")
            if folder not in live_folders
            and _parse_batch_range(folder)[-1] < latest_batch
        ]

    def _current(self, folders: Sequence[str]) -> DataFrame:
        """Return the live rows in the given folders."""
        return self._scan(folders)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Return the rows to write when compacting the table's most recent folders."""
        return self._current(folders)

    def _newest(self, before: int | None = None) -> Commit | None:
        if pointer_json := self.folder.read_text(LATEST_FILE):
            batch_ids = json.loads(pointer_json)
        else:
            commit_files = self.folder.find(f"batch=*/{COMMIT_FILE}*")
            if any(file.startswith(f"{COMMIT_FILE}_") for _, file in commit_files):
                raise ValueError(
                    f"{self.folder.path} has an older layout; load a new folder"
                )
            batch_ids = sorted(
                (_parse_batch_range(folder)[0] for folder, _ in commit_files),
                reverse=True,
            )
        commit = next(filter(None, map(self._read_commit, batch_ids)), None)
        while commit and before is not None and commit.batch >= before:
            commit = self._read_commit(commit.previous)
        return commit

    def _read_commit(self, batch: int | None) -> Commit | None:
        commit_json = batch is not None and self.folder.read_text(
            f"batch={batch}/{COMMIT_FILE}"
        )
        return Commit(**json.loads(commit_json)) if commit_json else None

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(self.file_schema).option(
                "basePath", self.folder.path
            )
            df = reader.parquet(*[f"{self.folder.path}/{folder}" for folder in folders])
        else:
            schema_columns = F.inline(
                F.lit(None).cast(f"array<struct<{self.file_schema}>>")
            )
            df = self.spark.range(0).select(schema_columns).limit(0)
        return df.drop("batch").withColumnRenamed("batch_number", "batch")

    def _write_files(self, folder: str, df: DataFrame) -> None:
        df = df.withColumnRenamed("batch", "batch_number")
        writer = (
            df.sortWithinPartitions(self.file_order) if self.file_order else df
        ).write
        # Static overwrite also removes stale partitions left by an interrupted attempt.
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(self.partition_by).parquet(f"{self.folder.path}/{folder}")

    def _commit(self, batch: int, replace: bool) -> None:
        parent = self._newest()
        batch_folder = f"batch={batch}"
        prior_folders = (
            self._compacted(parent.folders) if parent and not replace else {}
        )
        commit = Commit(
            batch,
            parent and parent.batch,
            {**prior_folders, batch_folder: self.folder.size(batch_folder)},
        )
        self.folder.write_text(LATEST_FILE, json.dumps([commit.batch, commit.previous]))
        self.folder.write_text(
            f"{batch_folder}/{COMMIT_FILE}", json.dumps(asdict(commit))
        )
        log.info("stored batch %d of %s", batch, self.folder.path)

    def _compacted(self, folder_sizes: dict[str, int]) -> dict[str, int]:
        """Compact the longest eligible run of trailing folders and return the updated folder sizes.

        A run is eligible if it has at least `FOLDERS_PER_MERGE` folders and the first is only a
        small fraction of its total size.
        """
        names = list(folder_sizes)
        sizes = list(folder_sizes.values())
        for start in range(len(names) - FOLDERS_PER_MERGE + 1):
            if sizes[start] * FOLDERS_PER_MERGE / 2 <= sum(sizes[start:]):
                merged_folder = f"batch={_parse_batch_range(names[start])[0]}-{_parse_batch_range(names[-1])[-1]}"
                self._write_files(merged_folder, self._merged(names[start:]))
                return {
                    **dict(zip(names[:start], sizes)),
                    merged_folder: self.folder.size(merged_folder),
                }
        return folder_sizes


class RetractableTable(BatchedTable):
    """A merge-on-read table, partitioned by `status`, in which a batch can retract earlier rows.

    A retraction is a tombstone for the rows with a given key in the batch named by `voids`, so a
    batch writes only its changes. Readers anti-join the retractions until compaction applies them.
    This suits large tables in which few rows ever change.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            store, name, f"{schema}, voids int, status string", ["status"], sort_by
        )
        self.keys = list(keys)

    @property
    def retraction_rule(self) -> str:
        """The SQL join condition that matches a `retraction` to a `stored` row."""
        key_conditions = [f"stored.{key} <=> retraction.{key}" for key in self.keys]
        return " AND ".join([*key_conditions, "stored.batch_number = retraction.voids"])

    def has_retractions(self) -> bool:
        """Return whether the current snapshot has retractions that readers must apply."""
        return bool(self._retraction_partitions(self.live_folders()))

    def read_keys_with_batch(self, keys_df: DataFrame) -> DataFrame:
        """Like `read_with_batch`, but filter to the keys in `keys_df` before applying retractions."""
        folders = self.live_folders()
        return self._unretracted(
            self._scan(folders).join(keys_df, self.keys, "left_semi"), folders
        )

    def amend(self, batch: int, df: DataFrame, retracted: DataFrame) -> None:
        """Append `df` and retract the `retracted` rows, which must come from `read_with_batch`.

        A new row can also retract the existing row for its key by setting `voids` to its batch ID.
        """
        if "voids" in df.columns:
            df = self._with_own_retractions(df)
        retractions_df = retracted.select(
            *self.keys, F.col("batch").alias("voids")
        ).distinct()
        self.write(
            batch,
            union_by_name([df, retractions_df.withColumn("status", F.lit(RETRACTED))]),
        )

    def _with_own_retractions(self, df: DataFrame) -> DataFrame:
        """Add a retraction for each row with a non-null `voids`, in a single pass."""
        statuses = F.when(
            F.col("voids").isNotNull(), F.array("status", F.lit(RETRACTED))
        )
        exploded_df = df.withColumn(
            "status", F.explode(statuses.otherwise(F.array("status")))
        )
        is_retraction = F.col("status") == RETRACTED
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "voids", "status")
        ]
        masked_columns = {
            name: F.when(~is_retraction, F.col(name)) for name in value_columns
        }
        return exploded_df.withColumns(
            {**masked_columns, "voids": F.when(is_retraction, F.col("voids"))}
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return self._unretracted(self._scan(folders), folders)

    def _unretracted(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        stored_df = df.filter(F.col("status") != RETRACTED).drop("voids")
        stored_df = stored_df.withColumnRenamed("batch", "batch_number").alias("stored")
        retractions_df = self._retractions(folders).alias("retraction")
        current_df = stored_df.join(
            retractions_df, F.expr(self.retraction_rule), "left_anti"
        )
        return current_df.withColumnRenamed("batch_number", "batch")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        pending_df = self._retractions(folders).filter(
            F.col("voids") < _parse_batch_range(folders[0])[0]
        )
        return union_by_name([self._current(folders), pending_df])

    def _retractions(self, folders: Sequence[str]) -> DataFrame:
        """Read only the retraction partitions, so that Spark's size estimate stays small."""
        return self._scan(self._retraction_partitions(folders))

    def _retraction_partitions(self, folders: Sequence[str]) -> list[str]:
        partitions = [f"{folder}/status={RETRACTED}" for folder in folders]
        return list(filter(self.folder.has, partitions))


class UpsertTable(BatchedTable):
    """A merge-on-read table with one row per key, in which each batch upserts rows.

    A batch stores only its own rows, at most one per key. Readers resolve the current version of
    each key: the latest, or the first when ordered by the `prefer` columns. This suits tables that
    a stream updates many times an hour.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        prefer: Sequence[str] = (),
    ) -> None:
        super().__init__(store, name, schema)
        self.keys = list(keys)
        self.prefer = list(prefer)

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but filter to the keys in `keys_df` before deduplicating."""
        versions_df = self._scan(self.live_folders(before))
        return self._pick(versions_df.join(keys_df, self.keys, "left_semi")).drop(
            "batch"
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        base_df = self._scan(folders[:1])
        changes_df = self._scan(folders[1:])
        if len(folders) <= 1:
            return base_df
        if is_broadcastable(base_df) or not is_broadcastable(changes_df):
            return self._pick(base_df.union(changes_df))
        # The few changed keys are broadcast to avoid shuffling the large base folder.
        changed_keys_df = changes_df.select(F.struct(*self.keys).alias("changed_key"))
        is_changed = F.struct(*self.keys) == F.col("changed_key")
        versions_df = base_df.join(changed_keys_df, is_changed, "left_semi").union(
            changes_df
        )
        return base_df.join(changed_keys_df, is_changed, "left_anti").union(
            self._pick(versions_df)
        )

    def _pick(self, versions_df: DataFrame) -> DataFrame:
        with_age_df = versions_df.withColumn("age", -F.col("batch"))
        return first_per_key(with_age_df, self.keys, [*self.prefer, "age"]).drop("age")
