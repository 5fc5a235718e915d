"""History of a stream's earlier micro-batches, persisted to shared storage."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.store import Store

HOURS_PER_PARTITION = 28 * 24
# Maximum number of hour ranges pushed down to Parquet for row group and page skipping.
MAX_HOUR_RANGES = 32


class HourlyHistory:
    """Rows partitioned and sorted by epoch `hour`, so a batch scans only the hours it needs."""

    def __init__(self, store: Store, name: str, schema: str) -> None:
        schema = f"{schema}, hour bigint, period bigint"
        self.table = BatchedTable(
            store, name, schema, partition_by=["period"], sort_by=["hour"]
        )

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch's rows and return a DataFrame that reads them from storage."""
        period = F.floor(F.col("hour") / HOURS_PER_PARTITION)
        self.table.write(batch_id, df.withColumn("period", period))
        return self.table.read_batch(batch_id).drop("period")

    def near(self, batch_id: int, df: DataFrame, hours: int = 0) -> DataFrame:
        """Return rows from earlier batches whose hour is within `hours` of any hour in `df`.

        The distinct hours are collected to the driver and pushed down as a scan filter. Their
        number is bounded by the time span of the data, not by its row count.
        """
        history_df = self.table.read(before=batch_id)
        if self.table.is_new(before=batch_id):
            return history_df.drop("period")
        [batch_hours] = df.agg(F.collect_set("hour")).first()
        scan_hours = sorted(
            {
                hour + offset
                for hour in batch_hours
                for offset in range(-hours, hours + 1)
            }
        )
        return history_df.filter(
            _build_hours_predicate(scan_hours) if scan_hours else "false"
        ).drop("period")


def _build_hours_predicate(hours: Sequence[int]) -> str:
    """Build a SQL predicate that prunes partitions, row groups and rows. `hours` must ascend."""
    gaps = [gap for gap in pairwise(hours) if gap[1] - gap[0] > 1]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_HOUR_RANGES - 1]
    bounds = sorted(
        [hours[0], *(hour for gap in largest_gaps for hour in gap), hours[-1]]
    )
    range_filters = [
        f"hour BETWEEN {start} AND {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    periods = {hour // HOURS_PER_PARTITION for hour in hours}
    return (
        f"period IN ({', '.join(map(str, periods))}) AND ({' OR '.join(range_filters)}) "
        f"AND hour IN ({', '.join(map(str, hours))})"
    )
