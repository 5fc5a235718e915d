"""HyperLogLog sketches: fixed-size distinct-count summaries that merge without rescanning rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null

# 2^16 registers: at most 64 KB per sketch, with a standard error of 0.4 percent.
REGISTER_BITS = 16


def distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of distinct column combinations, skipping any that contain a null."""
    # Hash first to support multiple columns and to count empty strings, which the sketch ignores.
    return F.hll_sketch_agg(
        F.when(all_not_null(columns), F.xxhash64(*columns)), REGISTER_BITS
    )


def merge_and_estimate(sketch: Column | str) -> Column:
    """Merge HLL sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
