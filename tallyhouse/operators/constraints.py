"""Table constraints. Parquet enforces none, so loads validate them and quarantine invalid rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import (
    all_not_null,
    any_of,
    null_conditions,
    quoted,
)
from tallyhouse.operators.quality import find_duplicate_keys
from tallyhouse.operators.salting import salted_lookup


@dataclass(frozen=True)
class Constraints:
    """Constraints on the rows of a table. Lengths are in characters; ranges are inclusive.

    The `foreign_key` columns must have the same names in the parent table and be unique there.
    """

    primary_key: tuple[str, ...] = ()
    foreign_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def row_rules(self) -> dict[str, list[str]]:
        """Return SQL predicates that match row-level violations, keyed by constraint type."""
        lengths = self.max_lengths.items()
        ranges = self.ranges.items()
        return {
            "not_null": null_conditions(self.required),
            "length": [
                f"length({quoted(name)}) > {max_length}" for name, max_length in lengths
            ],
            "range": [
                f"{quoted(name)} NOT BETWEEN {low} AND {high}"
                for name, (low, high) in ranges
            ],
        }

    def row_passes(self) -> Column:
        """Return a predicate that is true for rows that violate none of the `row_rules`."""
        return ~any_of(chain(*self.row_rules().values()))


def flag_violations(
    df: DataFrame,
    constraints: Constraints,
    parent: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a `violations` column listing failed row-level and foreign key constraint types.

    The column is null for valid rows. `like` is forwarded to the `salted_lookup` on `parent`.
    """
    violation_labels = [F.when(F.col("_orphan"), "foreign_key")]
    violation_labels += [
        F.when(any_of(rules), rule_type)
        for rule_type, rules in constraints.row_rules().items()
    ]
    violations = F.nullif(F.concat_ws(",", *violation_labels), F.lit("")).alias(
        "violations"
    )
    flagged = _mark_orphans(
        df, constraints.foreign_key, parent, partial(salted_lookup, like=like)
    )
    return flagged.select(*df.columns, violations)


def count_violations(
    df: DataFrame, constraints: Constraints, parent: DataFrame | None = None
) -> DataFrame:
    """Count the rows violating each of the five constraint types, keyed by `constraint_name`."""
    row_rules = constraints.row_rules()
    counts_by_parent = df.groupBy(*constraints.foreign_key).agg(
        F.count("*").alias("_rows"),
        *[
            F.count_if(any_of(rules)).alias(rule_type)
            for rule_type, rules in row_rules.items()
        ],
    )
    duplicate_count = F.lit(0)
    if constraints.primary_key:
        duplicate_keys = find_duplicate_keys(df, constraints.primary_key)
        duplicate_count = duplicate_keys.agg(F.sum("occurrences")).scalar()
    counts = {
        "primary_key": duplicate_count,
        "foreign_key": F.sum(F.when(F.col("_orphan"), F.col("_rows"))),
        **{rule_type: F.sum(rule_type) for rule_type in row_rules},
    }
    return (
        _mark_orphans(counts_by_parent, constraints.foreign_key, parent, DataFrame.join)
        .agg(
            *[
                F.coalesce(count, F.lit(0)).alias(rule_type)
                for rule_type, count in counts.items()
            ]
        )
        .unpivot([], list(counts), "constraint_name", "violations")
    )


def _mark_orphans(
    df: DataFrame,
    keys: Sequence[str],
    parent: DataFrame | None,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Add `_orphan`, true where the foreign key has no nulls and no match in the parent table."""
    if not keys:
        return df.withColumn("_orphan", F.lit(False))
    if parent is None:
        raise ValueError(f"the foreign key ({', '.join(keys)}) needs a parent table")
    joined = join_fn(
        df, parent.select(*keys, F.lit(False).alias("_orphan")), list(keys), "left"
    )
    return joined.withColumn("_orphan", F.coalesce("_orphan", all_not_null(keys)))
