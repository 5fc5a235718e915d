"""Sample a corpus to target weights with iterative proportional fitting in Spark expressions.

Tokens are summed per cell: a combination of source, language, topic or any other dimension with
targets. Each cell's sampling probability is then raked, i.e. rescaled for one margin at a time so
that expected token counts match that margin's targets, until convergence. Only the cell table is
iterated on. Documents are scanned twice: once to build that table and once for sampling.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WORD_PATTERN, text, hash_uniform, pack_row
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.scratch import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target token distribution over one column or expression, with values compared as strings.

    With `weights`, each value's token share is proportional to its weight. The key None matches
    nulls, values without a weight get a zero share, and weights for absent values are ignored.
    Otherwise the share is proportional to the value's token count raised to `exponent`: 1 preserves
    the original distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    column: str | Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("weights must not be negative")

    def value(self) -> Column:
        """Return the document's value for this margin, encoded as a non-null join key."""
        column = F.col(self.column) if isinstance(self.column, str) else self.column
        return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the weight of `value`, given its total token count in the corpus."""
        if self.weights is None:
            weight = F.pow(tokens, self.exponent)
        else:
            keys = F.lit(["" if key is None else f"={key}" for key in self.weights])
            weights = F.lit([float(weight) for weight in self.weights.values()])
            weight = F.try_element_at(
                F.map_from_arrays(keys.cast("array<string>"), weights), value
            )
        return F.coalesce(F.when(tokens > 0, weight), F.lit(0.0))


def word_count() -> Column:
    """Return the document's word count, used as a proxy for its token count."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN))


def vocabulary_topic(num_topics: int) -> Column:
    """Assign a pseudo-topic from 0 to `num_topics` - 1 using a MinHash of long words.

    Intended for corpora without topic labels. Documents with more vocabulary overlap are more
    likely to share a topic. Returns null if the text has no word of at least eight letters.
    """
    words = F.regexp_extract_all(text(), F.lit(r"\p{L}{8,}+"), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(word))),
        F.lit(num_topics),
    )


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling `probability` and a `selected` flag drawn with that probability.

    In expectation, the sample contains the fraction `budget` of all `tokens` (word count by
    default), distributed according to `margins`. Sampling is without replacement, so a value with
    too few tokens for its target is included in full. If targets conflict, the last margin is
    matched most closely.

    Null or negative token counts are treated as zero. Such rows are sampled at their cell's rate,
    but a value with no tokens at all is never sampled. Selection uses a hash of the seed, ID, cell
    and token count, so it is deterministic and duplicate rows are kept or dropped together.
    """
    return _draw_sample(
        docs, margins, budget, tokens, seed, "probability", "selected"
    ).select("row.*", "probability", "selected")


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `calibrate` selects, with their original columns."""
    return (
        _draw_sample(docs, margins, budget, tokens, seed)
        .filter("selected")
        .select("row.*")
    )


def rake(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    budget: float,
    tolerance: float = 1e-3,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit a sampling `probability` for each cell (a row with `tokens` and one column per margin).

    Converges when an iteration over all margins reallocates less than the fraction `tolerance` of
    the sampled tokens.
    """
    if not margins or not 0 < budget <= 1:
        raise ValueError("mixing needs a margin, and a budget above 0 and at most 1")
    cells = fitted = materialise(cells, "cells")
    for name, margin in margins.items():
        fitted = lookup(
            fitted, _compute_margin_targets(cells, name, margin, budget), [name]
        )
    fitted = materialise(
        fitted.withColumn("probability", F.lit(float(budget))), "cells"
    )

    tokens = F.col("tokens")
    probability = F.col("probability")
    for _ in range(max_iterations):
        fitted = fitted.withColumn("before", probability)
        for name in margins:
            expected = fitted.groupBy(name).agg(
                F.sum(tokens * probability).alias("expected")
            )
            ratio = F.coalesce(F.try_divide(f"{name}_target", "expected"), F.lit(0.0))
            fitted = lookup(fitted, expected, [name])
            fitted = fitted.withColumn(
                "probability", F.least(probability * ratio, F.lit(1.0))
            )
            fitted = fitted.drop("expected")
        fitted = materialise(fitted, "cells")
        token_delta = F.sum(tokens * F.abs(probability - F.col("before")))
        [relative_change] = fitted.agg(
            F.try_divide(token_delta, F.sum(tokens) * budget)
        ).first()
        if (relative_change or 0) < tolerance:
            break
    else:
        log.warning("the mixture had not settled after %d sweeps", max_iterations)
    return fitted.select(*cells.columns, "probability")


def _compute_margin_targets(
    cells: DataFrame, name: str, margin: Margin, budget: float
) -> DataFrame:
    """Compute the target number of sampled tokens for each value of a margin."""
    totals = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn("weight", margin.weight(F.col(name), F.col("tokens")))
    tokens_per_weight = totals.agg(
        F.try_divide(F.sum("tokens") * budget, F.sum("weight"))
    ).scalar()
    return totals.select(
        name, (F.col("weight") * tokens_per_weight).alias(f"{name}_target")
    )


def _draw_sample(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    tokens: Column | None,
    seed: int,
    *replaced_cols: str,
) -> DataFrame:
    named_margins = {f"margin{i}": margin for i, margin in enumerate(margins)}
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    cell_cols = [margin.value().alias(name) for name, margin in named_margins.items()]
    rows = docs.select(
        pack_row(docs, *replaced_cols),
        "doc_id",
        token_count.alias("tokens"),
        *cell_cols,
    )
    cells = rake(
        rows.groupBy(*named_margins).agg(F.sum("tokens").alias("tokens")),
        named_margins,
        budget,
    )
    uniform_draw = hash_uniform(F.lit(seed), "doc_id", "tokens", *named_margins)
    joined = salted_lookup(rows, cells.drop("tokens"), list(named_margins), "left")
    return joined.withColumn("selected", uniform_draw < F.col("probability"))
