"""Small synthetic corpora, mostly covering edge cases."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names the operators use for intermediate or output columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *[
        "key",
        "row",
        "_key0",
        "_salt",
        "_hot_key",
        "data",
        "tokens",
        "label",
        "count",
        "recipe",
    ],
    *[
        "score",
        "fingerprint",
        "spans",
        "starts",
        "item_id",
        "coverage",
        "probability",
        "selected",
    ],
    *["margin0", "shard", "slot", "block", "n_chars", "a.b", "odd `name`"],
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Each seed produces different text."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "pu",
        "ra",
        "si",
        "tö",
        "ve",
        "zu",
        "ban",
        "dor",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, blanks, long text, duplicate rows, IDs and texts, and shared spans."""
    shared_passage = generate_text(1, 90)
    long_text = generate_text(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two  WORDS"),
        (6, f"{generate_text(3, 50)} {shared_passage} {generate_text(4, 50)}"),
        (-7, f"{shared_passage}\n{generate_text(5, 70)}"),
        (8, long_text),
        (9, long_text.replace(" ", "\n", 500) + " "),
        (10, generate_text(6, 80)),
        (10, generate_text(6, 80)),
        (11, generate_text(7, 80)),
        (11, generate_text(8, 80)),
        (None, generate_text(7, 80)),
        (None, generate_text(9, 80)),
        (None, None),
        (12, "la " * 400),
        (13, "x" * 20_000),
        (14, "😀é  \x1c\0漢" * 150),
        (
            2**62,
            f"{generate_text(10, 70)} {generate_text(11, 30)} {generate_text(10, 70)}",
        ),
    ]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES` not already in `df`."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)
