"""Exact deduplication using content-defined chunking, implemented with native Spark expressions.

Each text is split at content-defined boundaries, and each distinct chunk gets a short id. The
ordered chunk ids form the text's recipe; two texts are equal if and only if their recipes match.
Text is shuffled once, as bounded-size chunks, to check for chunk id collisions. Later steps shuffle
only the recipes, which are about 2% of the size of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WHITESPACE_PATTERN, text
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.scratch import materialise

# A phrase runs to the end of a sentence. It ends a chunk if PHRASES_PER_CHUNK divides its hash.
PHRASE_PATTERN = r"[^.!?]{1,256}+[.!?]?|[.!?]"
PHRASES_PER_CHUNK = 16
MAX_CHUNK_CHARS = 8192
DIGEST_BYTES = 32


def find_exact_duplicates(docs_df: DataFrame, id_bytes: int = 12) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row with `doc_id`, `keep_id` (the id of the retained row),
    `group_size`, `kept`, `text_sha256` (of the whitespace-stripped text) and `n_chunks`. Exactly
    one row per group is kept, even among fully identical rows: the one whose original text has the
    most code points, with ties broken by smallest id (nulls last). Null, empty and blank texts form
    one group.

    Chunk ids start at `id_bytes` bytes and are widened until there are no collisions, so the
    parameter affects performance but never the result.
    """
    if id_bytes < 1:
        raise ValueError("id_bytes must be positive")
    stripped_df = docs_df.select(
        "doc_id",
        F.length(text()).alias("n_chars"),
        F.regexp_replace(text(), f"{WHITESPACE_PATTERN}+", "").alias("text"),
    )
    id_width = find_collision_free_id_bytes(stripped_df, id_bytes)
    recipes_df = materialise(
        stripped_df.select(
            "doc_id",
            "n_chars",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            recipe(F.col("text"), id_width).alias("recipe"),
        ),
        "recipes",
    )
    sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")
    groups_df = recipes_df.groupBy("recipe").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    duplicate_groups_df = groups_df.filter(F.col("group_size") > 1)
    canonical = F.coalesce("keeper", sort_key)
    return salted_lookup(recipes_df, duplicate_groups_df, ["recipe"], "left").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["row"] == F.col("row")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def chunks(text_col: Column) -> Column:
    """Split whitespace-stripped text into content-defined chunks. Edits only affect nearby chunks."""

    def mark_boundary(phrase: Column) -> Column:
        is_boundary = F.xxhash64(phrase) % PHRASES_PER_CHUNK == 0
        return F.when(is_boundary, F.concat(phrase, F.lit(" "))).otherwise(phrase)

    phrases = F.regexp_extract_all(text_col, F.lit(PHRASE_PATTERN), 0)
    delimited_text = F.array_join(F.transform(phrases, mark_boundary), "")
    return F.regexp_extract_all(
        delimited_text, F.lit(f"[^ ]{{1,{MAX_CHUNK_CHARS}}}+"), 0
    )


def recipe(text_col: Column, id_bytes: int) -> Column:
    """Return the ordered chunk ids of a text."""
    return F.transform(chunks(text_col), lambda chunk: _chunk_id(chunk, id_bytes))


def build_chunk_dictionary(stripped_df: DataFrame, id_bytes: int) -> DataFrame:
    """Return each distinct `chunk` of the whitespace-stripped texts with its `chunk_id`."""
    chunks_df = stripped_df.select(
        F.explode(chunks(F.col("text"))).alias("chunk")
    ).distinct()
    return chunks_df.withColumn("chunk_id", _chunk_id(F.col("chunk"), id_bytes))


def find_collision_free_id_bytes(stripped_df: DataFrame, id_bytes: int) -> int:
    """Double `id_bytes` until no two distinct chunks share an id, and return that width."""
    while True:
        id_counts_df = (
            build_chunk_dictionary(stripped_df, id_bytes).groupBy("chunk_id").count()
        )
        if id_counts_df.filter(F.col("count") > 1).count() == 0:
            return id_bytes
        if id_bytes >= DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256 digest")
        id_bytes *= 2


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * id_bytes))
