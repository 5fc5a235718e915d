"""Benchmark decontamination using greedy string tiling (Wise, 1993).

A document and a benchmark item are tiled by repeatedly marking their longest common run of unmarked
tokens, down to a minimum length. Tiles can appear in any order, so reordered or interrupted
passages are detected as well as verbatim ones. Coverage is the fraction of the item's tokens that
are covered by tiles.

Every tile starts with a seed: an n-gram of the minimum length that occurs on both sides. Documents
are scanned once against a Bloom filter of the benchmark's seeds, and only the tokens covered by
matching seeds (the document's excerpt) are retained. A join on seeds then finds candidate pairs.
The filter has a bounded size and no false negatives, so the benchmark can be arbitrarily large.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.functions.evaluation import prevent_inlining
from tallyhouse.llm.documents import document_key, join_by_key, text
from tallyhouse.llm.tasks import batched_udf
from tallyhouse.llm.windows import ranges_to_mask, rolling_hashes
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.sources.scratch import materialise, temporary_table

TOKEN = re.compile(r"\w+")
# Sentinel for tokens omitted from an excerpt.
GAP = 0

# The Bloom filter has 2 ** 16 to 2 ** 21 64-bit words. A seed's high bits select the word, and the
# six bits at each probe shift select a bit to set in that word.
FILTER_BITS = range(16, 22)
PROBE_SHIFTS = (16, 22, 28, 34)
# Seeds found in more items than this are treated as template text, such as a shared prompt.
TEMPLATE_ITEMS = 16

EXCERPT_SCHEMA = "seeds array<long>, excerpt binary, places binary"
TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add a `contaminated` flag for documents that cover at least `min_coverage` of any item.

    Also adds `n_items`, the number of such items, and the `item_id`, `coverage` and `tiles` (in
    tokens) of the item with the highest coverage, with ties broken by smallest id. These three
    columns are null for clean rows.

    The benchmark must have `item_id` and `text` columns. Tokens are case-insensitive runs of
    letters and digits. Items with identical tokens are deduplicated, keeping the smallest id. Null
    texts and items shorter than `min_tile` never match, and duplicate rows get the same result.
    """
    flagged_df = join_by_key(
        docs_df,
        _find_contaminated_docs(docs_df, benchmark_df, min_tile, min_coverage),
        "left",
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return flagged_df.withColumns({"contaminated": n_items > 0, "n_items": n_items})


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    contaminated_df = _find_contaminated_docs(
        docs_df, benchmark_df, min_tile, min_coverage
    )
    return join_by_key(
        docs_df, materialise(contaminated_df.select("key"), "leaking-keys"), "left_anti"
    )


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two token sequences as (item start, document start, length) tuples.

    Longer matches are marked first, with ties broken by item position, then document position.
    The longest remaining match length is found by binary search over Karp-Rabin scans.
    """
    item_marked = np.zeros(len(item), bool)
    doc_marked = np.zeros(len(doc), bool)

    def find_matches(length: int) -> Iterator[tuple[int, int]]:
        """Lazily yield the first match that is still unmarked for each item position."""
        item_hashes = rolling_hashes(item, length)
        doc_hashes = rolling_hashes(doc, length)
        doc_starts_by_hash = defaultdict(list)
        for doc_start in np.flatnonzero(np.isin(doc_hashes, item_hashes)).tolist():
            doc_starts_by_hash[int(doc_hashes[doc_start])].append(doc_start)
        for item_start, item_hash in enumerate(item_hashes.tolist()):
            item_span = slice(item_start, item_start + length)
            if item_hash not in doc_starts_by_hash or item_marked[item_span].any():
                continue
            for doc_start in doc_starts_by_hash[item_hash]:
                doc_span = slice(doc_start, doc_start + length)
                if not doc_marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    yield item_start, doc_start
                    break

    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_tile and any(find_matches(min_tile)):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if any(find_matches(mid)) else (length, mid - 1)
            )
        for item_start, doc_start in find_matches(length):
            item_marked[item_start : item_start + length] = doc_marked[
                doc_start : doc_start + length
            ] = True
            tiles.append((item_start, doc_start, length))
        max_length = length - 1
    return tiles


def _find_contaminated_docs(
    docs_df: DataFrame, benchmark_df: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return one row per contaminated document `key`, with its best-matching item."""
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = materialise(
        _prepare_benchmark_items(benchmark_df, min_tile), "benchmark-items"
    )
    seeds_df = items_df.select(
        "item", "n_tokens", F.posexplode("seeds").alias("start", "seed")
    )
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds_df)
    )
    excerpt_udf = batched_udf(
        lambda value: _extract_excerpt(value, bloom_filter.value, min_tile),
        EXCERPT_SCHEMA,
    )
    excerpt_array = F.array(excerpt_udf(F.make_valid_utf8(text())))
    scanned_df = docs_df.select(
        document_key().alias("key"), F.inline(excerpt_array)
    ).dropna()

    with temporary_table(scanned_df.dropDuplicates(["key"]), "excerpts") as excerpts_df:
        pairs_df = materialise(
            _find_candidate_pairs(excerpts_df, seeds_df, min_tile, min_coverage),
            "candidates",
        )
        pairs_df = salted_lookup(pairs_df, items_df.drop("seeds"), ["item"])
        tile_udf = batched_udf(partial(_tile_excerpt, min_tile=min_tile), TILES_SCHEMA)
        tiled_df = lookup(pairs_df, excerpts_df.drop("seeds"), ["key"]).withColumn(
            "tiles", prevent_inlining(tile_udf("tokens", "excerpt", "places"))
        )
        coverage = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, x: acc + x
        ) / F.col("n_tokens")
        matches_df = tiled_df.withColumn("coverage", coverage).filter(
            F.col("coverage") >= min_coverage
        )
        sort_key = F.struct(
            -F.col("coverage"), F.isnull("item_id"), "item_id", "coverage", "tiles"
        )
        best_df = matches_df.groupBy("key").agg(
            F.count("*").alias("n_items"), F.min(sort_key).alias("best")
        )
        columns = ["key", "n_items", "best.item_id", "best.coverage", "best.tiles"]
        return materialise(best_df.select(columns), "leaks")


def _prepare_benchmark_items(benchmark_df: DataFrame, min_tile: int) -> DataFrame:
    """Return each distinct benchmark token sequence, keyed by `item`, with its ordered seeds."""

    def parse_item(value: str) -> tuple:
        tokens = _hash_tokens(value)
        return (
            len(tokens),
            tokens.tobytes(),
            rolling_hashes(tokens, min_tile).view(np.int64),
        )

    parse_udf = batched_udf(
        parse_item, "n_tokens int, tokens binary, seeds array<long>"
    )
    return (
        benchmark_df.select(
            "item_id", parse_udf(F.make_valid_utf8(text())).alias("parsed")
        )
        .groupBy("parsed")
        .agg(F.min("item_id").alias("item_id"))
        .select(F.unhex(F.md5("parsed.tokens")).alias("item"), "item_id", "parsed.*")
    )


def _find_candidate_pairs(
    excerpts_df: DataFrame, seeds_df: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return the (`key`, `item`) pairs that share enough seeds to possibly reach `min_coverage`.

    Template seeds would pair every document containing them with every item containing them. They
    are excluded from the join and assumed to match, except for items where template seeds alone
    can reach `min_coverage`.
    """
    seed_counts_df = seeds_df.groupBy("seed").agg(
        F.count_distinct("item").alias("n_items")
    )
    seeds_df = salted_lookup(seeds_df, seed_counts_df, ["seed"])
    is_template = F.col("n_items") > TEMPLATE_ITEMS
    covered_position = F.explode(
        F.sequence("start", F.col("start") + min_tile - 1)
    ).alias("place")
    template_coverage_df = (
        seeds_df.filter(is_template)
        .select("item", "n_tokens", covered_position)
        .groupBy("item", "n_tokens")
        .agg(F.count_distinct("place").alias("granted"))
        .filter(F.col("granted") / F.col("n_tokens") < min_coverage)
    )
    index_df = (
        seeds_df.join(template_coverage_df, ["item", "n_tokens"], "left")
        .filter(~is_template | F.isnull("granted"))
        .select(
            "seed", "item", "n_tokens", F.coalesce("granted", F.lit(0)).alias("granted")
        )
    )
    hits_df = salted_lookup(
        excerpts_df.select("key", F.explode("seeds").alias("seed")), index_df, ["seed"]
    )
    pairs_df = hits_df.groupBy("key", "item", "n_tokens", "granted").count()
    coverage_upper_bound = (F.col("count") * min_tile + F.col("granted")) / F.col(
        "n_tokens"
    )
    return pairs_df.filter(coverage_upper_bound >= min_coverage).select("key", "item")


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, collecting at most one row per word to the driver."""
    index_bits = min(
        max(seeds_df.count().bit_length(), FILTER_BITS[0]), FILTER_BITS[-1]
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in PROBE_SHIFTS
    )
    word_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("word")
    word_masks = (
        seeds_df.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("mask"))
        .toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return words.view(np.uint64)


def _hash_tokens(value: str) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, TOKEN.findall(value.casefold())), np.uint64
    )


def _extract_excerpt(
    value: str, bloom_filter: np.ndarray, min_tile: int
) -> tuple | None:
    """Return the seeds that match the Bloom filter, the tokens they cover, and their positions."""
    tokens = _hash_tokens(value)
    seeds = rolling_hashes(tokens, min_tile)
    words = bloom_filter[seeds >> np.uint64(65 - len(bloom_filter).bit_length())]
    starts = np.flatnonzero(words)
    for shift in PROBE_SHIFTS:
        starts = starts[words[starts] >> (seeds[starts] >> shift & 63) & 1 == 1]
        if not len(starts):
            return None
    is_covered = ranges_to_mask(len(tokens), starts, starts + min_tile)
    positions = np.flatnonzero(
        ranges_to_mask(len(tokens), starts, starts + min_tile + 1)
    )
    excerpt = np.where(is_covered[positions], tokens[positions], np.uint64(GAP))
    matched_seeds = np.unique(seeds[starts]).view(np.int64)
    return matched_seeds, excerpt.tobytes(), positions.astype(np.int32).tobytes()


def _tile_excerpt(
    item: bytes, excerpt: bytes, places: bytes, min_tile: int
) -> Sequence[tuple]:
    doc_positions = np.frombuffer(places, np.int32)
    tiles = greedy_string_tiling(
        *[np.frombuffer(buffer, np.uint64) for buffer in (item, excerpt)], min_tile
    )
    return [
        (item_start, int(doc_positions[offset]), length)
        for item_start, offset, length in sorted(tiles)
    ]
