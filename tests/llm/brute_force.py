"""Brute-force reference implementations of the operators, written without regard for speed."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

import xxhash

from tests.llm.corpus import Row


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(row: Sequence) -> tuple:
    return row[0] is None, row[0]


def flags_to_spans(flags: Sequence[bool]) -> list[dict]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def without_repeated_bytes(rows: Sequence[Row], window: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        x[i : i + window] for x in encoded_texts for i in range(len(x) - window + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        removed, span_end = [], 0
        for i in range(len(data)):
            if ngram_counts[data[i : i + window]] > 1:
                span_end = i + window
            removed.append(i < span_end)
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(
            (doc_id, len(data), sum(removed), flags_to_spans(removed), deduped_bytes)
        )
    return results


def without_repeated_words(rows: Sequence[Row], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        words = split_words(text)
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            if ngram in seen:
                removed[i : i + window] = [True] * window
            seen.add(ngram)
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(removed),
            flags_to_spans(removed),
            deduped_text,
        )
    return [results[row] for row in rows]


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset[int]]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_copies(rows: Sequence[Row]) -> list[tuple]:
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints([fingerprint for _, fingerprint in hashed_docs], 3)
    canonical_ids = {}
    for doc_id, fingerprint in sorted(hashed_docs, key=by_id):
        canonical_ids.setdefault(clusters[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, canonical_ids[clusters[fingerprint]])
        for doc_id, fingerprint in hashed_docs
    ]


def tiles(item: Sequence, doc: Sequence, min_tile: int) -> list[tuple[int, int, int]]:
    item, doc, matches = [*item, None], [*doc, None], []

    def match_length(item_start: int, doc_start: int) -> int:
        length = 0
        while (
            item[item_start + length] is not None
            and item[item_start + length] == doc[doc_start + length]
        ):
            length += 1
        return length

    while True:
        pairs = [
            (item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(doc))
        ]
        item_start, doc_start = max(pairs, key=lambda pair: match_length(*pair))
        if (length := match_length(item_start, doc_start)) < min_tile:
            return matches
        matches.append((item_start, doc_start, length))
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
