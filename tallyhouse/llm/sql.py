"""DuckDB reference implementations of the queries that can be expressed in plain SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents)
SELECT doc_id, first(doc_id) OVER copies AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    row_number() OVER copies = 1 AS kept, sha256(body) AS text_sha256
FROM bare
WINDOW copies AS (PARTITION BY body ORDER BY n_chars DESC, doc_id NULLS LAST)"""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS seen
    FROM windows),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""
