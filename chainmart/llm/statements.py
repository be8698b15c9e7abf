"""DuckDB reference SQL for the exactly computed columns of some queries, written for clarity rather than scale."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY n ROWS 4 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
    QUALIFY n >= least(5, n_words)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a
    JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, ifnull(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id, size
"""

BASE_METRICS_SQL = r"""
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(ifnull(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(ifnull(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    ifnull(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    ifnull(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * ifnull(n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split
LEFT JOIN repeats USING (doc_id)
"""

# Water-filling allocation: sources reach their cap in order of size / weight. For each source, assume all earlier ones
# are capped and compute the words per unit of weight left for the rest. The final level is the maximum of these.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
