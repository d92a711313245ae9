"""Reference DuckDB queries over `documents`, used by the tests to verify the corpus jobs with exact results."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, first, second, third) AS copies
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
            unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM texts
    )
    WHERE third IS NOT NULL
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeat_words
    FROM windows, range(3) shifts(shift) WHERE copies > 1 GROUP BY doc_id
),
lines AS (
    SELECT *, lower(regexp_replace(regexp_replace(line, '[^\pL\pN]+', '', 'g'), '\pN+', '0', 'g')) AS plain
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
),
judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS holders,
        plain <> '' AND holders > greatest(2, least(10, 0.3 * count(DISTINCT doc_id) OVER (PARTITION BY source)))
            AS is_removed,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM lines
),
line_totals AS (
    SELECT doc_id,
        count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (is_removed) AS n_removed_lines,
        coalesce(sum(length(line)) FILTER (is_removed), 0)::BIGINT AS removed_chars
    FROM judged_lines GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * removed_chars <= length(body) AS kept,
    n_removed_lines, removed_chars, 2 * removed_chars > length(body) AS depleted
FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
