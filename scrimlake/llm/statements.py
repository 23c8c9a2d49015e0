"""Reference DuckDB queries over the `documents` view, used by tests to verify results independently."""

# Map each document to the row retained from its group of exact duplicates, ignoring whitespace.
EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

# Count each document's plaintext secrets by kind, without decoding.
PLAIN_SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        -- Case folding would take the long s and the Kelvin sign for ASCII letters.
        regexp_replace(whole, '[\x{17F}\x{212A}]', '?', 'g'),
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(value) >= 8]) AS n_assign,
    len([found FOR found IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(found) >= 16]) AS n_access,
    len([found FOR found IN regexp_extract_all(whole, '[0-9a-f]+') IF length(found) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""

# Compute the metrics used by the fixed quality rules and flag documents that fail them.
QUALITY_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Remove previously seen non-blank lines from each text, along with blank lines inside a repeated run.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''
), runs AS (
    SELECT doc_id, line_no AS first_no, line_no AS last_no, [content] AS run FROM filled
    UNION ALL
    SELECT doc_id, line_no, lead(line_no) OVER onward, [content, lead(content) OVER onward]
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    FROM runs WHERE last_no IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_no) > 1
), staying AS (
    SELECT doc_id, count(*) AS line_count, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines
    ANTI JOIN (SELECT doc_id, unnest(range(first_no, last_no + 1)) AS line_no FROM later) USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(string_split(text, chr(10))), 0) AS n_lines,
    n_lines - coalesce(line_count, 0) AS n_removed_lines, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM documents LEFT JOIN staying USING (doc_id)
"""
