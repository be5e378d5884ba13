"""DuckDB reference queries that tests compare against the SQL-expressible parts of `queries`."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SHARED_LINES_DROPPED = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS line_key
    FROM lines
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM places
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS n FROM repeated, range(8) AS steps(ahead)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Sources reach their caps in order of cap-to-weight ratio. The water-filling level is the maximum,
# over all prefixes of capped sources, of the remaining words per unit of remaining weight.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER filled - weight)) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
