"""DuckDB equivalents of the corpus queries expressible in SQL, run against a ``documents`` view."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
)

QUALITY_VERDICTS = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body,
           regexp_replace({_LOWERCASE_TEXT}, '[0-9]', '0', 'g') AS normal,
           regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           md5(array_to_string(regexp_extract_all(normal, {_WORD_PATTERN}) || [''], ' ')) AS wording
    FROM documents
),
lines AS MATERIALIZED (
    SELECT *, regexp_extract_all(normal, {_WORD_PATTERN}) AS words
    FROM (
        SELECT doc_id, host, wording, unnest(string_split(body, chr(10))) AS line,
               unnest(string_split(normal, chr(10))) AS normal,
               generate_subscripts(string_split(body, chr(10)), 1)::INTEGER - 1 AS number
        FROM texts
    )
    WHERE len(words) > 0
),
hosts AS (SELECT host, count(DISTINCT wording) AS size FROM texts GROUP BY host),
frequent AS (
    SELECT host, words FROM lines JOIN hosts USING (host) GROUP BY host, words, size
    HAVING count(DISTINCT wording) > greatest(5, size / 100)
),
removed AS (
    SELECT doc_id, sum(len(words)) AS lost, list(number ORDER BY number) AS numbers
    FROM lines JOIN frequent USING (host, words) GROUP BY doc_id
),
doubled AS (SELECT doc_id, count(*) - count(DISTINCT line) AS doubles FROM lines GROUP BY doc_id),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS word
        FROM (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(doubles, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(20, n_words / 2) AS kept,
       coalesce(lost, 0)::BIGINT AS n_removed_words, coalesce(numbers, []) AS removed_lines
FROM texts
LEFT JOIN removed USING (doc_id) LEFT JOIN doubled USING (doc_id) LEFT JOIN repeated USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS shingle
    FROM words QUALIFY len(shingle) = 3 OR place = 1
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one_id, other_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reach JOIN links ON reached = one_id
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, count(*) AS component_size,
       doc_id = component_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
