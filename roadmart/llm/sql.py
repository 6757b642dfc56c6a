"""DuckDB SQL over `documents` for the query output columns that can be expressed in plain SQL."""

# Hex-encode the text (two digits per byte) so that string functions can work with byte offsets.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
places AS (SELECT doc_id, digits, unnest(range(strlen(digits) // 2)) AS place FROM texts),
windows AS (SELECT doc_id, place, substring(digits, 2 * place + 1, 400) AS run FROM places),
counted AS (
    SELECT doc_id, place, left(run, 2) AS byte,
        strlen(run) = 400 AND count(*) OVER (PARTITION BY md5(run)) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows
    FROM counted
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
labelled AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(range(len(words)), lambda i: {'start': i, 'label':
        CASE WHEN words[i + 1 : i + 2] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i + 1 : i + 3] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i + 1 : i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END}),
        lambda place: place.label IS NOT NULL) AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM labelled
"""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, unnest(range(len(words) - 4)) AS start,
        unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(len(words) - 4)]) AS run
    FROM texts
),
repeated AS (SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n_covered
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""
