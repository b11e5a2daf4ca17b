"""DuckDB SQL reference implementations of the exact deduplication queries over ``documents``."""

from string import ascii_lowercase, ascii_uppercase

_TEXTS_CTE = """
    texts AS (
        SELECT doc_id, coalesce(max(text), '') AS text
        FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
    )
"""

EXACT_COPIES = f"""
    WITH {_TEXTS_CTE}
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY text)
"""

DEDUPLICATED_LINES = f"""
    WITH {_TEXTS_CTE},
    split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM texts),
    lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
    ),
    keyed AS (
        SELECT *, translate(trim(line, ' \t\v\f\r'), '{ascii_uppercase}', '{ascii_lowercase}')
            AS key
        FROM lines
    ),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""

DEDUPLICATED_SUBSTRINGS = rf"""
    WITH {_TEXTS_CTE},
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        )
    ),
    starts AS (
        SELECT doc_id, place, word,
               width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
        FROM windows
    ),
    judged AS (
        SELECT *, bool_or(repeated) OVER behind AS removed
        FROM starts WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
