"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns of `quality_outliers` that do not depend on the robust estimates.
BASE_STATISTICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
            unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS gram
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '{_WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '{_WHITESPACE_PATTERN}+', ' ', 'g') AS normalized
    FROM documents
)
WINDOW same AS (PARTITION BY normalized)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *, strlen(payload) AS payload_bytes,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER same, page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW same AS (PARTITION BY payload)
)
"""
