"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

EXACT_COPIES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER best = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)"""

QUALITY_REPORT_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (SELECT doc, unnest(range(1, len(words) - 1)) AS start,
                   unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
            FROM docs),
repeats AS (SELECT doc, count(DISTINCT start + step) AS n_repeat_words
            FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, three) > 1),
                 range(3) t(step)
            GROUP BY doc),
lines AS MATERIALIZED (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'),
                          '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
          FROM docs)
    WHERE line_words > 0),
hosts AS (SELECT source, count(DISTINCT body) AS texts FROM docs GROUP BY source),
boilerplate AS (SELECT hosts.source AS host, normal AS frequent
                FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
                GROUP BY 1, 2, texts HAVING count(DISTINCT content) > greatest(5, 0.01 * texts)),
by_line AS (SELECT doc, count(*) - count(DISTINCT line) AS duplicates, count(frequent) AS removed,
                   sum(line_words) FILTER (frequent IS NOT NULL) AS removed_words
            FROM lines LEFT JOIN boilerplate
                ON source IS NOT DISTINCT FROM host AND normal = frequent
            GROUP BY doc),
figures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed, 0) AS n_removed_lines,
           coalesce(removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN by_line USING (doc))
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM figures"""
