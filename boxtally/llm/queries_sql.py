"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WITHOUT_BOILERPLATE = """
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY text) AS text_id FROM documents
), pages AS (
    SELECT *, max(text_id) OVER (PARTITION BY source) AS total, string_split(text, chr(10)) AS parts
    FROM numbered
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, text_id, total, unnest(parts) AS line,
              generate_subscripts(parts, 1) AS place
          FROM pages)
), counted AS (
    SELECT *, count(DISTINCT text_id) OVER (PARTITION BY source, content) AS seen,
        content != '' AND seen >= 5 AND seen / total > 0.01 AS frequent
    FROM lines
), judged AS (
    SELECT *,
        frequent AND bool_or(content != '' AND NOT frequent) OVER (PARTITION BY doc_id) AS dropped
    FROM counted
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
    rebuilt.text
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, site, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x20\x09-\x0D]+')
            AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
