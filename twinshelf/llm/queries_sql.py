"""Brute-force DuckDB queries for the two exact deduplication operators, without signatures or sharding."""

JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
members AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, total,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
        FROM (
            SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM words))
    WHERE place >= least(5, total)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN members USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT u, v FROM (
        SELECT a.doc_id AS u, b.doc_id AS v, count(*) AS shared FROM members a JOIN members b USING (shingle)
        GROUP BY 1, 2)
    JOIN sizes a ON a.doc_id = u JOIN sizes b ON b.doc_id = v
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, v FROM reached JOIN links ON u = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""

# Text is hex-encoded, two digits per byte. A gap is the byte range between a duplicate window and the previous one.
REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
blocks AS MATERIALIZED (
    SELECT doc_id, base, substr(digits, 2 * base + 1, 2 * 299) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 99, 200)) AS base FROM texts)),
windows AS MATERIALIZED (
    SELECT doc_id, base + step AS start, unhex(substr(digits, 2 * step + 1, 200)) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS step FROM blocks)),
repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1),
gaps AS (
    SELECT doc_id, lag(start + 100, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS low, start AS high
    FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts))
SELECT doc_id, n_bytes, (n_bytes - sum(greatest(high - low, 0)))::BIGINT AS n_removed,
    count(*) FILTER (high < n_bytes AND (high > low OR low = 0)) AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * low + 1, 2 * greatest(high - low, 0)), '' ORDER BY high))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id) GROUP BY 1, 2"""
