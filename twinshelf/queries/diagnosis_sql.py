"""DuckDB reference queries for the data quality checks."""

from twinshelf.queries.ingest_sql import (
    LOAD_CATALOG_FILES,
    LOAD_PAIR_FILES,
    REJECTED_DELIVERY_RECORDS,
)
from twinshelf.queries.inputs_sql import (
    CELLS,
    DATASETS,
    PAIRS,
    PRICES,
    TABLES,
    CLEANED_VALUE,
    with_iqr_fences,
)

MISSING_BY_CATALOG = f"""
SELECT table_name, field_name, count(*) AS n_rows, count(*) - count({CLEANED_VALUE}) AS n_missing,
    100 * n_missing / n_rows AS missing_pct
FROM {CELLS} GROUP BY 1, 2 HAVING n_missing > 0"""

MISSING_BY_DATASET = f"""
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n_missing, field_name)::INT AS rank_no FROM (
    SELECT dataset, field_name, count(*) - count({CLEANED_VALUE}) AS n_missing, 100 * n_missing / count(*) AS missing_pct
    FROM {CELLS} GROUP BY 1, 2 HAVING n_missing > 0)"""

EMPTY_STRING_COUNTS = f"SELECT table_name, field_name, count(*) AS n_empty FROM {CELLS} WHERE stored = '' GROUP BY 1, 2"

DUPLICATE_RECORDS = f"""
WITH records AS (
    SELECT table_name, line_no, id, list({CLEANED_VALUE} ORDER BY field_name) AS content FROM {CELLS} GROUP BY 1, 2, 3)
SELECT table_name, count(line_no) AS n_rows, n_rows - count(DISTINCT id) AS repeated_ids,
    n_rows - count(DISTINCT content) AS repeated_rows
FROM {TABLES} LEFT JOIN records USING (table_name) GROUP BY 1"""

DUPLICATE_PAIRS = f"""
SELECT dataset, split, count(*) AS pairs, count(*) - count(DISTINCT [a_id, b_id]) AS repeated_pairs
FROM {PAIRS} GROUP BY 1, 2"""

CONFLICTING_PAIRS = f"""
SELECT dataset, a_id, b_id, count(*) AS copies,
    count(DISTINCT label) > 1 AS labels_differ, count(DISTINCT split) > 1 AS splits_differ
FROM {PAIRS} GROUP BY 1, 2, 3 HAVING labels_differ OR splits_differ"""

PRICE_OUTLIER_SUMMARY = f"""
SELECT table_name, count(x) AS n_prices, count(line_no) - count(x) AS n_missing, q1, q3, q3 - q1 AS iqr,
    if(low < 0, 0, low) AS lower_limit, high AS upper_limit,
    least(min(x) FILTER (inside), q1) AS whisker_low, greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers, coalesce(100 * outliers / nullif(n_prices, 0), 0) AS outlier_pct
FROM {TABLES} LEFT JOIN {with_iqr_fences(f'FROM {PRICES}')} USING (table_name) GROUP BY table_name, q1, q3, low, high"""

PRICE_OUTLIER_RECORDS = f"""
SELECT table_name, line_no, id, x AS price, if(x < low, 'low', 'high') AS direction, if(x < low, low, high) AS fence
FROM {with_iqr_fences(f'FROM {PRICES}')} WHERE NOT inside"""

ORPHAN_PAIR_REPORT = f"""
SELECT dataset, split, count(*) AS pairs,
    count(*) FILTER (a_known) AS a_found, count(*) FILTER (NOT a_known) AS a_orphans,
    count(*) FILTER (b_known) AS b_found, count(*) FILTER (NOT b_known) AS b_orphans
FROM {PAIRS} GROUP BY 1, 2"""

QUALITY_AUDIT = f"""
WITH catalogs AS (
    SELECT * FROM ({DUPLICATE_RECORDS})
    JOIN (SELECT table_name, outliers FROM ({PRICE_OUTLIER_SUMMARY})) USING (table_name)
    LEFT JOIN (
        SELECT table_name, count(*) - count({CLEANED_VALUE}) AS missing, count(*) FILTER (stored = '') AS empty
        FROM {CELLS} GROUP BY 1) USING (table_name)),
pairs AS (
    SELECT dataset || '_pairs' AS table_name, count(pair_id) AS n_rows,
        n_rows - count(DISTINCT split || ' ' || a_id || ' ' || b_id) AS repeated,
        count(*) FILTER (NOT a_known) AS orphan_a, count(*) FILTER (NOT b_known) AS orphan_b
    FROM {DATASETS} LEFT JOIN {PAIRS} USING (dataset) GROUP BY dataset)
SELECT table_name,
    unnest(['missing_values', 'empty_strings', 'repeated_ids', 'repeated_rows', 'price_outliers']) AS check_name,
    n_rows, unnest([coalesce(missing, 0), coalesce(empty, 0), repeated_ids, repeated_rows, outliers]) AS findings
FROM catalogs
UNION ALL
SELECT table_name, unnest(['repeated_pairs', 'orphan_a', 'orphan_b']), n_rows, unnest([repeated, orphan_a, orphan_b])
FROM pairs"""

INSPECT_CSV_DELIVERY = f"""
WITH records AS (SELECT 'table' || upper(side) || '.csv' AS file_name, * FROM ({LOAD_CATALOG_FILES})),
pairs AS (SELECT split || '.csv' AS file_name, * FROM ({LOAD_PAIR_FILES})),
found AS (
    SELECT file_name, 'rejected_records' AS check_name FROM ({REJECTED_DELIVERY_RECORDS})
    UNION ALL SELECT file_name, 'missing_values' FROM (
        SELECT file_name, unnest([id, title, category, brand, modelno, price::VARCHAR]) AS stored FROM records)
        WHERE stored IS NULL
    UNION ALL SELECT file_name, 'repeated_ids' FROM records QUALIFY row_number() OVER (PARTITION BY side, id) > 1
    UNION ALL SELECT file_name, 'repeated_rows' FROM records
        QUALIFY row_number() OVER (PARTITION BY side, id, title, category, brand, modelno, price + 0.0) > 1
    UNION ALL SELECT table_name, 'price_outliers'
        FROM {with_iqr_fences('SELECT file_name AS table_name, price AS x FROM records')} WHERE NOT inside
    UNION ALL SELECT file_name, 'repeated_pairs' FROM pairs
        QUALIFY row_number() OVER (PARTITION BY split, a_id, b_id) > 1
    UNION ALL SELECT file_name, 'orphan_a' FROM pairs ANTI JOIN records ON side = 'a' AND id = a_id
    UNION ALL SELECT file_name, 'orphan_b' FROM pairs ANTI JOIN records ON side = 'b' AND id = b_id
    UNION ALL SELECT file_name, 'unexpected_labels' FROM pairs WHERE label NOT IN (0, 1)),
loaded AS (SELECT file_name FROM records UNION ALL SELECT file_name FROM pairs),
checks AS (
    SELECT file_name, unnest(['rejected_records'] || if(
        file_name LIKE 'table%',
        ['missing_values', 'repeated_ids', 'repeated_rows', 'price_outliers'],
        ['repeated_pairs', 'orphan_a', 'orphan_b', 'unexpected_labels'])) AS check_name
    FROM (SELECT unnest(['tableA.csv', 'tableB.csv', 'train.csv', 'valid.csv', 'test.csv']) AS file_name))
SELECT *, (SELECT count(*) FROM loaded WHERE file_name = checks.file_name) AS n_rows,
    (SELECT count(*) FROM found WHERE file_name = checks.file_name AND check_name = checks.check_name) AS findings
FROM checks"""
