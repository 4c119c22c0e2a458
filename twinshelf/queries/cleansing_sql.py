"""DuckDB reference queries for the cleaning steps."""

from twinshelf.queries.inputs_sql import (
    IS_CATEGORICAL,
    CELLS,
    COLUMNS,
    TEXT_FIELDS_BY_DATASET,
    PAIRS,
    PRICES,
    TABLES,
    deduplicate_by_id,
    histogram,
    pairs_without_orphans,
    norm,
    present,
    normalize_alphanumeric,
    trim_and_nullify,
    union_all,
)

_RETAIL_RECORDS = union_all(
    f"SELECT '{side}' AS side, * FROM {deduplicate_by_id(f'retail_{side}')}"
    for side in "ab"
)

CLEANED_PRICES = f"""(
SELECT dataset, side, table_name, id, x FROM {PRICES} WHERE is_first
QUALIFY x <= quantile_cont(x, 0.99) OVER (PARTITION BY table_name))"""

CLEAN_CATALOGS = f"""
SELECT side, id,
    {', '.join(f"{trim_and_nullify(f'r.{name}')} AS {name}" for name in TEXT_FIELDS_BY_DATASET['retail'])},
    {', '.join(f"{normalize_alphanumeric(trim_and_nullify(f'r.{name}'))} AS {name}_norm" for name in TEXT_FIELDS_BY_DATASET['retail'])},
    x AS price
FROM ({_RETAIL_RECORDS}) r LEFT JOIN (FROM {CLEANED_PRICES} WHERE dataset = 'retail') USING (side, id)"""

NORMALIZE_TEXT_FIELDS = f"""
SELECT table_name, line_no, field_name, {norm('stored')} AS text_norm
FROM {CELLS} WHERE field_name NOT IN ('id', 'price')"""

CLEAN_PAIRS = f"""
SELECT pair_id, split, label, a_id, b_id,
    {', '.join(f"{norm(f'{side}_{name}')} AS {side}_{name}_norm" for name in TEXT_FIELDS_BY_DATASET['retail'] for side in 'ab')},
    {present('a_price')} AS a_price, {present('b_price')} AS b_price
FROM {pairs_without_orphans('retail')}"""

CLEANING_REPORT = f"""
SELECT *, rows_before - rows_after AS rows_removed FROM (
    SELECT table_name, 'all' AS split, count(id) AS rows_before, count(DISTINCT id) AS rows_after
    FROM {TABLES} LEFT JOIN {PRICES} USING (table_name) GROUP BY 1
    UNION ALL
    SELECT dataset || '_pairs', split, count(*), count(*) FILTER (a_known AND b_known) FROM {PAIRS} GROUP BY 1, 2)"""

ENCODE_CATEGORIES = f"""
SELECT side, id, {', '.join(
    f"dense_rank() OVER (ORDER BY coalesce({trim_and_nullify(name)}, '__MISSING__')) - 1 AS {name}_enc"
    for name in ('category', 'brand', 'modelno'))}
FROM ({_RETAIL_RECORDS})"""

CATEGORY_VOCABULARY_OVERLAP = f"""
SELECT dataset, field_name, count(DISTINCT v) FILTER (side = 'a') AS distinct_a,
    count(DISTINCT v) FILTER (side = 'b') AS distinct_b, distinct_a + distinct_b - count(DISTINCT v) AS shared_values,
    count(DISTINCT coalesce(v, '__MISSING__')) FILTER (is_first) AS classes
FROM (SELECT DISTINCT dataset, field_name FROM {COLUMNS} WHERE {IS_CATEGORICAL})
LEFT JOIN (SELECT *, {trim_and_nullify('stored')} AS v FROM {CELLS} WHERE is_first) USING (dataset, field_name)
GROUP BY 1, 2"""

CATEGORY_MAPPING = f"""
WITH seen AS (
    SELECT {norm('b_category')} AS b, {norm('a_category')} AS a, count(*) AS n
    FROM retail_pairs WHERE split = 'train' AND label = 1 AND a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2)
SELECT b AS b_category_norm, first(a ORDER BY n DESC, a) AS a_category_norm, sum(n)::BIGINT AS matches,
    max(n) AS agreeing, max(n) / sum(n) AS confidence
FROM seen GROUP BY 1"""

PRICE_ZSCORES = f"""
SELECT dataset, side, id, x AS price,
    if(min(x) OVER pool = max(x) OVER pool, 0, (x - avg(x) OVER pool) / stddev_pop(x) OVER pool) AS z
FROM {CLEANED_PRICES} WINDOW pool AS (PARTITION BY dataset)"""

PRICE_ZSCORE_HISTOGRAM = histogram(
    f"SELECT dataset || '_' || side AS table_name, z AS x FROM ({PRICE_ZSCORES})",
    30,
    "prices",
)
