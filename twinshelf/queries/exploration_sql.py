"""DuckDB SQL for the data profiling queries."""

from twinshelf.queries.inputs_sql import (
    IS_CATEGORICAL,
    CELLS,
    COLUMNS,
    DATASETS,
    PAIRS,
    PRICES,
    WHITESPACE_CHARS,
    TABLES,
    CLEANED_VALUE,
    with_iqr_fences,
    histogram,
    lower,
    present,
)

_TITLE_LENGTHS = f"""SELECT table_name, length(stored)::DOUBLE AS x FROM {CELLS}
    WHERE field_name IN ('title', 'name') AND {present('stored')} IS NOT NULL"""

PROFILE_REPORT = f"""
SELECT table_name, field_name, field_no,
    CASE field_name WHEN 'id' THEN 'id' WHEN 'price' THEN 'number' ELSE 'text' END AS kind,
    count(line_no) AS n_rows, count({CLEANED_VALUE}) AS n_values, count(DISTINCT {CLEANED_VALUE}) AS n_distinct,
    list(stored ORDER BY line_no)[1] AS value_1,
    list(stored ORDER BY line_no)[2] AS value_2,
    list(stored ORDER BY line_no)[3] AS value_3
FROM {COLUMNS} LEFT JOIN {CELLS} USING (table_name, field_name) GROUP BY 1, 2, 3"""

LABEL_DISTRIBUTION = f"""
SELECT dataset, label, count(*) AS pairs, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share_pct
FROM {PAIRS} GROUP BY 1, 2"""

MATCH_RATIO_BY_SPLIT = f"""
SELECT dataset, split, count(label) AS pairs, count(*) FILTER (label = 1) AS matches, avg(label) AS match_ratio
FROM (
    SELECT dataset, split, label FROM {PAIRS}
    UNION ALL SELECT dataset, 'all', label FROM {DATASETS} LEFT JOIN {PAIRS} USING (dataset))
GROUP BY 1, 2"""

EXAMPLE_PAIRS = f"""
SELECT dataset, label, row_number() OVER (PARTITION BY dataset, label ORDER BY pair_id)::INT AS example_no, pair_id,
    left({present('a_title')}, 120) AS a_preview, left({present('b_title')}, 120) AS b_preview
FROM {PAIRS} WHERE split = 'train' QUALIFY example_no <= 3"""

SAME_BRAND_NON_MATCHES = f"""
SELECT dataset, pair_id, a_brand, b_brand,
    left({present('a_title')}, 100) AS a_preview, left({present('b_title')}, 100) AS b_preview,
    row_number() OVER (PARTITION BY dataset ORDER BY pair_id) <= 3 AS is_example
FROM {PAIRS} WHERE split = 'train' AND label = 0 AND {lower(present('a_brand'))} = {lower(present('b_brand'))}"""

PRICE_STATISTICS = f"""
SELECT table_name, count(x) AS n_prices, count(line_no) - count(x) AS n_missing,
    100 * n_missing / nullif(count(line_no), 0) AS missing_pct,
    avg(x) AS mean_price, stddev_samp(x) AS std_price, min(x) AS min_price, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_price, quantile_cont(x, 0.75) AS q3, max(x) AS max_price,
    if(min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
    if(min(x) < max(x), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS excess_kurtosis
FROM {TABLES} LEFT JOIN (SELECT *, x - avg(x) OVER (PARTITION BY table_name) AS d FROM {PRICES}) USING (table_name)
GROUP BY 1"""

PRICE_HISTOGRAM = histogram(
    f"SELECT table_name, x FROM {PRICES} WHERE x > 0 AND x < 10000", 40, "prices"
)

CATEGORICAL_PROFILE = f"""
WITH counts AS (
    SELECT table_name, field_name, stored, count(*) AS n
    FROM {CELLS} WHERE {present('stored')} IS NOT NULL GROUP BY ALL)
SELECT table_name, field_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(n) AS n_distinct,
    first(stored ORDER BY n DESC, stored) AS mode_value, max(n) AS mode_count, 100 * max(n) / sum(n) AS mode_pct
FROM {COLUMNS} LEFT JOIN counts USING (table_name, field_name) WHERE {IS_CATEGORICAL} GROUP BY 1, 2"""

TEXT_FIELD_PROFILE = f"""
WITH sized AS (
    SELECT table_name, field_name, line_no, {present('stored')} AS v, length(v)::INT AS chars,
        len(regexp_extract_all(v, '[^{WHITESPACE_CHARS}]+'))::INT AS words, if(chars > 100, left(v, 100) || '...', v) AS shown
    FROM {CELLS})
SELECT table_name, field_name, count(v) AS n_values, 100 * count(v) / nullif(count(line_no), 0) AS filled_pct,
    count(DISTINCT v) AS n_distinct, avg(chars) AS chars_mean, min(chars) AS chars_min, max(chars) AS chars_max,
    avg(words) AS words_mean, min(words) AS words_min, max(words) AS words_max,
    (list(shown ORDER BY line_no) FILTER (v IS NOT NULL))[1] AS example_1,
    (list(shown ORDER BY line_no) FILTER (v IS NOT NULL))[2] AS example_2
FROM {COLUMNS} LEFT JOIN sized USING (table_name, field_name) WHERE field_name NOT IN ('id', 'price') GROUP BY 1, 2"""

TITLE_LENGTH_HISTOGRAM = histogram(_TITLE_LENGTHS, 30, "titles")

TITLE_LENGTH_BOX_SUMMARY = f"""
SELECT table_name, count(x) AS titles, q1, q2 AS median_length, q3,
    least(min(x) FILTER (inside), q1) AS whisker_low, greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM {TABLES} LEFT JOIN {with_iqr_fences(_TITLE_LENGTHS)} USING (table_name) GROUP BY table_name, q1, q2, q3"""

# Exact reference values for the sketch-based estimates.
EXACT_CARDINALITIES = f"""
SELECT dataset, field_name, count(*) AS n_values, count(DISTINCT stored) FILTER (side = 'a') AS distinct_a,
    count(DISTINCT stored) FILTER (side = 'b') AS distinct_b, count(DISTINCT stored) AS distinct_either
FROM {CELLS} WHERE field_name NOT IN ('id', 'price') AND {present('stored')} IS NOT NULL GROUP BY 1, 2"""

SORTED_PRICES = f"SELECT table_name, list(x ORDER BY x) AS prices FROM {PRICES} WHERE x IS NOT NULL GROUP BY 1"
