"""DuckDB reference queries for the final output tables of the streaming jobs."""

from twinshelf.queries.features_sql import EMBEDDING_CTES, VECTOR_SUMMARY, select_titles
from twinshelf.queries.inputs_sql import (
    FEATURES,
    exact_match_flag,
    norm,
    number,
    overlap,
)

_REQUESTS = "(SELECT DISTINCT * FROM pair_requests)"

STREAM_CATALOG_UPSERT = f"""
SELECT id, line_no, count(*) OVER record AS versions, {norm('title')} AS title_norm, {norm('brand')} AS brand_norm,
    {number('price')} AS price
FROM retail_b WINDOW record AS (PARTITION BY id) QUALIFY line_no = min(line_no) OVER record"""

STREAM_PAIR_FEATURES = f"""
SELECT request_id,
    coalesce(a_id IN (SELECT id FROM retail_a) AND b_id IN (SELECT id FROM retail_b), false) AS known_ids,
    {FEATURES}, {exact_match_flag('modelno')} AS modelno_match
FROM {_REQUESTS}"""

STREAM_TITLE_VECTOR_CACHE = f"""
WITH documents AS (SELECT DISTINCT text FROM ({select_titles('pair_requests')})), {EMBEDDING_CTES}
SELECT text AS title_norm, {VECTOR_SUMMARY} FROM documents LEFT JOIN dense USING (text)"""

STREAM_HOURLY_REQUEST_PROFILE = f"""
SELECT requested_at::DATE AS request_day, hour(requested_at)::INT AS request_hour, count(*) AS requests,
    count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late_requests,
    count({number('a_price')} * {number('b_price')}) AS both_prices, avg({overlap()}) AS mean_word_overlap
FROM {_REQUESTS} WHERE requested_at IS NOT NULL GROUP BY 1, 2"""

STREAM_BEST_CANDIDATE = f"""
SELECT a_id, count(*) OVER (PARTITION BY a_id) AS requests, request_id, b_id, word_overlap
FROM (SELECT *, {overlap()} AS word_overlap FROM {_REQUESTS} WHERE a_id IS NOT NULL AND b_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY word_overlap DESC, request_id) = 1"""
