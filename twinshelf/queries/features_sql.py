"""DuckDB SQL for the pair feature and title similarity queries."""

from twinshelf.queries.inputs_sql import (
    DATASETS,
    FEATURES,
    PAIRS,
    exact_match_flag,
    pairs_without_orphans,
    norm,
)

MODEL_INPUTS = [
    "word_overlap",
    "tfidf_cos",
    "emb_cos",
    "brand_match",
    "category_match",
    "modelno_match",
    "price_diff",
    "price_ratio",
    "has_both_prices",
    "len_title_diff",
]

# Defines the vocabulary and weights CTEs. Requires a preceding documents(text, is_fitted) CTE.
TFIDF_CTES = """
term_counts AS (
    SELECT text, term, count(*)::INT AS term_count FROM (
        SELECT text, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM (SELECT DISTINCT text, regexp_extract_all(text, '[a-z0-9]{2,}') AS words FROM documents))
    GROUP BY 1, 2),
vocabulary AS (
    SELECT term, count(*) AS doc_count,
        ln((1 + (SELECT count(*) FROM documents WHERE is_fitted)) / (1 + count(*))) + 1 AS idf
    FROM documents JOIN term_counts USING (text) WHERE is_fitted GROUP BY 1 HAVING count(*) >= 2),
weights AS (
    SELECT text, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text)) AS weight
    FROM (SELECT *, (1 + ln(term_count)) * idf AS raw FROM term_counts JOIN vocabulary USING (term)))"""

# Defines the dense(text, known_words, vector) CTE. Requires a preceding documents(text) CTE.
EMBEDDING_CTES = """
known AS (
    SELECT text, vec
    FROM (SELECT text, unnest(string_split(text, ' ')) AS word FROM (SELECT DISTINCT text FROM documents))
    JOIN word_vectors USING (word)),
sums AS (
    SELECT text, place, count(*)::INT AS n, sum(part::DOUBLE) AS total
    FROM (SELECT text, unnest(vec) AS part, generate_subscripts(vec, 1) AS place FROM known) GROUP BY 1, 2),
dense AS (
    SELECT text, max(n) AS known_words, list(coalesce(total / nullif(size, 0), 0) ORDER BY place) AS vector
    FROM (SELECT *, sqrt(sum(total * total) OVER (PARTITION BY text)) AS size FROM sums) GROUP BY 1)"""

VECTOR_SUMMARY = """coalesce(vector[1], 0) AS first_value,
    coalesce(list_sum([abs(part) FOR part IN vector]), 0) AS abs_sum"""


def select_titles(table: str) -> str:
    return f"SELECT unnest([coalesce({norm('a_title')}, ''), coalesce({norm('b_title')}, '')]) AS text FROM {table}"


def _text_ctes(dataset: str, field: str) -> str:
    return f"""
WITH texts AS (
    SELECT pair_id, split, label, {norm(f'a_{field}')} AS a_text, {norm(f'b_{field}')} AS b_text
    FROM {pairs_without_orphans(dataset)}),
documents AS (SELECT unnest([a_text, b_text]) AS text, split = 'train' AS is_fitted FROM texts)"""


def _tfidf_cosine(dataset: str, field: str, agg_exprs: str) -> str:
    return f"""{_text_ctes(dataset, field)}, {TFIDF_CTES},
products AS (
    SELECT pair_id, a.weight * b.weight AS product
    FROM texts JOIN weights a ON a.text = a_text LEFT JOIN weights b ON b.text = b_text AND b.term = a.term)
SELECT pair_id, split, label, {agg_exprs} FROM texts LEFT JOIN products USING (pair_id) GROUP BY 1, 2, 3"""


_STRUCTURAL = f"""
SELECT * REPLACE (
    if(dataset != 'appliance', brand_match, NULL) AS brand_match,
    if(dataset = 'retail', category_match, NULL) AS category_match)
FROM (SELECT dataset, pair_id, split, label, {FEATURES}, {exact_match_flag('modelno')} AS modelno_match
    FROM {PAIRS} WHERE a_known AND b_known)"""

PAIR_FEATURES = f"SELECT * EXCLUDE (modelno_match) FROM ({_STRUCTURAL})"

IMPUTATION_PARAMETERS = f"""
SELECT dataset, count(pair_id) AS train_pairs, quantile_cont(price_ratio, 0.99) AS ratio_cap,
    median(price_diff) AS median_price_diff, median(price_ratio) AS median_price_ratio,
    median(len_title_diff::DOUBLE) AS median_len_title_diff
FROM {DATASETS} LEFT JOIN (FROM ({_STRUCTURAL}) WHERE split = 'train') USING (dataset) GROUP BY 1"""

IMPUTED_STRUCTURAL_FEATURES = f"""
SELECT pairs.* REPLACE (
    coalesce(brand_match, 0) AS brand_match,
    coalesce(category_match, 0) AS category_match,
    coalesce(price_diff, median_price_diff, 0) AS price_diff,
    if(price_ratio IS NULL, coalesce(median_price_ratio, 0), least(greatest(price_ratio, 0), ratio_cap)) AS price_ratio)
FROM ({_STRUCTURAL}) pairs JOIN ({IMPUTATION_PARAMETERS}) USING (dataset)"""

TFIDF_VOCABULARY = (
    f"{_text_ctes('retail', 'title')}, {TFIDF_CTES} SELECT * FROM vocabulary"
)

TFIDF_TITLE_WEIGHTS = f"""{_text_ctes('retail', 'title')}, {TFIDF_CTES}
SELECT text AS title_norm, term, term_count, weight FROM weights"""

TFIDF_PAIR_COSINE = _tfidf_cosine(
    "retail", "title", "coalesce(sum(product), 0) AS tfidf_cos"
)

DESCRIPTION_TFIDF_COSINE = _tfidf_cosine(
    "appliance",
    "description",
    "count(product)::INT AS shared_terms, coalesce(sum(product), 0) AS description_cos",
)

EMBEDDING_PAIR_COSINE = f"""{_text_ctes('retail', 'title')}, {EMBEDDING_CTES}
SELECT pair_id, split, label, coalesce(list_dot_product(a.vector, b.vector), 0) AS emb_cos
FROM texts LEFT JOIN dense a ON a.text = a_text LEFT JOIN dense b ON b.text = b_text"""

MODEL_FEATURE_MATRIX = f"""
SELECT pair_id, split, label, {', '.join(f'{name}::DOUBLE AS {name}' for name in MODEL_INPUTS)}
FROM (FROM ({IMPUTED_STRUCTURAL_FEATURES}) WHERE dataset = 'retail')
JOIN ({TFIDF_PAIR_COSINE}) USING (pair_id, split, label)
JOIN ({EMBEDDING_PAIR_COSINE}) USING (pair_id, split, label)"""

STANDARDIZED_FEATURES = f"""
WITH matrix AS MATERIALIZED ({MODEL_FEATURE_MATRIX}), train AS (FROM matrix WHERE split = 'train')
SELECT pair_id, split, label, {', '.join(
    f"({name} - (SELECT avg({name}) FROM train))"
    f" / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train) AS {name}_z"
    for name in MODEL_INPUTS)}
FROM matrix"""

REFRESH_TITLE_VECTOR_CACHE = f"""
WITH documents AS (
    SELECT text, min(run) AS run FROM (
        SELECT *, 1 AS run FROM ({select_titles('retail_pairs')}) UNION ALL SELECT *, 2 FROM ({select_titles('pair_requests')}))
    GROUP BY 1), {EMBEDDING_CTES}
SELECT text AS title_norm, run AS added_in_run, coalesce(known_words, 0) AS known_words, {VECTOR_SUMMARY}
FROM documents LEFT JOIN dense USING (text)"""
