"""DuckDB SQL for candidate generation. All titles that share a word are compared, without pruning."""

from twinshelf.queries.evaluation_sql import rounded
from twinshelf.queries.features_sql import EMBEDDING_CTES, TFIDF_CTES
from twinshelf.queries.inputs_sql import (
    deduplicate_by_id,
    pairs_without_orphans,
    norm,
    overlap,
    union_all,
)

_A = deduplicate_by_id("retail_a")
_B = deduplicate_by_id("retail_b")
_TITLES = union_all(
    f"SELECT '{side}' AS side, id, {norm('title')} AS text, true AS is_fitted FROM {records}"
    for side, records in (("a", _A), ("b", _B))
)

MODEL_NUMBER_CANDIDATES = f"""
SELECT a.id AS a_id, b.id AS b_id, {norm('a.modelno')} AS modelno_norm,
    coalesce({norm('a.brand')} = {norm('b.brand')}, false)::INT AS brand_match
FROM {_A} a JOIN {_B} b ON {norm('a.modelno')} = {norm('b.modelno')} WHERE regexp_matches(modelno_norm, '[0-9]')"""

TITLE_OVERLAP_CANDIDATES = f"""
WITH members AS (
    SELECT side, id, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(string_split(text, ' ')) AS words FROM ({_TITLES})))
SELECT a.id AS a_id, b.id AS b_id, count(*)::INT AS shared_words,
    count(*) / (a.size + b.size - count(*)) AS word_overlap
FROM members a JOIN members b USING (word) WHERE a.side = 'a' AND b.side = 'b'
GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))"""

BLOCKING_RECALL = f"""
WITH single AS MATERIALIZED (
    SELECT 'model_number' AS strategy, a_id, b_id FROM ({MODEL_NUMBER_CANDIDATES})
    UNION ALL SELECT 'title_overlap', a_id, b_id FROM ({TITLE_OVERLAP_CANDIDATES})),
known AS (SELECT DISTINCT a_id, b_id, label FROM {pairs_without_orphans('retail')} WHERE label = 1),
counts AS (
    SELECT strategy, count(a_id) AS candidates, (SELECT count(*) FROM known) AS known_matches,
        count(label) AS found_matches
    FROM (SELECT unnest(['model_number', 'title_overlap', 'either']) AS strategy)
    LEFT JOIN (FROM single UNION SELECT 'either', a_id, b_id FROM single) USING (strategy)
    LEFT JOIN known USING (a_id, b_id) GROUP BY 1)
SELECT *, found_matches / nullif(known_matches, 0) AS recall,
    candidates / nullif((SELECT count(*) FROM {_A}) * (SELECT count(*) FROM {_B}), 0) AS candidate_share
FROM counts"""

TFIDF_NEAREST_RECORDS = f"""
WITH documents AS ({_TITLES}), {TFIDF_CTES},
members AS (SELECT side, id, term, weight FROM documents JOIN weights USING (text))
SELECT a_id, row_number() OVER (PARTITION BY a_id ORDER BY tfidf_cos DESC, b_id)::INT AS rank_no, b_id, tfidf_cos FROM (
    SELECT a.id AS a_id, b.id AS b_id, {rounded('sum(a.weight * b.weight)', 6)} AS tfidf_cos
    FROM members a JOIN members b USING (term) WHERE a.side = 'a' AND b.side = 'b' GROUP BY 1, 2)
WHERE tfidf_cos >= 0.5 QUALIFY rank_no <= 5"""

# Inputs for the searches whose results cannot be expressed in SQL.
RECORD_VECTORS = f"""
WITH documents AS ({_TITLES}), {EMBEDDING_CTES}
SELECT side, id, vector FROM documents JOIN dense USING (text) WHERE list_dot_product(vector, vector) > 0"""

PAIR_OVERLAPS = (
    f"SELECT a_id, b_id, label, {overlap()} AS word_overlap FROM retail_pairs"
)
