"""DuckDB reference queries for the correlations and class weights."""

from twinshelf.queries.features_sql import (
    MODEL_FEATURE_MATRIX,
    MODEL_INPUTS,
    PAIR_FEATURES,
)
from twinshelf.queries.inputs_sql import PAIRS

_VARIABLES = [*MODEL_INPUTS, "label"]

FEATURE_LABEL_CORRELATION = f"""
WITH train AS (SELECT * EXCLUDE (pair_id, split) FROM ({PAIR_FEATURES}) WHERE split = 'train')
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY round(correlation, 9) NULLS LAST, feature)::INT AS rank_no
FROM (
    SELECT dataset, feature, count(*) AS n_pairs,
        if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS correlation
    FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (dataset, label)) INTO NAME feature VALUE x) GROUP BY 1, 2)"""

MODEL_FEATURE_CORRELATIONS = f"""
WITH variables AS (SELECT unnest({_VARIABLES}) AS name, unnest(range({len(_VARIABLES)})) + 1 AS place),
train AS (SELECT [{', '.join(_VARIABLES)}] AS v FROM ({MODEL_FEATURE_MATRIX}) WHERE split = 'train'),
cells AS (
    SELECT one.name AS variable_1, two.name AS variable_2, v[one.place] AS x, v[two.place] AS y
    FROM variables one JOIN variables two ON one.place < two.place LEFT JOIN train ON true)
SELECT variable_1, variable_2, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM cells GROUP BY 1, 2"""

CLASS_WEIGHTS = f"""
SELECT dataset, label, pairs, sum(pairs) OVER labels / (count(*) OVER labels * pairs) AS balanced_weight,
    if(label = 1, (sum(pairs) OVER labels - pairs) / pairs, 1) AS boost_weight
FROM (SELECT dataset, label, count(*) AS pairs FROM {PAIRS} WHERE split = 'train' AND a_known AND b_known GROUP BY 1, 2)
WINDOW labels AS (PARTITION BY dataset)"""
