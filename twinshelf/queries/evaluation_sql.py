"""DuckDB reference queries for the baseline metrics."""

from twinshelf.queries.features_sql import MODEL_FEATURE_MATRIX, TFIDF_PAIR_COSINE
from twinshelf.queries.inputs_sql import DATASETS, PAIRS, overlap

_WORD_OVERLAP_SCORES = (
    f"(SELECT dataset, split, label, {overlap()} AS score FROM {PAIRS})"
)
_SIMILARITIES = ["word_overlap", "tfidf_cos", "emb_cos"]


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def rounded(value: str, decimals: int) -> str:
    return f"(round_even({value} * 1e{decimals}, 0) / 1e{decimals})"


def _auc_metrics(scored: str, keys: str) -> str:
    """Build SQL for ROC AUC (rank-sum formula) and average precision (mean precision at each match)."""
    return f"""(
SELECT {keys}, count(*) AS pairs, sum(label)::BIGINT AS matches,
    (sum(label * mid_rank) - matches * (matches + 1) / 2) / nullif(matches * (pairs - matches), 0) AS roc_auc,
    avg(precision) FILTER (label = 1) AS pr_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(label) OVER falling AS precision
    FROM {scored}
    WINDOW rising AS (PARTITION BY {keys} ORDER BY score), falling AS (PARTITION BY {keys} ORDER BY score DESC))
GROUP BY {keys})"""


# Requires a preceding valid(name, label, score) CTE and defines the trials CTE.
_THRESHOLD_SWEEP_CTES = f"""
sorted AS (
    SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score) - 1 AS place FROM valid),
sizes AS (SELECT name, count(*) - 1 AS last, count(DISTINCT score) > 500 AS many FROM valid GROUP BY 1),
candidates AS (
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY threshold)::INT AS candidate_no, threshold FROM (
        SELECT DISTINCT name, score AS threshold FROM valid JOIN sizes USING (name) WHERE NOT many
        UNION ALL
        SELECT steps.name, low.score + (high.score - low.score) * (step * last % 499 / 499)
        FROM (SELECT *, unnest(range(500)) AS step FROM sizes WHERE many) steps
        JOIN sorted low ON low.name = steps.name AND low.place = step * last // 499
        JOIN sorted high ON high.name = steps.name AND high.place = (step * last + 498) // 499)),
trials AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY f1 DESC, candidate_no) = 1 AS is_best FROM (
        SELECT name, candidate_no, threshold, count(*) FILTER (score >= threshold AND label = 1) AS tp,
            count(*) FILTER (score >= threshold AND label = 0) AS fp,
            count(*) FILTER (score < threshold AND label = 1) AS fn, {_share('2 * tp', '2 * tp + fp + fn')} AS f1
        FROM candidates JOIN valid USING (name) GROUP BY 1, 2, 3))"""

BEST_F1_THRESHOLD = f"""
WITH valid AS (
    SELECT '' AS name, label, {rounded('tfidf_cos', 4)} AS score FROM ({TFIDF_PAIR_COSINE}) WHERE split = 'valid'),
{_THRESHOLD_SWEEP_CTES} SELECT * EXCLUDE (name) FROM trials"""

_METRIC_EXPR = f"""CASE metric
    WHEN 'precision' THEN {_share('tp', 'tp + fp')} WHEN 'recall' THEN {_share('tp', 'tp + fn')}
    WHEN 'f1' THEN {_share('2 * tp', '2 * tp + fp + fn')} WHEN 'f0.5' THEN {_share('5 * tp', '5 * tp + 4 * fp + fn')}
    WHEN 'f2' THEN {_share('5 * tp', '5 * tp + fp + 4 * fn')} END"""

THRESHOLD_BY_METRIC = f"""
WITH scored AS (SELECT '' AS name, split, label, {rounded('tfidf_cos', 4)} AS score FROM ({TFIDF_PAIR_COSINE})),
valid AS (FROM scored WHERE split = 'valid'), {_THRESHOLD_SWEEP_CTES},
tuned AS (
    SELECT name, metric, coalesce(threshold, 0.5) AS threshold, if(tp IS NULL, NULL, {_METRIC_EXPR}) AS valid_value
    FROM (SELECT '' AS name, unnest(['precision', 'recall', 'f1', 'f0.5', 'f2']) AS metric)
    LEFT JOIN trials USING (name)
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY valid_value DESC, candidate_no) = 1)
SELECT *, {_METRIC_EXPR} AS test_value FROM (
    SELECT metric, threshold, valid_value,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp,
        count(*) FILTER (score < threshold AND label = 1) AS fn,
        count(*) FILTER (score < threshold AND label = 0) AS tn
    FROM tuned LEFT JOIN (FROM scored WHERE split = 'test') USING (name) GROUP BY 1, 2, 3)"""

SIMILARITY_BASELINE_COMPARISON = f"""
WITH scored AS (
    SELECT split, label, unnest({_SIMILARITIES}) AS name,
        unnest([{', '.join(rounded(name, 4) for name in _SIMILARITIES)}]) AS score
    FROM ({MODEL_FEATURE_MATRIX})),
valid AS (FROM scored WHERE split = 'valid'), test AS (FROM scored WHERE split = 'test'), {_THRESHOLD_SWEEP_CTES},
tuned AS (
    SELECT name, coalesce(threshold, 0.5) AS threshold
    FROM (SELECT unnest({_SIMILARITIES}) AS name) LEFT JOIN (FROM trials WHERE is_best) USING (name)),
outcomes AS (
    SELECT name, threshold,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp,
        count(*) FILTER (score < threshold AND label = 1) AS fn,
        count(*) FILTER (score < threshold AND label = 0) AS tn,
        {_share('tp', 'tp + fp')} AS precision, {_share('tp', 'tp + fn')} AS recall,
        {_share('2 * tp', '2 * tp + fp + fn')} AS f1
    FROM tuned LEFT JOIN test USING (name) GROUP BY 1, 2)
SELECT name AS score_name, outcomes.* EXCLUDE (name), roc_auc, pr_auc,
    row_number() OVER (ORDER BY f1 DESC, list_position({_SIMILARITIES}, name)) = 1 AS is_best
FROM outcomes LEFT JOIN {_auc_metrics('test', 'name')} USING (name)"""

_CURVE_CTES = f"""
WITH test AS (SELECT label, {rounded('tfidf_cos', 6)} AS score FROM ({TFIDF_PAIR_COSINE}) WHERE split = 'test'),
points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score,
        sum(label) OVER falling::BIGINT AS tp, sum(1 - label) OVER falling::BIGINT AS fp
    FROM test WINDOW falling AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 0, 0)"""

ROC_POINTS = f"""{_CURVE_CTES}
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points"""

PRECISION_RECALL_POINTS = f"""{_CURVE_CTES}
SELECT point_no, score, tp + fp AS selected, coalesce(tp / nullif(selected, 0), 1) AS precision,
    if(point_no = 0, 0, tp / nullif(max(tp) OVER (), 0)) AS recall, (SELECT avg(label) FROM test) AS baseline
FROM points"""

RANKING_AREAS = f"SELECT * FROM {_auc_metrics(_WORD_OVERLAP_SCORES, 'dataset, split')}"

CONFUSION_COUNTS = f"""
SELECT dataset, label, predicted, count(split) AS pairs
FROM (SELECT dataset, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted FROM {DATASETS})
LEFT JOIN (SELECT *, (score >= 0.5)::INT AS predicted FROM {_WORD_OVERLAP_SCORES} WHERE split = 'test')
    USING (dataset, label, predicted)
GROUP BY 1, 2, 3"""

PER_CLASS_REPORT = f"""
WITH classes AS (
    SELECT dataset, ['no_match', 'match'][class + 1] AS entry,
        sum(pairs) FILTER (label = class AND predicted = class) AS hits, sum(pairs) FILTER (label = class) AS support,
        {_share('hits', 'sum(pairs) FILTER (predicted = class)')} AS p, {_share('hits', 'support')} AS r,
        {_share('2 * p * r', 'p + r')} AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CONFUSION_COUNTS})) GROUP BY dataset, class)
SELECT dataset, entry, p AS precision, r AS recall, f AS f1, support::BIGINT AS support FROM (
    SELECT dataset, entry, p, r, f, support FROM classes
    UNION ALL SELECT dataset, 'accuracy', NULL, NULL, {_share('sum(hits)', 'sum(support)')},
        sum(support) FROM classes GROUP BY 1
    UNION ALL SELECT dataset, 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes GROUP BY 1
    UNION ALL SELECT dataset, 'weighted',
        {', '.join(_share(f'sum({name} * support)', 'sum(support)') for name in 'prf')},
        sum(support) FROM classes GROUP BY 1)"""

TEST_OVERLAPS = (
    f"SELECT dataset, label, score FROM {_WORD_OVERLAP_SCORES} WHERE split = 'test'"
)
