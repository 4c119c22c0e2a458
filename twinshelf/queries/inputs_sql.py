"""Shared DuckDB SQL fragments, defined independently of the library's own constants."""

from __future__ import annotations

from collections.abc import Iterable

TEXT_FIELDS_BY_DATASET = {
    "retail": ["title", "category", "brand", "modelno"],
    "software": ["title", "manufacturer"],
    "appliance": ["name", "description"],
}
BRAND_FIELDS = {"retail": "brand", "software": "manufacturer"}
CATALOGS = [(dataset, side) for dataset in TEXT_FIELDS_BY_DATASET for side in "ab"]
IS_CATEGORICAL = "field_name IN ('manufacturer', 'brand', 'category', 'modelno')"

# Strings treated as null.
_NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'null', 'NULL', 'None',
    'nan', 'NaN', '-nan', '-NaN', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def present(expr: str) -> str:
    return f"(CASE WHEN {expr} NOT IN {_NULL_MARKERS} THEN {expr} END)"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def number(expr: str) -> str:
    pattern = r"^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$"
    return finite_or_null(f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)")


def lower(expr: str) -> str:
    """Lowercase ``expr``, keeping U+0130's dot as a combining mark per Unicode's full case mapping (DuckDB drops it)."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def normalize_alphanumeric(expr: str) -> str:
    return f"nullif(trim(regexp_replace({lower(expr)}, '[^a-z0-9]+', ' ', 'g')), '')"


def norm(expr: str) -> str:
    return normalize_alphanumeric(present(expr))


def trim_and_nullify(expr: str) -> str:
    return f"nullif(regexp_replace({present(expr)}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'), 'nan')"


def words(expr: str) -> str:
    return f"regexp_extract_all(coalesce({lower(present(expr))}, ''), '[a-z0-9]+')"


def overlap(a: str = "a_title", b: str = "b_title") -> str:
    union_size = f"len(list_distinct({words(a)} || {words(b)}))"
    return f"coalesce(len(list_intersect({words(a)}, {words(b)})) / nullif({union_size}, 0), 0)"


def exact_match_flag(field: str) -> str:
    return f"coalesce({norm(f'a_{field}')} = {norm(f'b_{field}')}, false)::INT"


def deduplicate_by_id(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)"


def pairs_without_orphans(dataset: str) -> str:
    return f"""(SELECT * FROM {dataset}_pairs
        WHERE a_id IN (SELECT id FROM {dataset}_a) AND b_id IN (SELECT id FROM {dataset}_b))"""


def histogram(query: str, num_bins: int, count_column: str) -> str:
    """Build SQL for an equal-width histogram per table. ``query`` must return ``table_name`` and a non-null ``x``."""
    return f"""
WITH taken AS ({query}),
ranges AS (
    SELECT table_name, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM taken GROUP BY 1),
counts AS (
    SELECT table_name, least(floor({num_bins} * (x - lo) / (hi - lo) + 1e-9), {num_bins - 1}) AS bin_no, count(*) AS n
    FROM taken JOIN ranges USING (table_name) GROUP BY ALL)
SELECT table_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / {num_bins} AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / {num_bins} AS bin_high, coalesce(n, 0) AS {count_column}
FROM (SELECT *, unnest(range({num_bins})) AS bin_no FROM ranges) LEFT JOIN counts USING (table_name, bin_no)"""


def with_iqr_fences(query: str) -> str:
    """Add per-table quartiles and IQR fences to ``query``, which must return ``table_name`` and ``x``."""
    return f"""(
SELECT *, x BETWEEN low - 1e-9 AND high + 1e-9 AS inside FROM (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
        SELECT *, quantile_cont(x, 0.25) OVER catalog AS q1, median(x) OVER catalog AS q2,
            quantile_cont(x, 0.75) OVER catalog AS q3
        FROM ({query}) WINDOW catalog AS (PARTITION BY table_name))))"""


def _alias_pair_columns(field: str | None, alias: str) -> str:
    return ", ".join(
        f"{f'{side}_{field}' if field else 'NULL::VARCHAR'} AS {side}_{alias}"
        for side in "ab"
    )


def _pairs(dataset: str) -> str:
    optional_columns = [
        _alias_pair_columns(
            name if name in TEXT_FIELDS_BY_DATASET[dataset] else None, name
        )
        for name in ("category", "modelno")
    ]
    return f"""SELECT '{dataset}' AS dataset, pair_id, split, label, a_id, b_id, a_price, b_price,
        {_alias_pair_columns(TEXT_FIELDS_BY_DATASET[dataset][0], 'title')}, {_alias_pair_columns(BRAND_FIELDS.get(dataset), 'brand')}, {', '.join(optional_columns)},
        a_id IN (SELECT id FROM {dataset}_a) AS a_known, b_id IN (SELECT id FROM {dataset}_b) AS b_known
    FROM {dataset}_pairs"""


def _unpivot_catalog(dataset: str, side: str) -> str:
    columns = ["id", *TEXT_FIELDS_BY_DATASET[dataset], "price"]
    return f"""SELECT '{dataset}' AS dataset, '{side}' AS side, '{dataset}_{side}' AS table_name, line_no, id, is_first,
        unnest({columns}) AS field_name, unnest([{', '.join(f'{name}::VARCHAR' for name in columns)}]) AS stored
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY id) AS is_first FROM {dataset}_{side})"""


DATASETS = f"(SELECT unnest({list(TEXT_FIELDS_BY_DATASET)}) AS dataset)"
TABLES = f"(SELECT unnest({[f'{dataset}_{side}' for dataset, side in CATALOGS]}) AS table_name)"
COLUMNS = (
    "("
    + union_all(
        f"SELECT '{dataset}' AS dataset, '{dataset}_{side}' AS table_name, '{name}' AS field_name, {position} AS field_no"
        for dataset, side in CATALOGS
        for position, name in enumerate(
            ["id", *TEXT_FIELDS_BY_DATASET[dataset], "price"], start=1
        )
    )
    + ")"
)

# CELLS unpivots all catalogs to one row per raw value; PAIRS unions all raw pairs under a common schema.
CELLS = f"({union_all(_unpivot_catalog(dataset, side) for dataset, side in CATALOGS)})"
PAIRS = f"({union_all(map(_pairs, TEXT_FIELDS_BY_DATASET))})"

PRICES = f"(SELECT *, {number('stored')} AS x FROM {CELLS} WHERE field_name = 'price')"
CLEANED_VALUE = f"if(field_name = 'price', ({number('stored')} + 0.0)::VARCHAR, {present('stored')})"

FEATURES = f"""{overlap()} AS word_overlap,
    abs(coalesce(length({norm('a_title')}), 0) - coalesce(length({norm('b_title')}), 0))::INT AS len_title_diff,
    {exact_match_flag('brand')} AS brand_match,
    {exact_match_flag('category')} AS category_match,
    {finite_or_null(f"abs({number('a_price')} - {number('b_price')})")} AS price_diff,
    {finite_or_null(f"{number('a_price')} / ({number('b_price')} + 1e-8)")} AS price_ratio,
    ({number('a_price')} IS NOT NULL AND {number('b_price')} IS NOT NULL)::INT AS has_both_prices"""
