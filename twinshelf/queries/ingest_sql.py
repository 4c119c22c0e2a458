"""DuckDB SQL for the ingestion and snapshot preparation queries."""

from twinshelf.queries.cleansing_sql import CLEANED_PRICES
from twinshelf.queries.inputs_sql import (
    DATASETS,
    FEATURES,
    PAIRS,
    PRICES,
    number,
    overlap,
    present,
)

_RECORD_COLUMNS = ["id", "title", "category", "brand", "modelno", "price"]
_PAIR_HEADER = [
    "_id",
    "label",
    *[f"table{table}.{name}" for name in _RECORD_COLUMNS for table in (1, 2)],
]
_PAIR_COLUMNS = [
    "pair_id",
    "label",
    *[f"{side}_{name}" for name in _RECORD_COLUMNS for side in "ab"],
]
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_IS_INTEGER = "regexp_full_match(label, '[+-]?[0-9]{1,9}')"


def _select_well_formed_records(
    file_names_sql: str, header: list[str], columns: list[str]
) -> str:
    select_list = ", ".join(
        f"{present(f'fields[{position}]')} AS {name}"
        for position, name in enumerate(columns, start=1)
    )
    return f"""(SELECT line_no, file_name, {select_list} FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_text, ',({_CSV_FIELD_PATTERN})', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM delivery_lines
        WHERE file_name IN ({file_names_sql}) AND raw_text != '{','.join(header)}'
            AND regexp_full_match(raw_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(columns) - 1}}}')))"""


_CATALOG_RECORDS = _select_well_formed_records(
    "'tableA.csv', 'tableB.csv'", _RECORD_COLUMNS, _RECORD_COLUMNS
)
_PAIR_RECORDS = _select_well_formed_records(
    "'train.csv', 'valid.csv', 'test.csv'", _PAIR_HEADER, _PAIR_COLUMNS
)

LOAD_CATALOG_FILES = f"""
SELECT line_no, lower(file_name[6]) AS side, {', '.join(_RECORD_COLUMNS[:-1])}, {number('price')} AS price
FROM {_CATALOG_RECORDS}"""

LOAD_PAIR_FILES = f"""
SELECT line_no, replace(file_name, '.csv', '') AS split, pair_id, try_cast(label AS INT) AS label,
    {', '.join(_PAIR_COLUMNS[2:])}
FROM (FROM {_PAIR_RECORDS} WHERE {_IS_INTEGER})"""

REJECTED_DELIVERY_RECORDS = f"""
SELECT line_no, file_name,
    CASE WHEN NOT regexp_full_match(raw_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN 'broken quoting'
        WHEN line_no IN (SELECT line_no FROM {_PAIR_RECORDS}) THEN 'label is no integer'
        ELSE if(file_name LIKE 'table%', 'not 6 fields', 'not 14 fields') END AS reason,
    raw_text
FROM delivery_lines
WHERE raw_text NOT IN ('', if(file_name LIKE 'table%', '{','.join(_RECORD_COLUMNS)}', '{','.join(_PAIR_HEADER)}'))
    AND line_no NOT IN (SELECT line_no FROM ({LOAD_CATALOG_FILES}) UNION SELECT line_no FROM ({LOAD_PAIR_FILES}))"""

LABEL_DOMAIN_CHECK = f"""
WITH labels AS (SELECT coalesce(label, '') AS label FROM {_PAIR_RECORDS})
SELECT label AS label_text, count(*) AS n_records,
    CASE WHEN label IN ('0', '1') THEN 'ok' WHEN {_IS_INTEGER} THEN 'unexpected' ELSE 'invalid' END AS status,
    (SELECT count(DISTINCT try_cast(label AS INT)) FROM labels WHERE {_IS_INTEGER}) != 2 AS warning
FROM labels GROUP BY 1"""

PREPARE_FROM_CSV = f"""
WITH records AS ({LOAD_CATALOG_FILES})
SELECT line_no, split, label, a_id, b_id, {FEATURES} FROM ({LOAD_PAIR_FILES})
WHERE a_id IN (SELECT id FROM records WHERE side = 'a') AND b_id IN (SELECT id FROM records WHERE side = 'b')"""

PREPARE_DATASETS = f"""
SELECT dataset, count(*) FILTER (kind = 'a') AS records_a, count(*) FILTER (kind = 'b') AS records_b,
    count(*) FILTER (kind = 'priced') AS priced_records, count(label) AS pairs, count(*) FILTER (label = 1) AS matches,
    pairs - matches AS non_matches, avg(overlap) AS mean_word_overlap
FROM {DATASETS} LEFT JOIN (
    SELECT dataset, side AS kind FROM {PRICES} WHERE is_first
    UNION ALL BY NAME SELECT dataset, 'priced' AS kind FROM {CLEANED_PRICES}
    UNION ALL BY NAME SELECT dataset, label, {overlap()} AS overlap FROM {PAIRS} WHERE a_known AND b_known
) USING (dataset) GROUP BY 1"""
