"""Generate small synthetic test datasets. Many rows are deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from twinshelf.sources.delivery import DEFAULT_LAYOUT
from twinshelf.sources.tables import SCHEMAS, TEXT_FIELDS

WORDS = (
    "red blue usb cable hub pro mini 4k x 2 stand lamp up down k1 k2 k3 dock".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    " N/A",
    "nan",
    "\u00a0nan\t",
    "NAN",
    "none",
    "-",
    "!!!",
    "__MISSING__",
    "x",
    "up down",
    "Café \u0130stanbul \u212a2",
    "ΟΔΟΣ",
    "οδος",
    "\U0001f50c" * 130,
    "\uff3a",
    "\U0001d419",
    "red\u3000blue\nhub\r\n",
    'the "pro", a\\b',
    "red red red blue red blue",
    "a_b\x00, c",
    " ".join(f"w{i}" for i in range(90)),
    " ".join(f"w{i}" for i in range(12, 95)),
]
EDGE_CASE_PRICES = [
    None,
    "",
    "NaN",
    "$12",
    "12d",
    "1,299.00",
    "1_000",
    "0x10",
    "inf",
    "1e999",
    "\u00a05",
    "\u0661",
    "0",
    "-0",
    "-1e-8",
    "-3",
    " 12 ",
    "12\n",
    "+.5",
    "25",
    "25.0",
    "2.5E+1",
    "7.",
    "10000",
    "1e9",
]
EDGE_CASE_LABELS = ["yes", "1.0", "2", "+1", "", "NA", " 1", "1\n"]
MALFORMED_RECORDS = [
    None,
    "",
    " ",
    "1,2",
    '1,"open,a,b,c,1',
    '1,24" wide,a,b,c,1',
    '1,"a"b,a,b,c,1',
    "1,a\nb,a,b,c,1",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    for name, rows in tables.items():
        write_table(name, rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_table(name: str, rows: list[dict], path: Path) -> None:
    if name == "word_vectors":
        schema = pa.schema([("word", pa.string()), ("vec", pa.list_(pa.float32()))])
    else:
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(", "))
            ]
        )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with edge-case values, boundary ids and one hot key that accounts for a third of the rows."""
    rng = random.Random(7)
    tables: dict[str, list[dict]] = {}
    for dataset, fields in TEXT_FIELDS.items():
        ids = [-(2**63), -5, 0, 2**63 - 1, *range(1, 150)]
        for side in "ab":
            line_numbers = rng.sample(range(-50, 5_000), 240)
            tables[f"{dataset}_{side}"] = [
                {
                    "line_no": line_no,
                    "id": _sample_skewed_id(rng, ids),
                    **_make_record(rng, fields),
                }
                for line_no in line_numbers
            ]
        tables[f"{dataset}_pairs"] = [
            {
                "pair_id": pair_id,
                "split": rng.choice(["train", "train", "valid", "test"]),
            }
            | _make_pair(rng, fields, tables[f"{dataset}_a"], tables[f"{dataset}_b"])
            for pair_id in rng.sample(range(-100, 10_000), 500)
        ]
    tables["pair_requests"] = _make_requests(rng, tables["retail_pairs"])
    tables["delivery_lines"] = _make_raw_records(rng, tables)
    vectors = {
        word: [rng.randint(-64, 64) / 64 for _ in range(64)]
        for word in [*WORDS[:13], "w20", "nan"]
    }
    vectors["down"] = [-value for value in vectors["up"]]
    tables["word_vectors"] = [
        {"word": word, "vec": vec} for word, vec in vectors.items()
    ]
    return tables


def make_degenerate_tables() -> dict[str, list[dict]]:
    """Build minimal tables for degenerate cases.

    Retail has all-null attributes and only negative training pairs, software is empty, and appliance has one row
    per table.
    """
    tables: dict[str, list[dict]] = {name: [] for name in (*SCHEMAS, "word_vectors")}
    for side in "ab":
        tables[f"retail_{side}"] = [
            {"line_no": line_no, "id": line_no // 2} for line_no in range(4)
        ]
        tables[f"appliance_{side}"] = [
            {"line_no": 1, "id": 1, "name": "lamp", "price": "0.1"}
        ]
    tables["retail_pairs"] = [
        {"pair_id": n, "split": "train", "label": 0, "a_id": 1, "b_id": 1}
        for n in range(3)
    ]
    tables["appliance_pairs"] = [
        {
            "pair_id": 1,
            "split": "test",
            "label": 1,
            "a_id": 1,
            "b_id": 1,
            "a_price": "-2",
            "b_price": "4",
        }
    ]
    return tables


def format_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _sample_skewed_id(rng: random.Random, ids: list[int]) -> int:
    return 7 if rng.random() < 1 / 3 else rng.choice(ids)


def _make_record(rng: random.Random, fields: tuple[str, ...]) -> dict:
    def make_text(field: str) -> str | None:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_TEXTS)
        n_words = rng.randint(1, 7) if field in ("title", "name", "description") else 1
        convert_case = rng.choice([str.upper, str.lower, str.title])
        separator = rng.choice([" ", "-", ", "])
        return convert_case(separator.join(rng.choices(WORDS, k=n_words)))

    price = (
        rng.choice(EDGE_CASE_PRICES)
        if rng.random() < 0.3
        else f"{rng.lognormvariate(3, 1):.2f}"
    )
    return {field: make_text(field) for field in fields} | {"price": price}


def _make_pair(
    rng: random.Random,
    fields: tuple[str, ...],
    catalog_a: list[dict],
    catalog_b: list[dict],
) -> dict:
    records = {"a": rng.choice(catalog_a), "b": rng.choice(catalog_b)}
    pair = {
        f"{side}_{name}": records[side][name]
        for name in ("id", *fields, "price")
        for side in "ab"
    }
    pair["label"] = int(rng.random() < 0.25)
    if pair["label"] and rng.random() < 0.8:
        pair[f"b_{fields[0]}"] = f"{pair[f'a_{fields[0]}']} {rng.choice(['', *WORDS])}"
    if rng.random() < 0.06:
        pair[rng.choice(["a_id", "b_id"])] = 999
    return pair


def _make_requests(rng: random.Random, pairs: list[dict]) -> list[dict]:
    hour = timedelta(hours=1)
    delays = [
        timedelta(0),
        hour,
        hour + timedelta(microseconds=1),
        timedelta(days=900),
        -5 * hour,
    ]
    requests = []
    for pair in pairs[:200]:
        received_at = datetime(2025, 3, 9) + timedelta(minutes=rng.randrange(600))
        requested_at = received_at - rng.choice(delays) if rng.random() < 0.9 else None
        request = pair | {
            "request_id": pair["pair_id"],
            "requested_at": requested_at,
            "received_at": received_at,
        }
        if rng.random() < 0.1:
            request[rng.choice(["a_id", "b_id"])] = None
        if rng.random() < 0.3:
            request["b_title"] = " ".join(rng.choices(WORDS, k=4))
        requests.append(request)
    return rng.sample([*requests, *requests[:20], *[requests[0]] * 100], 320)


def _make_raw_records(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    fields = DEFAULT_LAYOUT.catalog_header
    records = []
    for side in "ab":
        lines = [
            format_csv_record([row[name] for name in fields])
            for row in tables[f"retail_{side}"]
        ]
        lines += [
            ",".join(fields),
            ",,,,,",
            "07,a,b,c,d,1",
            "1,a,b,c,d,1,extra",
            '"NA","","",",","""",""',
        ]
        lines += MALFORMED_RECORDS
        records += [
            (f"table{side.upper()}.csv", line)
            for line in [",".join(fields), *rng.sample(lines, len(lines))]
        ]
    for split in ("train", "valid", "test"):
        lines = [",".join(DEFAULT_LAYOUT.pair_header), *MALFORMED_RECORDS]
        for pair in tables["retail_pairs"]:
            if pair["split"] == split:
                label = (
                    pair["label"]
                    if rng.random() < 0.9
                    else rng.choice(EDGE_CASE_LABELS)
                )
                values = [pair[f"{side}_{name}"] for name in fields for side in "ab"]
                lines.append(format_csv_record([pair["pair_id"], label, *values]))
        records += [(f"{split}.csv", line) for line in lines]
    return [
        {"line_no": 3 * index, "file_name": name, "raw_text": line}
        for index, (name, line) in enumerate(records)
    ]
