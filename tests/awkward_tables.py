"""Small source tables covering edge cases. All rows, including the malformed CSV lines, are synthetic test data.

They contain nulls and NaN wherever allowed, zero denominators, ties, duplicate and conflicting rows,
orphaned foreign keys, one hot applicant key with a third of all history, and categories that differ only
in case or Unicode form, look like missing values, contain quote characters or collide with column names.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.schemas import COLUMN_TYPES

HOT_APPLICANT_ID = 2**40 + 7
TRAIN_IDS = [HOT_APPLICANT_ID, -5, 0, *range(100, 190)]
TEST_IDS = [189, *range(200, 230)]
ORPHAN_IDS = [900, 901]

CATEGORIES = [
    "Open",
    "open",
    "Open ",
    "",
    "N/A",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    'a.b, `c` "d" \\',
    "${spark.app.name}",
    "two\r\nlines",
    "\N{FULLWIDTH TILDE}",
    "\N{LEAF FLUTTERING IN WIND}",
]
COLLIDING_COLUMN_NAMES = [
    "target",
    "split",
    "sk_id_curr",
    "row_count",
    "AGE",
    "fold",
    "features",
    "*",
]

# Synthetic test data: valid lines first, then deliberately malformed ones.
CSV_LINES = [
    "1,2,Open,local,Card,-3,4.5,6,7,0",
    "1,2,Open,local,Card,-3,4.5,6,7,0",
    '"8","+9","a ""b"", c","",NA,"-0",5.,.5,-1e3,"1E+2"',
    "10",
    "11,,,,,,,,,",
    '12,null,"N/A",<NA>,#N/A,NaN,nan,n/a,NULL,"NA"',
    "13,2, padded ,NAME,nullable",
    '14,2,"""","""NA""","line\nbreak"',
    "9223372036854775807,-9223372036854775808",
    "0000000000000000000000015,1,x,y,z,1,1e-999",
    '16,2,"' + 'long, "" ' * 5000 + '"',
    "",
    ",2,Open",
    "NA",
    ",,,,,,,,,",
    ",,,,,,,,,,",
    "17,2,a,b,c,1,1,1,1,1,extra",
    "18,2,a,b,c,x,1,1,1,1,extra",
    '19,2,"open',
    '20,2,op"en',
    '21,2,"a"b',
    '22,2, "a"',
    '23,2,a,b,c,1,1,1,1,1,"',
    "9223372036854775808,2",
    "24.0,2",
    " 25,2",
    "26,2\n",
    "27,2,a,b,c,1,1e999",
    "28,2,a,b,c,1,inf",
    "29,2,a,b,c,1,1d",
    "30,2,a,b,c,1,.",
    "31,\N{ARABIC-INDIC DIGIT THREE}",
    ",twelve",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _candidate_values(table: str, column: str, dtype: str) -> list:
    """Return the non-null values to sample for a column. Doubles are multiples of a power of two, so sums are exact."""
    if column == "sk_id_curr":
        other_ids = [*TRAIN_IDS[1:60], *TEST_IDS[:20], *ORPHAN_IDS]
        return other_ids + [HOT_APPLICANT_ID] * (len(other_ids) * 2 // 3)
    if dtype == "timestamp":
        midnight = datetime(2024, 3, 1, tzinfo=timezone.utc)
        return [
            midnight + timedelta(seconds=seconds)
            for seconds in (-0.5, 0, 3600, 86_399, 30 * 86_400, -2e9)
        ]
    if dtype == "string":
        if table == "pos_cash_balance":
            return CATEGORIES + COLLIDING_COLUMN_NAMES
        categories = random.Random(column).sample(CATEGORIES[2:], 3) + CATEGORIES[:2]
        return (
            [*categories, "only among new applicants", "also unseen"]
            if table == "application_test"
            else categories
        )
    if column.startswith("ext_source"):
        return [step / 16 for step in range(17)]
    if column == "months_balance":
        return [1, 0, -1, -2, -3, -5, -6]
    if column.startswith("days"):
        return [0, -1, -100, -180, -181, -360, -900, 30, 999_999]
    if column.startswith(("flag", "nflag")):
        return [0, 1]
    if column.startswith("amt") and not column.startswith("amt_req"):
        return [0, 0, 0.25, -50, 1000, 24_999.75, 25_000, 100_000, 2.0**32]
    return [0, 0, 1, 2, 35, -1]


def _rows(rng: random.Random, table: str, count: int, **overrides: list) -> list[dict]:
    columns = {}
    for name, dtype in COLUMN_TYPES[table].items():
        missing = [None, math.nan] if dtype == "double" else [None]
        candidates = _candidate_values(table, name, dtype)
        columns[name] = overrides.get(name) or [
            rng.choice(missing if rng.random() < 0.15 else candidates)
            for _ in range(count)
        ]
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def build(seed: int = 1) -> dict[str, pa.Table]:
    """Generate all source tables, keyed by table name."""
    rng = random.Random(seed)

    def make_application_rows(table: str, ids: list[int]) -> list[dict]:
        days_birth = rng.choices(
            [0, -364, -9489, -9490, -12_775, -18_250, -25_550, -25_915], k=len(ids)
        )
        rows = _rows(
            rng,
            table,
            len(ids),
            sk_id_curr=ids,
            days_birth=days_birth,
            target=rng.choices([0, 0, 1], k=len(ids)),
        )
        for row in rows:
            if row["name_income_type"] == "open":
                row.update(ext_source_1=None, ext_source_3=math.nan)
        return rows

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def make_detail_rows(
        table: str, count: int, loan_id_col: str, loan_ids: range
    ) -> list[dict]:
        return with_duplicates(
            _rows(rng, table, count, **{loan_id_col: rng.choices(loan_ids, k=count)})
        )

    files = {
        "all.csv": ["header", *CSV_LINES],
        "clean.csv": ["1,2", *CSV_LINES[:3]],
        "bad.csv": ["header", '"'],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    update_keys = {
        "update_id": list(range(80)),
        "sk_id_bureau": rng.choices(range(165, 215), k=80),
    }
    rows = {
        "application_train": make_application_rows("application_train", TRAIN_IDS),
        "application_test": make_application_rows("application_test", TEST_IDS),
        "bureau": _rows(rng, "bureau", 200, sk_id_bureau=list(range(200))),
        "bureau_balance": make_detail_rows(
            "bureau_balance", 600, "sk_id_bureau", range(120, 210)
        ),
        "bureau_updates": with_duplicates(
            _rows(rng, "bureau_updates", 80, **update_keys)
        ),
        "previous_application": with_duplicates(
            _rows(rng, "previous_application", 200, sk_id_prev=list(range(200)))
        ),
        "pos_cash_balance": make_detail_rows(
            "pos_cash_balance", 400, "sk_id_prev", range(150, 210)
        ),
        "credit_card_balance": make_detail_rows(
            "credit_card_balance", 400, "sk_id_prev", range(190, 205)
        ),
        "installments_payments": make_detail_rows(
            "installments_payments", 500, "sk_id_prev", range(100, 220)
        ),
        "bureau_csv_lines": [
            dict(zip(COLUMN_TYPES["bureau_csv_lines"], (n, *line)))
            for n, line in enumerate(lines)
        ],
    }
    tables = {}
    for table, records in rows.items():
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES[table].items()]
        )
        tables[table] = pa.Table.from_pylist(rng.sample(records, len(records)), schema)
    return tables


def write(tables: Mapping[str, pa.Table], folder: Path) -> str:
    """Write each table as three Parquet files so that Spark reads it in multiple partitions."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        part_rows = math.ceil(table.num_rows / 3)
        for part in range(3):
            pq.write_table(
                table.slice(part * part_rows, part_rows),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)
