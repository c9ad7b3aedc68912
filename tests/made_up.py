"""Small test tables covering the edge cases that the input schemas allow.

All data here is synthetic, including the malformed CSV lines.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallywatch import Roles
from tallywatch.sources.workspace import FEED_TYPES

ROLES = Roles()
HEADER = ",".join(ROLES.types)
HOT_ID = 7
# The feed's date range includes the start of DST in the test session's time zone.
START = datetime(2025, 8, 1)
DST_GAP_TIME = datetime(2025, 9, 7, 0, 30)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COLUMN_TYPES = {**FEED_TYPES, **ROLES.types, "line_no": "bigint"}
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "missing",
    "No",
    'a,"b"',
    "café",
    "café",
    "～",
    "\U0001f69c",
]


def table(records: list[dict]) -> pa.Table:
    """Build an Arrow table from records, using the declared input column types."""
    schema = pa.schema(
        {name: _ARROW_TYPES[_COLUMN_TYPES.get(name, "string")] for name in records[0]}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from columns given as lists or arrays."""
    return spark.createDataFrame(pa.table(columns))


def write(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def csv_line(**overrides) -> str:
    """Build a CSV line in ``HEADER`` order, replacing defaults with unescaped ``overrides``."""
    defaults = {
        name: "no" if dtype == "string" else "1" for name, dtype in ROLES.types.items()
    }
    return ",".join(str(value) for value in (defaults | overrides).values())


@cache
def awkward_tables() -> dict[str, pa.Table]:
    """Build all inputs, with hot keys, ties, extremes, and constant, null and long-tail columns."""
    rng = random.Random(1)
    return {
        "train_contacts": table(
            [{"id": 3 * n - 50, **_random_contact(rng)} for n in range(1100)]
        ),
        "test_contacts": table(
            [{"id": n, **_random_contact(rng)} for n in range(150)]
        ).drop_columns("y"),
        "current_contacts": table(_make_deliveries(rng)),
        "outcomes": table([_random_outcome(rng) for _ in range(400)]),
        "predictions": table(_make_predictions(rng)),
        "raw_lines": table(_make_raw_lines()),
        "model_versions": table(
            [
                {"model_id": model_id, "stage": stage, "registered_at": START}
                for model_id, stage in enumerate(
                    [
                        "champion",
                        "champion",
                        "challenger",
                        "challenger",
                        None,
                        "challenger",
                    ]
                )
            ]
        ),
        "column_specs": pa.table(
            {
                "column_name": ["age", "job", "loan", "y", "pdays", "Age", "balance"],
                "description": [
                    "Years",
                    None,
                    "Other loan",
                    "Took it",
                    None,
                    "Misspelt",
                    None,
                ],
                "min_allowed": pa.array([18, 0, None, 1, 0, 0, None], pa.int64()),
                "max_allowed": pa.array([60, 0, None, None, 0, 0, 5000], pa.int64()),
                "allowed_values": [
                    ["20", "020"],
                    ["", None, "office"],
                    [],
                    ["0"],
                    None,
                    None,
                    None,
                ],
            }
        ),
    }


def _random_contact(rng: random.Random, shift: int = 0) -> dict:
    return {
        "age": rng.choice([None, 0, *range(20 + shift, 70 + shift)]),
        "job": rng.choice(
            [
                "office",
                rng.choice(_EDGE_CASE_TEXTS),
                f"job {rng.randrange(300) + 9 * shift}",
            ]
        ),
        "marital": rng.choice(["single", "wedded", None]),
        "education": rng.choice(_EDGE_CASE_TEXTS),
        "credit_default": "no",
        "balance": rng.choice(
            [0, rng.randrange(-500, 9000), rng.randrange(-(10**12), 10**12)]
        ),
        "housing": rng.choice(["yes", "no", "no ", None]),
        "loan": rng.choice(["yes", "no"]),
        "contact": rng.choice(["mobile", "landline", f"channel {shift}"]),
        "contact_day": rng.choice([None, 1, 2, 10, 32]),
        "contact_month": None,
        "duration": rng.choice([None, 2**31 - 1, -(2**31), *range(40)]),
        "campaign": 1,
        "pdays": rng.choice([-1, 5]) if shift else None,
        "previous": rng.choice([0, 0, 0, 0, 0, 1, 3]),
        "poutcome": rng.choice(["accepted", "declined"]),
        "y": rng.choice([0, 0, 0, 0, 1, 1, None, 2]),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    day = START + timedelta(days=rng.choice([0, 1, 6, 7, 8, 36, 37, 38, 43, 44]))
    return rng.choice([day, day + timedelta(days=1, microseconds=-1), DST_GAP_TIME])


def _random_id(rng: random.Random) -> int:
    return rng.choice([HOT_ID, rng.randrange(300), rng.randrange(300)])


def _make_deliveries(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id": _random_id(rng),
            "batch_id": rng.choice([1, rng.randrange(2, 6), rng.randrange(6, 90)]),
            "contacted_at": _random_timestamp(rng) if row_index % 30 else None,
            "received_at": _random_timestamp(rng) - timedelta(seconds=row_index),
            **_random_contact(rng, shift=5),
            "note": rng.choice([None, "", "x" * 3000]),
        }
        for row_index in range(600)
    ]
    non_null_features = {
        name: "no" if dtype == "string" else 1 for name, dtype in ROLES.features.items()
    }
    # One duplicate and two nulls in twenty rows put this batch exactly at both rate thresholds.
    boundary_batch = [
        {
            **rows[0],
            **non_null_features,
            "id": 1000 + n,
            "batch_id": 99,
            "duration": max(n, 1),
        }
        | ({"age": None} if n > 17 else {})
        for n in range(20)
    ]
    return rows + boundary_batch + rng.choices(rows, k=60)


def _random_outcome(rng: random.Random) -> dict:
    return {
        "id": _random_id(rng),
        "y": rng.choice([0, 1, 0, 1, None, 2]),
        "reported_at": _random_timestamp(rng),
    }


def _make_predictions(rng: random.Random) -> list[dict]:
    rows = []
    for row_index in range(1500):
        model_id = rng.choice([0, 1, 1, 2, 2, 3, 9])
        label = 0 if model_id == 3 else rng.choice([0, 0, 1, 1, None, 2])
        score = rng.random() * 0.6 + (0.4 if model_id == 2 and label == 1 else 0)
        edge_case_score = rng.choice(
            [0.0, 0.5, 0.5, 1.0, None, math.nan, -1.0, 1.5, math.inf]
        )
        rows.append(
            {
                "id": _random_id(rng),
                "model_id": model_id,
                "scored_at": _random_timestamp(rng) - timedelta(seconds=row_index),
                "y_pred_proba": rng.choice(
                    [score, score, round(score, 1), edge_case_score]
                ),
                "y_true": label,
            }
        )
    return rows + rng.choices(rows, k=100)


def _make_raw_lines() -> list[dict]:
    edge_case_integers = [
        "",
        '""',
        '"5"',
        "007",
        "-0",
        "+5",
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "٥",
        "-",
        2**31,
    ]
    edge_case_strings = [
        '"a,b"',
        '"a""b"',
        '""""',
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        '"' + 'x""' * 9000 + '"',
    ]
    files = {
        "train_1.csv": [
            HEADER,
            *[csv_line(id=n, loan=n % 2 and "yes" or "no") for n in range(60)],
            *[csv_line(age=field) for field in edge_case_integers],
            *[csv_line(job=field) for field in edge_case_strings],
            *[csv_line(balance=field) for field in (2**63 - 1, -(2**63), 2**63)],
            *[
                csv_line(id=""),
                csv_line(y=2),
                csv_line() + ",",
                csv_line()[:-2],
                "",
                HEADER,
            ],
        ],
        "retrain 100%+.csv": [
            '"y",id,age,id,,note',
            "1,2,3,4,,x",
            "0,,3,4,,x",
            '1,5,,"",,',
        ],
        "train_header_only.csv": [HEADER],
        "train_broken_header.csv": ['id,"age', "1,2"],
        "train_empty_header.csv": ["", "1"],
        "train_without_id.csv": ["age,y", "1.5,1"],
        "TRAIN_2.csv": [HEADER, csv_line(housing='"no"', loan="No")],
        "train_3.csv.bak": [HEADER, csv_line(balance=10**18)],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
