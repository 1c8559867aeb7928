"""Synthetic test data, including deliberately malformed CSV lines and JSON payloads."""

import json
import os
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from delaylab import schemas
from delaylab.schemas import (
    CSV_SCHEMA,
    DOCUMENT_COLUMNS,
    REPORT_MESSAGE_SCHEMA,
    column_name,
)

CSV_HEADER = ",".join(CSV_SCHEMA.names)
BASE_TIMESTAMP = datetime(2022, 12, 29, 12, tzinfo=timezone.utc)
MAX_INT = 2**31 - 1

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_REPORT_SCHEMA = pa.schema(
    [f.with_name(column_name(f.name)) for f in to_arrow_schema(CSV_SCHEMA)]
)
_CASE_FIELDS = {
    "case_id": pa.int64(),
    "model_name": pa.string(),
    "scored_at": _TIMESTAMP_TYPE,
    "origin_airport": pa.string(),
    "carrier_flight_id": pa.string(),
    "prediction": pa.float64(),
}
SCHEMAS = {
    "delay_stats": _REPORT_SCHEMA,
    "csv_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
    "topic_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "topic_partition": pa.int32(),
            "published_at": _TIMESTAMP_TYPE,
            "payload": pa.binary(),
        }
    ),
    "history_docs": pa.schema(
        [("doc_id", pa.string()), *map(_REPORT_SCHEMA.field, DOCUMENT_COLUMNS)]
    ),
    "class_scores": pa.schema(
        _CASE_FIELDS | {"is_delayed": pa.int32(), "probability": pa.float64()}
    ),
    "minute_scores": pa.schema(_CASE_FIELDS | {"delay_minutes_target": pa.float64()}),
}


def report(
    record_id=1,
    airport="AAA",
    name="Town, ST: Field",
    label="2020/01",
    month=1,
    carriers="Air A,Air B",
    flights=100,
    cancelled=2,
    minutes=2000,
    nas=500,
    carrier=800,
) -> dict:
    """Build a ``delay_stats`` row."""
    values = (record_id, airport, name, label, month, carriers)
    return dict(
        zip(_REPORT_SCHEMA.names, (*values, flights, cancelled, minutes, nas, carrier))
    )


def payload(**overrides) -> bytes:
    """Build the JSON payload for a :func:`report`."""
    return as_json(report(**overrides)).encode()


def make_message(
    message_id: int, body: bytes | str | None, published_at: datetime = BASE_TIMESTAMP
) -> dict:
    """Build a ``topic_messages`` row."""
    return {
        "message_id": message_id,
        "topic_partition": message_id % 3,
        "published_at": published_at,
        "payload": body.encode() if isinstance(body, str) else body,
    }


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def append_rows(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), path / f"{uuid4()}.parquet"
    )


def backdate_latest_file(directory: Path | str, days: int) -> None:
    """Backdate the latest file in a directory to simulate a file moved in with its original mtime."""
    latest_file = max(
        Path(directory).iterdir(), key=lambda file: file.stat().st_mtime_ns
    )
    backdated_mtime = latest_file.stat().st_mtime - timedelta(days=days).total_seconds()
    os.utime(latest_file, (backdated_mtime, backdated_mtime))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write each table as up to three files and return ``data_dir``. Omitted tables are empty."""
    for table in SCHEMAS:
        table_rows = rows.get(table, [])
        for part in range(3 if table_rows else 1):
            append_rows(data_dir, table, table_rows[part::3])
    return str(data_dir)


def write_csv(directory: Path, rows: Iterable[Mapping]) -> str:
    """Write reports to a new CSV file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    text = "\n".join([CSV_HEADER, *map(as_csv, rows)]) + "\n"
    (directory / f"{uuid4()}.csv").write_text(text, encoding="utf-8")
    return str(directory)


def make_training_reports(seed: int = 3, prefix: str = "A") -> list[dict]:
    """Generate six years of reports for twenty airports, with learnable patterns and edge cases.

    Each airport has its own flight volume and baseline delay. Delays are higher in summer and for
    some carrier lists, and cancellations increase with delay.
    """
    rng = random.Random(seed)
    rows = []
    for airport_idx, year, month in product(range(20), range(2015, 2021), range(1, 13)):
        carriers = rng.randrange(4)
        summer_effect = 4 * (month in (6, 7, 8))
        delay = max(
            5 + 0.7 * airport_idx + 1.5 * carriers + summer_effect + rng.gauss(0, 2), 0
        )
        flights = round((2400 - 115 * airport_idx) * rng.uniform(0.95, 1.05))
        minutes = round(delay * flights)
        row = {
            "airport": f"{prefix}{airport_idx:02d}",
            "label": f"{year}/{month:02d}",
            "month": month,
            "carriers": f"Air {carriers},Jet {airport_idx % 3}",
            "flights": flights,
            "cancelled": round(minutes * rng.uniform(0.0008, 0.0012)),
            "minutes": minutes,
            "nas": round(minutes * rng.uniform(0.1, 0.4)),
            "carrier": round(minutes * rng.uniform(0.2, 0.5)),
        }
        if rng.random() > airport_idx / 80:
            rows.append(row)
    edge_cases = [
        {"flights": 0},
        {"minutes": None},
        {"minutes": -5},
        {"month": 13},
        {"label": ""},
    ]
    edge_cases += [
        {"airport": None},
        {"airport": ""},
        {"carriers": None},
        {"flights": None},
        {},
    ]
    edge_cases += [{"airport": f"Once {i}"} for i in range(10)]
    rows += [rng.choice(rows) | overrides for overrides in edge_cases]
    return [report(record_id, **row) for record_id, row in enumerate(rows)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables from small pools of edge-case values to force ties, duplicates and nulls."""
    rng = random.Random(7)
    reports = _make_edge_case_reports(rng, 700)
    documents = [*rng.sample(reports, 120), *_make_edge_case_reports(rng, 80), {}, {}]
    bodies = [
        *map(as_json, [*_make_edge_case_reports(rng, 250), *documents[:40]]),
        *_MALFORMED_PAYLOADS,
    ] * 2
    lines = [*map(as_csv, _make_edge_case_reports(rng, 200)), *_MALFORMED_LINES]
    file_names = [rng.choice(["a.csv", "b.csv", "B.csv"]) for _ in lines]
    file_lines = [
        *zip(file_names, lines),
        ("only_header.csv", CSV_HEADER),
        ("tidy.csv", as_csv(report())),
    ]
    return {
        "delay_stats": reports,
        "csv_lines": [
            {"line_id": i, "file_name": name, "line_text": line}
            for i, (name, line) in enumerate(file_lines)
        ],
        "topic_messages": [
            make_message(i, body, _random_timestamp(rng))
            for i, body in enumerate(bodies)
        ],
        "history_docs": [
            row | {"doc_id": f"{rng.getrandbits(96):024x}"} for row in documents * 2
        ],
        "class_scores": _make_edge_case_scores(
            rng,
            is_delayed=[0, 0, 0, 1, 1, 2, None],
            prediction=[0.0, 0.0, 1.0, 1.0, -0.0, 0.5, float("nan"), None],
            probability=[
                0.0,
                0.05,
                0.15,
                0.3,
                0.1 + 0.2,
                0.35,
                0.7,
                1.0,
                1.5,
                float("nan"),
                None,
            ],
        ),
        "minute_scores": _make_edge_case_scores(
            rng,
            delay_minutes_target=[0.0, 10.0, 20.0, -5.0, 1e6, float("inf"), None],
            prediction=[0.0, 10.0, 15.0, 30.0, float("-inf"), float("nan"), None],
        ),
    }


_MALFORMED_LINES = [
    CSV_HEADER,
    CSV_HEADER + ",",
    "",
    "   ",
    "\t",
    "end of page 3",
    ",,,,,,,,,,",
    '"","",""',
    "#1,AAA",
    '1,AAA,"never closed, 2020/01,1',
    '2,AAA,"',
    '3,AAA,"ends in a comma,"',
    '4, AAA ,"say ""hi""",2020/01,"1","back\\slash\\",+7,-0,007,1,2',
    "5,AAA,x,2020/01,1,c,n/a,-,12.0, 3,1e3",
    "6,AAA,x,2020/01,1,c,2147483648,-2147483648,2147483647,١٢,.5",
    "9223372036854775808,AAA,x,2020/01,1,c,1,2,3,4,5",
    "7,AAA,x,2020/01,1,c,1,2,3,4,5,surplus",
    '8,A\uffffA,"\x00,\uffff",2020/01,1,\ue000b,1,2,3,4,5',
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"12",
    b"\x01\xff\xfe",
    b'{"Airport_Code":"\xff"}',
    '{"Airport_Code":"AAA"',
    '{"Airport_Code":"AAA"} trailing',
    '{"Airport_Code":"AAA"},{"Airport_Code":"BBB"}',
    '{"Airport_Code":"AAA"},null]}',
    '{"Airport_Code":"A"},{"Airport_Code":"B"}]}',
    '{"Airport_Code":"AAA"},null],"x":[1',
    'null],"items":[null,{"Airport_Code":"AAA"}',
    '[{"Airport_Code":"AAA"}]',
    "{'Airport_Code':'AAA'}",
    '{"Airport_Code":null}',
    '{"Airport.Code":"AAA","Statistics.Minutes Delayed.Total":"+12"}',
    '{"airport_code":"AAA","AIRPORT CODE":"BBB","TIME.MONTH":3000000000}',
    '{"Airport_Code":"AAA","Airport_Code":"BBB","Time_Label":202001,"Airport_Name":true}',
    '{"Airport_Code":"AAA","Statistics_Flights_Total":1,"Statistics_Flights_Total":"2"}',
    '{"Airport_Code":"AAA","Statistics_Flights_Total":1.5,"Statistics_Flights_Total":2}',
    '{"Statistics_Flights_Total":12.0,"Statistics_Minutes_Delayed_Total":2147483648}',
    '{"Statistics_Flights_Total":[1],"Time_Label":"2020/01","Airport_Name":{"a": [1, "b"]}}',
    '{"Sender":{"Airport_Code":"AAA"},"Tags":[],"":"{","say \\"hi\\"":"12"}',
    '\n{\n "\\u0041irport_Code" : "\\u00c4AA" ,\t"Time_Label":""\n}\n',
]


def _make_edge_case_reports(rng: random.Random, count: int) -> list[dict]:
    labels = [
        f"{year}/{month:02d}" for year in (2018, 2019, 2021) for month in range(1, 13)
    ]
    labels += ["2019-03", "3/2019", "2019/13", "2019/01\n", "٢٠١٩/01", "", None]
    pools = {
        "airport": ["HUB"] * 6
        + ["AAA", "AAA", "aaa", " AAA", "", "ÄÖ", "Ａ", "😀", None],
        "name": ["Town, ST: Field", 'Town, ST: "Old" Field', "", None],
        "label": labels,
        "month": [1, 1, 2, 2, 7, 12, 0, 13, None],
        "carriers": ["A,B", "A,B", "B,A", " A , B,,A", "a", "É,É", "\tA", "", None],
        "flights": [1, 10, 10, 20, 40, 100, 0, -5, MAX_INT, None],
        "cancelled": [0, 0, 1, 1, 3, 50, -1, None],
        "minutes": [0, 150, 151, 300, 600, 900, 1500, -30, MAX_INT, None],
        "nas": [0, 10, 20, 30, 70, 100, MAX_INT, None],
        "carrier": [0, 5, 20, 30, 80, -1, MAX_INT, None],
    }
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    rows += [row | {"airport": f"ONCE{i}"} for i, row in enumerate(rows[: count // 20])]
    rows += [
        row | {"carriers": f"Once {i}"} for i, row in enumerate(rows[: count // 20])
    ]
    rows += rng.choices(rows[:20], k=count // 10)
    ids = rng.sample(range(-100, 2**33), len(rows))
    return [report(record_id, **row) for record_id, row in zip(ids, rows)]


def _make_edge_case_scores(rng: random.Random, **pools: list) -> list[dict]:
    pools |= {
        "origin_airport": ["HUB", "HUB", "hub", None],
        "carrier_flight_id": ["A,B", "", None],
    }
    cases = [
        {"case_id": case_id, "model_name": model, "scored_at": _random_timestamp(rng)}
        for model in ("m", "M", "é", "", "😀")
        for case_id in rng.sample(range(-5, 90), 70)
    ]
    rows = [
        case | {name: rng.choice(pool) for name, pool in pools.items()}
        for case in cases
    ]
    single_class = {name: pool[0] for name, pool in pools.items()}
    degenerate_rows = [
        cases[0] | {"model_name": "unusable"},
        cases[0] | single_class | {"model_name": "one"},
    ]
    return rows + degenerate_rows + rng.choices(rows, k=60)


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        hours=12 * rng.randrange(-90, 90), microseconds=-rng.randrange(2)
    )


def as_json(row: Mapping) -> str:
    pairs = ((key, row[column_name(key)]) for key in REPORT_MESSAGE_SCHEMA.names)
    fields = {
        k: v for k, v in pairs if v is not None and column_name(k) != schemas.RECORD_ID
    }
    return json.dumps(fields, ensure_ascii=False)


def as_csv(row: Mapping) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(map(format_field, row.values()))
