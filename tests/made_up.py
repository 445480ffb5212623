"""Test data builders. All cardholders, cards, merchants and corrupted lines are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import clean
from tillwatch.scaling.small import create_local_df
from tillwatch.schema import FEED_SCHEMA, SOURCE_COLUMNS, VERDICT_SCHEMA

SCHEMAS = {
    "card_transactions": FEED_SCHEMA,
    "label_updates": VERDICT_SCHEMA,
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "merchants": "merchant_id bigint, merchant_name string, merch_lat double, merch_long double",
    "state_regions": "state string, state_name string, region string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def _arrow_schema(table: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(","))
    )


def make_transaction(
    at: datetime | str | None = datetime(2024, 3, 2, 12, 0), **overrides
) -> dict:
    """Build a valid, non-fraud feed row with a new id and apply ``overrides``. ``at`` is a datetime or raw timestamp string."""
    is_datetime = isinstance(at, datetime)
    return {
        "txn_id": next(_ids),
        "trans_date_trans_time": at.isoformat(" ") if is_datetime else at,
        "card_id": 1,
        "merchant_id": 1,
        "category": "food",
        "amt": 20.0,
        "first": "First",
        "last": "Last",
        "gender": "F",
        "city": "Town",
        "state": "AA",
        "lat": 30.5,
        "long": -80.5,
        "city_pop": 100,
        "job": "Tester",
        "dob": date(1980, 6, 1),
        "is_fraud": 0,
        "posted_at": at + timedelta(minutes=5) if is_datetime else datetime(2024, 3, 3),
    } | overrides


def make_transactions(num_rows: int, num_frauds: int = 0, **overrides) -> list[dict]:
    """Build ``num_rows`` similar transactions, labeling the first ``num_frauds`` as fraud."""
    return [
        make_transaction(is_fraud=int(index < num_frauds), **overrides)
        for index in range(num_rows)
    ]


def make_label_update(
    txn_id: int, is_fraud: int | None, reported_at: datetime, **overrides
) -> dict:
    row = {
        "update_id": next(_ids),
        "txn_id": txn_id,
        "reported_at": reported_at,
        "is_fraud": is_fraud,
    }
    return row | {"reported_by": "analyst", "note": None} | overrides


def frame(
    spark: SparkSession, rows: Iterable[dict], table: str = "card_transactions"
) -> DataFrame:
    columns = _arrow_schema(table).names
    return create_local_df(
        spark, [tuple(row[name] for name in columns) for row in rows], SCHEMAS[table]
    )


def make_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean(frame(spark, rows))


def write_parquet_file(
    path: Path, rows: Sequence[dict], table: str = "card_transactions"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(table)), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(data_dir / f"{table}.parquet", tables.get(table, ()), table)
    return str(data_dir)


def csv_lines(
    rows: Iterable[dict], header: Sequence[str] = SOURCE_COLUMNS
) -> list[str]:
    """Serialize rows to CSV lines with the given header. Header names are case-insensitive."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [header, *([row.get(name.lower()) for name in header] for row in rows)]
    )
    return buffer.getvalue().splitlines()


def make_edge_case_transactions(num_rows: int = 1500, seed: int = 7) -> list[dict]:
    """Generate a skewed feed with ties, boundary values and nulls.

    One card and one merchant each account for a third of the rows, and one row appears 200 times. Timestamps
    cluster around window boundaries, month ends, a leap day and New York's daylight saving gap in March.
    """
    rng = random.Random(seed)
    base_times = [
        datetime(2023, 12, 31, 23, 30),
        datetime(2024, 2, 29, 22),
        datetime(2024, 3, 10, 2, 15),
    ]
    base_times += [datetime(2024, 3, 31, 23), datetime(2024, 5, 20, 3)]
    offsets = [
        0,
        0,
        1,
        300,
        301,
        1800,
        1801,
        3600,
        3601,
        86400,
        86401,
        48 * 3600,
        720 * 3600,
        720 * 3600 + 1,
    ]
    malformed_times = [
        "31/02/2024 10:15",
        "7/3/2024 2:05",
        "2024",
        "",
        "01/03/2024 24:00",
        " 01/03/2024 10:00",
    ]
    amounts = [
        0.004,
        0.01,
        1.005,
        9.99,
        10.0,
        50.0,
        100.0,
        150.0,
        499.99,
        500.0,
        9999.99,
        10000.0,
        0.0,
        -0.0,
        math.nan,
    ]

    def make_random_row() -> dict:
        txn_time = rng.choice(base_times) + timedelta(
            seconds=rng.choice(offsets) + rng.choice(offsets)
        )
        if rng.random() < 0.3:
            txn_time += timedelta(minutes=rng.randrange(3000))
        row = make_transaction(
            txn_time,
            txn_id=rng.randrange(-(10**12), 10**12),
            card_id=1 if rng.random() < 1 / 3 else rng.randrange(-2, 40),
            merchant_id=0 if rng.random() < 1 / 3 else rng.randrange(60),
            category=rng.choice(
                ["food"] * 9
                + ["fuel"] * 5
                + ["web"] * 5
                + ["Food", "food ", " ", "café", "o'k\\"]
            ),
            amt=(
                rng.choice(amounts)
                if rng.random() < 0.5
                else round(rng.lognormvariate(3.5, 1.2), 2)
            ),
            gender=rng.choice("FFMMXf"),
            city=rng.choice(["Town", "town", "Port", "Hill"]),
            state=rng.choice(["AA"] * 6 + ["BB"] * 4 + ["CC", "DD", "aa", " AA", "??"]),
            lat=rng.choice(
                [999.0, math.nan, 90.0, -0.0, 0.0, -0.2, 30.0, 30.5, 31.2, 35.0]
            ),
            long=rng.choice([180.0, -180.0, -80.0, -80.4, -80.6, -79.4]),
            city_pop=rng.choice([0, 100, 2500, 2**31 - 1]),
            job=rng.choice(["Clerk, canal", 'Says "hi"', "Grower", "", "x" * 2000]),
            dob=rng.choice(
                [
                    date(2004, 2, 29),
                    date(1984, 3, 1),
                    date(1994, 3, 10),
                    date(2090, 1, 1),
                ]
            ),
            posted_at=txn_time
            + timedelta(
                seconds=rng.choice([60, 60, 60, 86400, 86401, 20 * 86400, -5 * 86400])
            ),
        )
        row["is_fraud"] = rng.choices(
            [0, 1, 2], [80, 90 if row["state"] == "CC" else 12, 1]
        )[0]
        if rng.random() < 0.04:
            row["trans_date_trans_time"] = rng.choice(malformed_times)
        elif txn_time.second == 0 and rng.random() < 0.8:
            row["trans_date_trans_time"] = f"{txn_time:%d/%m/%Y %H:%M}"
        nullable_columns = [name for name in row if name not in ("txn_id", "posted_at")]
        return row | {name: None for name in nullable_columns if rng.random() < 0.02}

    feed = [make_random_row() for _ in range(num_rows)]
    feed += [
        make_transaction(base_times[2], txn_id=10**13 + index, amt=7.0, merchant_id=0)
        for index in range(num_rows // 25)
    ]
    feed += (
        rng.sample(feed, num_rows // 20)
        + [make_transaction(base_times[1], txn_id=-(10**13), is_fraud=1)] * 200
    )
    rng.shuffle(feed)
    return feed


def make_edge_case_label_updates(feed: Sequence[dict], seed: int = 7) -> list[dict]:
    """Generate label updates that are duplicated, tied, conflicting, undecided, early, late or orphaned."""
    rng = random.Random(seed)
    delays = [
        -86400,
        -60,
        0,
        3600,
        30 * 86400,
        31 * 86400,
        60 * 86400 - 60,
        60 * 86400 - 59,
    ]
    rows_to_update = rng.choices(feed[:150], k=300) + [feed[0]] * 100
    updates = [
        make_label_update(
            row["txn_id"] if rng.random() < 0.95 else rng.randrange(1000),
            rng.choice([0, 1, 1, None]),
            row["posted_at"] + timedelta(seconds=rng.choice(delays)),
            update_id=rng.randrange(10**12),
            reported_by=rng.choice(
                ["analyst", " Analyst", "chargeback", "cardholder", None]
            ),
        )
        for row in rows_to_update
    ]
    return updates + rng.sample(updates, 30)


def _make_edge_case_exports(feed: Sequence[dict]) -> list[dict]:
    rng = random.Random(3)
    raw_numbers = [
        "$12.50",
        "12,50",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        " 12.5 ",
        "1.0",
        "+1e0",
        ".5",
        "5.",
        "3e10",
    ]
    rows = [
        row
        | {
            name: rng.choice(raw_numbers)
            for name in ("amt", "lat", "city_pop", "is_fraud")
            if rng.random() < 0.1
        }
        for row in feed[:900]
    ]
    standard_header = ["", "txn_id", *SOURCE_COLUMNS]
    base_lines = csv_lines(rows[:500], standard_header)
    base_lines += [
        "",
        " ",
        base_lines[0],
        base_lines[1],
        base_lines[2] + ",extra,fields",
        base_lines[3].rpartition(",")[0],
    ]
    optional_columns = [
        name
        for name in SOURCE_COLUMNS
        if name not in ("is_fraud", "amt", "state", "category")
    ]
    reordered_lines = csv_lines(
        rows[500:],
        ["IS_FRAUD", "Amt", "STATE", "CATEGORY", *optional_columns, "memo, long"],
    )
    reordered_lines += ["1,25.5,AA,food", "0,3,AA"]
    files = {
        1: base_lines,
        -2: reordered_lines,
        3: csv_lines(rows[:20], SOURCE_COLUMNS[:-1]),
        4: csv_lines(rows[:20], [*SOURCE_COLUMNS, "AMT"]),
        5: csv_lines([], standard_header),
        6: ["", *csv_lines(rows[:5])],
        7: [None, *csv_lines(rows[:5])],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ][::-1]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    feed = make_edge_case_transactions()
    merchants = [
        {
            "merchant_id": merchant_id,
            "merchant_name": rng.choice(["Shop", "shop ", "商店", None]),
            "merch_lat": (
                30.0
                if merchant_id == 0
                else rng.choice([30.0, 30.3, 35.0, -30.0, None, math.nan, 91.0])
            ),
            "merch_long": rng.choice([-80.0, -80.5, 100.0]),
        }
        for merchant_id in range(50)
    ]
    regions = [("AA", "East"), ("BB", "East"), ("CC", "West"), ("ZZ", "North")]
    return {
        "card_transactions": feed,
        "label_updates": make_edge_case_label_updates(feed),
        "export_lines": _make_edge_case_exports(feed),
        "merchants": merchants,
        "state_regions": [
            {"state": state, "state_name": state, "region": region}
            for state, region in regions
        ],
    }
