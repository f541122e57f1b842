"""Build input datasets for tests. All names, values and malformed lines are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources import inputs
from tillhouse.sources.table import Table

INPUT_TABLES = {
    table.name: table for table in vars(inputs).values() if isinstance(table, Table)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)

# Small enough to check by hand, with a row on either side of every boundary.
TINY_TABLES = {
    "raw_regions": [
        (" Alpha ", 1000, 45000),
        ("Alpha", 1000, 45000),
        ("Beta", 500, 26000),
        ("Gamma", 700, 26000.01),
        ("Void", 0, 30000),
    ],
    "raw_stores": [
        (1, " A-town ", " Alpha ", "2023-12-31"),
        (2, "A-city", "Alpha", "2023-12-30"),
        (3, "B-town", "Beta", "2014-06-15"),
        (4, "G-town", "Gamma", "2024-03-10"),
        (5, "V-town", "Void", "2020-01-01"),
    ],
    "raw_store_days": [
        (1, "2024-12-31", 100, 10),
        (1, "2024-10-02", 600, 30),
        (1, "2024-10-01", 999, 1),
        (2, "2024-12-30", 50, 0),
        (2, "2024-12-31", 300, 10),
        (3, "2024-12-31", 80, 8),
        (3, "2023-12-31", 40, 4),
        (3, "2023-12-30", 70, 7),
        (3, "2014-12-31", 10, 1),
        (4, "2024-12-31", 0, 0),
        (5, "2025-06-30", 500, 5),
    ],
}


def write_input_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all nine input tables, leaving unspecified tables empty."""
    for table_name in INPUT_TABLES:
        append_input_file(folder, table_name, tables.pop(table_name, []))
    assert not tables
    return str(folder)


def append_input_file(
    folder: Path | str, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append a Parquet file to an input table. Dates may be ISO strings and decimals any number."""
    column_types = INPUT_TABLES[table_name].columns
    columns = {
        column: pa.array(
            [_coerce_value(row[index], dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for index, (column, dtype) in enumerate(column_types.items())
    }
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def date_range_ending(end_date: str, n_days: int) -> list[date]:
    return [
        date.fromisoformat(end_date) - timedelta(offset)
        for offset in reversed(range(n_days))
    ]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Generate inputs with every defect type, store and region skew, and a leap-day anchor date."""
    rng = random.Random(7)
    stores = _generate_edge_case_stores(rng)
    return {
        "raw_regions": _VALID_REGIONS + _VALID_REGIONS[:2] + _EDGE_CASE_REGIONS,
        "raw_stores": stores + stores[:4] + [(None, "Nowhere", "Hub", "2020-01-01")],
        "raw_store_days": _generate_edge_case_store_days(rng, stores),
        "region_updates": _REGION_UPDATES,
        "store_updates": _STORE_UPDATES,
        "store_day_updates": _generate_edge_case_updates(rng, stores),
        "region_lines": _number_lines("regions.csv", _REGION_LINES),
        "store_lines": _number_lines("stores.csv", _STORE_LINES),
        "store_day_lines": _number_lines("a.csv", _DAY_LINES)
        + _number_lines("b.csv", _DAY_LINES[:5], 500),
    }


def make_tables_with_ties() -> dict[str, list[tuple]]:
    """Generate low-cardinality inputs that often produce ties in ranks, thresholds and effects."""
    rng = random.Random(1)
    populations = [100, 200, 300]
    incomes = [20000, 30000, 40000, 50000]
    opening_dates = [None, "2024-01-01", "2024-10-15", "2020-01-01", "2030-01-01"]
    regions = [
        (f"R{n}", rng.choice(populations), rng.choice(incomes)) for n in range(14)
    ]
    stores = [
        (n, "Town", f"R{rng.randrange(14)}", rng.choice(opening_dates))
        for n in range(40)
    ]
    store_days = [
        (store_id, day, rng.choice([0, 4000, 8000]), rng.choice([0, 100, 200]))
        for store_id in range(40)
        for day in rng.sample(
            date_range_ending("2024-12-31", 130), rng.choice([1, 2, 4, 8, 30])
        )
    ]
    return {"raw_regions": regions, "raw_stores": stores, "raw_store_days": store_days}


_LARGE_ID_OFFSET = 2**40
_VALID_REGIONS = [
    ("Hub", 9_000_000, 58000.50),
    ("hub", 400_000, 26000),
    ("Hub\t", 1_200_000, 26000.01),
    ("", 2_500_000, 45000),
    ("D'Or", 800_000, 44999.99),
    ("\U0001f3ea Mall", 3_100_000, 19000),
    ("Ａ Wide", 3_100_000, 33000),
    ("No Income", 650_000, 0),
    ("Silent", 70_000, 21000),
    ("One Day", 90_000, 52000),
    ("No Stores", 50_000, 30000),
]
_EDGE_CASE_REGIONS = [
    ("  Hub ", 9_000_000, 58000.50),
    (" hub", None, 26000),
    ("Deserted", 0, 30000),
    ("In Debt", 100, -1),
    (None, 100, 100),
]
_REGION_UPDATES = [
    (9, 1, " Hub", 9_100_000, 58500),
    (2, 4, "Hub", 9_200_000, 44000),
    (3, 4, "Hub", -5, 1),
    (4, 2, "Deserted", 5000, 30000),
    (5, 4, "Annex", 1000, 20000),
    (6, 4, "Annex ", 2000, 21000),
    (6, 4, "Annex ", 2000, 21000),
    (7, 2, None, 1, 1),
    (8, 7, "Aaa", 10, 10),
]
_STORE_UPDATES = [
    (1, 1, _LARGE_ID_OFFSET + 2, " Moved ", " D'Or", None),
    (2, 2, _LARGE_ID_OFFSET + 3, "Too early", "Annex", "2020-01-01"),
    (3, 4, _LARGE_ID_OFFSET + 4, None, "Annex", "2020-01-01"),
    (9, 1, _LARGE_ID_OFFSET + 5, "Older", "hub", "2020-01-01"),
    (4, 2, _LARGE_ID_OFFSET + 5, "Newer", "", "2020-01-01"),
    (5, 2, _LARGE_ID_OFFSET + 5, "Invalid", "Atlantis", "2020-01-01"),
    (6, 2, 77, "Announced late", "Hub", "2024-03-01"),
    (6, 2, 77, "Announced late", "Hub", "2024-03-01"),
    (7, 2, 3, "Repaired", "Deserted", "2019-01-01"),
    (8, 4, None, "No id", "Hub", None),
    (10, 4, _LARGE_ID_OFFSET + 6, "No region", None, None),
]
_REGION_LINES = [
    "region,population,avg_income",
    "North,1.0,5",
    " North , 007 , 10.005",
    "North,8,11",
    "north,-3,-0.005",
    "Most,9223372036854775807,99999999.994",
    "Over,9223372036854775808,1",
    "Over,1,99999999.995",
    "\U0001f3ea" * 255 + ",1,1",
    "x" * 256 + ",1,1",
    '"Quoted, Name",1,1',
    " region,population,avg_income",
    "Blank, ,1",
    "",
    None,
]
_STORE_LINES = [
    "store_id,city,region,opening_date",
    "1,Town,Over,2020-01-01",
    "01, Town ,North,2020-02-29",
    "1,Again,North,2020-01-01",
    "-2,Tab\t,north,0001-01-01",
    "3,Town,North,2021-02-29",
    "3,Town,North,2021-2-3",
    "3,Town,North,0000-01-01",
    "+3,Town,North,2020-01-01",
    "3," + "c" * 256 + ",North,2020-01-01",
    "3,,North,nonsense",
    "3;Town;North;2020-01-01",
    "store_id,city,region,opening_date",
]
_DAY_LINES = [
    "store_id,date,revenue,transactions",
    "1,2025-01-01,-0.005,1",
    "1,2025-01-01,-0.004,-0",
    "001 , 2025-01-01 ,5,5",
    "1,2025-01-02,9999999999.994,2147483647",
    "1,2025-01-03,9999999999.995,1",
    "1,2025-01-03,1,2147483648",
    "1,2025-01-03,1e3,1",
    "1,2025-01-03,.5,1",
    "1,2025-01-03,5.,1",
    "1,2025-01-03,NaN,1",
    "1,2025-01-03,1,1\n",
    "1,2025-01-03,1,١",
    "1,2025-01-03 10:00,1,1",
    "1,2025-01-03," + "0" * 60 + "2.4" + "4" * 60 + ",1",
    "-2,1999-12-31,1,1",
    "3,2025-01-01,1,-1",
    "3,2025-01-01,1,1",
    "3,2025-01-01,1,1",
    ",,,",
    "1,2025-01-04,1,1,",
    None,
]


def _generate_edge_case_stores(rng: random.Random) -> list[tuple]:
    region_names = ["Hub"] * 16 + [name for name, *_ in _VALID_REGIONS[1:8]] * 4
    opening_dates = [
        "2023-02-28",
        "2023-02-27",
        None,
        "2024-01-15",
        "2010-05-05",
        "2023-09-30",
        None,
    ]
    stores = [
        (
            _LARGE_ID_OFFSET + n,
            rng.choice([" Town", "  ", None, "c" * 300]),
            f"{name} ",
            rng.choice(opening_dates),
        )
        for n, name in enumerate(region_names)
    ]
    edge_case_regions = ["Silent", "One Day", "Deserted", "Hub ", "HUB", None]
    return stores + [
        (n, "Town", name, "2019-01-01")
        for n, name in enumerate(edge_case_regions, start=1)
    ]


def _generate_edge_case_store_days(
    rng: random.Random, stores: list[tuple]
) -> list[tuple]:
    aov_by_region = {region: rng.uniform(18, 30) for _, _, region, _ in stores}
    rows = []
    for store_id, _, region, _ in stores[:-6]:
        aov = aov_by_region[region] * rng.uniform(0.9, 1.1)
        traffic = rng.uniform(120, 260)
        skipped_month = rng.randint(1, 30)
        end_date = rng.choice(["2024-02-29"] * 7 + ["2024-01-10"])
        for day in date_range_ending(end_date, 440):
            if day.month != skipped_month and rng.random() < 0.4:
                rows.append(
                    (store_id, day, *_generate_edge_case_measures(rng, aov, traffic))
                )
    rows += [(1, day, 0, 0) for day in date_range_ending("2024-02-29", 5)]
    rows += [
        (2, "2024-02-01", 500, 20),
        (_LARGE_ID_OFFSET, "2022-06-01", Decimal("9999999999.99"), 2**31 - 1),
    ]
    rows += [
        (_LARGE_ID_OFFSET, day, 10, 1)
        for day in ("1970-01-01", "2014-12-31", "2015-01-01", "2031-01-01")
    ]
    rows += [(store_id, "2030-12-31", 10, 1) for store_id in (3, 4, 5, 6, 99)]
    rows += [
        (_LARGE_ID_OFFSET, "2029-01-01", -1, 1),
        (_LARGE_ID_OFFSET, "2028-01-01", 1, None),
    ]
    hot_key_rows = [row for row in rows if row[0] == _LARGE_ID_OFFSET + 1]
    rows += rng.sample(rows, 200) + hot_key_rows * (len(rows) // 2 // len(hot_key_rows))
    rng.shuffle(rows)
    return rows


def _generate_edge_case_measures(
    rng: random.Random, aov: float, traffic: float
) -> tuple:
    transactions = round(traffic * rng.lognormvariate(0, 0.2))
    revenue = transactions * aov * rng.lognormvariate(0, 0.1)
    anomalies = [
        (0, 0),
        (revenue, 0),
        (0, transactions),
        (0.01, 1),
        (10 * revenue, transactions),
        (None, 1),
        (-5, 9),
    ]
    return rng.choice(anomalies) if rng.random() < 0.03 else (revenue, transactions)


def _generate_edge_case_updates(rng: random.Random, stores: list[tuple]) -> list[tuple]:
    store_ids = (
        [store[0] for store in stores]
        + [_LARGE_ID_OFFSET + 1] * 25
        + [77, 77, 77, 99, None]
    )
    days = [
        *date_range_ending("2024-03-06", 14),
        "2023-10-05",
        "2023-11-30",
        "2099-01-01",
        None,
    ]
    rows = []
    for update_id in range(900):
        received_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randint(0, 300)
        )
        measures = (
            (1000, 50)
            if rng.random() < 0.2
            else _generate_edge_case_measures(rng, 24, 200)
        )
        batch_no, store, day = (
            rng.choice([1, 2, 4]),
            rng.choice(store_ids),
            rng.choice(days),
        )
        rows.append((update_id, batch_no, received_at, store, day, *measures))
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows


def _number_lines(
    file_name: str, lines: list[str | None], start_id: int = 0
) -> list[tuple]:
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, start_id)][
        ::-1
    ]


def _coerce_value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(f"{value:.2f}")
    return (
        date.fromisoformat(value)
        if dtype == "date" and isinstance(value, str)
        else value
    )
