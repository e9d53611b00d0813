"""Synthetic test data. Many of the string values are deliberately malformed."""

import csv
import io
import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokeflow.schemas import DELIVERY_HEADER, TRIP_TYPES

HEADER = ",".join(DELIVERY_HEADER)
REVERSED_HEADER = ",".join(reversed(DELIVERY_HEADER))
BYTE_ORDER_MARK = "\ufeff"
LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_TIMESTAMP_TYPE = pa.timestamp("us")
_TRIP_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in TRIP_TYPES.items()]
_RAW_COLUMNS = [*(name.replace("_", "") for name in TRIP_TYPES), "remarks", "promocode"]
SCHEMAS = {
    "trips": pa.schema(_TRIP_FIELDS),
    "trip_arrivals": pa.schema(
        [("arrival_id", pa.int64()), ("received_at", _TIMESTAMP_TYPE), *_TRIP_FIELDS]
    ),
    "raw_trips": pa.schema(
        {"source_file": pa.string(), "landed_at": _TIMESTAMP_TYPE}
        | dict.fromkeys(_RAW_COLUMNS, pa.string())
    ),
    "landing_lines": pa.schema(
        {
            "file_path": pa.string(),
            "line_no": pa.int64(),
            "landed_at": _TIMESTAMP_TYPE,
            "line_text": pa.string(),
        }
    ),
}
SCHEMAS["upload_lines"] = SCHEMAS["landing_lines"]


def make_trip(**overrides) -> dict:
    """Return a valid ten-minute, 1.112 km trip with optional field overrides."""
    return {
        "tripduration": 600,
        "starttime": "2019-06-01 08:00:00",
        "stoptime": "2019-06-01 08:10:00",
        "start_station_id": 1,
        "start_station_name": "A",
        "start_station_latitude": 40.70,
        "start_station_longitude": -74.0,
        "end_station_id": 2,
        "end_station_name": "B",
        "end_station_latitude": 40.71,
        "end_station_longitude": -74.0,
        "bikeid": 7,
        "usertype": "Subscriber",
        "birth_year": 1985,
        "gender": 1,
    } | overrides


def make_arrival(
    arrival_id: int, received_at: str = "2019-06-01 08:15:00", **overrides
) -> dict:
    return make_trip(**overrides) | {
        "arrival_id": arrival_id,
        "received_at": datetime.fromisoformat(received_at),
    }


def csv_line(cells, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def make_trip_line(**overrides) -> str:
    """Return a trip serialized as a CSV line."""
    return csv_line(make_trip(**overrides).values())


def write_delivery_file(
    folder: Path, name: str, *lines: str, line_end: str = "\n", days_old: int = 0
) -> None:
    """Write a delivery file. ``days_old`` backdates it to simulate a copy that preserves its mtime."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    mtime = path.stat().st_mtime - days_old * 86_400
    os.utime(path, (mtime, mtime))


def make_archive_rows(
    path: str, *lines: str, landed_at: str = "2021-07-01 12:00:00", step: int = 1
) -> list[dict]:
    """Return the line archive rows for a file, one per line."""
    landed_ts = datetime.fromisoformat(landed_at)
    return [
        {
            "file_path": path,
            "line_no": step * index,
            "landed_at": landed_ts,
            "line_text": line,
        }
        for index, line in enumerate(lines, start=1)
    ]


def make_df(spark: SparkSession, rows: list[dict], table: str = "trips") -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table]), _ddl(table)
    )


def _ddl(table: str) -> str:
    spark_types = {_TIMESTAMP_TYPE: "timestamp_ntz"} | {
        arrow: dtype for dtype, arrow in _ARROW_TYPES.items()
    }
    return ", ".join(
        f"{field.name} {spark_types[field.type]}" for field in SCHEMAS[table]
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "  ",
    "soon",
    "2019",
    "2019-1-5 08:00:00",
    "2019-02-30 08:00:00",
    "2019-06-01",
    "2019-06-01 24:00:00",
    "2019-06-01 08:00:60",
    "2019-06-01 8:00:00",
    "2019-06-01x08:00:00",
    "0000-01-01 00:00:00",
    "+2019-06-01 08:00:00",
    "\t2019-06-01 08:00:00",
    " 2019-06-01 08:00:00 ",
    "2019-12-31T23:30:00-03:00",
    "2019-12-31T23:30:00.5Z",
    "2019-06-01 08:00:00.1234567",
    "2019-06-01 08:00:00\n",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "２０１９-06-01 08:00:00",
    "2/1/2019 7:05",
    "11/30/2018 06:18:44",
    "2/30/2019 7:05",
    "13/1/2019 7:05",
    "2/1/2019 24:05",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    "418",
    "NULL",
    "Café",
    "Café",
    "CAFÉ",
    " café  ",
    "Cafe",
    'Pier "9", North',
    "Ａ",
    "\U0001f6b2",
    "Dock 1",
    "Dock  1",
    "back\\slash",
    "#1",
    "x" * 5_000,
]
_EDGE_CASE_COORDINATES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    90.0,
    -180.0,
    441.6,
    1e300,
]
_EDGE_CASE_INTEGERS = [None, 0, -5, 1, 2**32, LONG_MAX, LONG_MIN]
_EDGE_CASE_CELLS = [
    None,
    " ",
    "\\N",
    "NULL",
    "NaN",
    "nan",
    " 12 ",
    "\t12",
    "12\r",
    "+7",
    "007",
    "-0",
    "1985.0",
    "1.",
    "12:30",
    "-",
    "1e",
    "--1",
    ".5",
    "1e3",
    "-0.0",
    "412 s",
    "3,5",
    "1d",
    "0x1p3",
    "Infinity",
    "١٢",
    "9" * 18,
    str(LONG_MAX),
    "9" * 23,
]
_EDGE_CASE_VALUES = {
    "tripduration": [None, 0, -5, 59, 60, 86_400, 86_401, 2**32, LONG_MAX],
    "starttime": _EDGE_CASE_TIMESTAMPS,
    "stoptime": _EDGE_CASE_TIMESTAMPS,
    "usertype": [None, "", "customer", "Customer "],
    "string": _EDGE_CASE_NAMES,
    "double": _EDGE_CASE_COORDINATES,
    "bigint": _EDGE_CASE_INTEGERS,
}


def _make_station_fields(prefix: str, station_id: int) -> dict:
    return {
        f"{prefix}_station_id": station_id,
        f"{prefix}_station_name": f"Dock {station_id}",
        f"{prefix}_station_latitude": 40.7 + 0.0007 * station_id**1.5,
        f"{prefix}_station_longitude": -74.0 + 0.003 * (station_id % 3),
    }


def make_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate trip sequences with bike and station skew, duplicates, and edge cases in a third of rows."""
    rows, last_stop_by_bike = [], {}
    for _ in range(count):
        bike_id = rng.choice([1, 1, 2, 3, 4, 5])
        start_station, last_stop_time = last_stop_by_bike.get(
            bike_id, (1, datetime(2018, 12, 20))
        )
        start_station = start_station if rng.random() < 0.8 else rng.randint(1, 8)
        start_time = last_stop_time + timedelta(
            seconds=rng.choice([-900, 0, 30, 120, 121, 4_000, 700_000])
        )
        seconds = rng.choice([0, 200, 600, 600, 640, 700, 900, 3_600, 200_000])
        seconds += rng.randint(0, 1) * 7
        end_station = rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6])
        stop_time = start_time + timedelta(seconds=seconds)
        last_stop_by_bike[bike_id] = end_station, stop_time
        row = make_trip(
            tripduration=seconds,
            starttime=str(start_time),
            stoptime=str(stop_time),
            bikeid=bike_id,
        )
        row |= _make_station_fields("start", start_station) | _make_station_fields(
            "end", end_station
        )
        row["usertype"] = rng.choice(["Customer", "Subscriber"])
        row["birth_year"] = rng.randint(1915, 2012)
        while rng.random() < 0.33:
            name = rng.choice(list(TRIP_TYPES))
            row[name] = rng.choice(
                _EDGE_CASE_VALUES.get(name) or _EDGE_CASE_VALUES[TRIP_TYPES[name]]
            )
        rows.append(row)
    rows += [
        make_trip(starttime=timestamp, stoptime=timestamp)
        for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    for index, name in enumerate(_EDGE_CASE_NAMES):
        rows.append(
            make_trip(start_station_id=20 + index // 2, start_station_name=name)
        )
    duplicates = rng.sample(rows, count // 10) + rows[:1] * (count // 3)
    rows += [dict.fromkeys(TRIP_TYPES)] * 2 + duplicates
    rng.shuffle(rows)
    return rows


def _make_edge_case_arrivals(
    rng: random.Random, archived_trips: list[dict]
) -> list[dict]:
    rows = make_edge_case_trips(rng, 200) + rng.sample(archived_trips, 60)
    corrections = (
        {"tripduration": 1},
        {"start_station_name": "Moved"},
        {"tripduration": None},
    )
    rows += [row | rng.choice(corrections) for row in rng.sample(rows, 80)]

    def make_received_at(row: dict) -> datetime:
        if rng.random() < 0.5 or row["starttime"] in _EDGE_CASE_TIMESTAMPS:
            return datetime(2020, rng.choice([1, 3, 5, 6]), 1, rng.choice([0, 3]))
        hours = rng.choice([-1, 0, 1, 24, 48])
        micros = rng.choice([0, 0, 1])
        return datetime.fromisoformat(row["starttime"]) + timedelta(
            hours=hours, microseconds=micros
        )

    arrival_ids = rng.sample(range(10_000), len(rows))
    return [
        row | {"arrival_id": n, "received_at": make_received_at(row)}
        for n, row in zip(arrival_ids, rows)
    ]


def _make_edge_case_cells(rng: random.Random, row: dict) -> list[str | None]:
    cells = [None if value is None else str(value) for value in row.values()]
    while rng.random() < 0.4:
        cells[rng.randrange(len(cells) - 1)] = rng.choice(_EDGE_CASE_CELLS)
    return cells


def _make_edge_case_raw_trips(rng: random.Random) -> list[dict]:
    landing_times = [datetime(2020, 8, 1), datetime(2021, 1, 1), datetime(2021, 4, 1)]
    rows = []
    for row in make_edge_case_trips(rng, 300):
        file_index = rng.randrange(3)
        values = [
            *_make_edge_case_cells(rng, row),
            rng.choice([None, "", "flat tyre"]),
            None,
        ]
        cells = dict(zip(_RAW_COLUMNS, values, strict=True))
        null_overrides = {"birthyear": None, "gender": None} if file_index == 2 else {}
        metadata = {
            "source_file": f"{file_index}.csv",
            "landed_at": landing_times[file_index],
        }
        rows.append(metadata | cells | null_overrides)
    return rows


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    def make_body(num_columns: int = 15, quote_all: bool = False) -> list[str]:
        rows = [
            [*_make_edge_case_cells(rng, row), "spare"][:num_columns]
            for row in make_edge_case_trips(rng, 12)
        ]
        unescaped_quote = make_trip_line(usertype="x").replace("x", 'a"b')
        malformed = [
            make_trip_line() + ",,",
            make_trip_line()[:30],
            make_trip_line()[:-1] + '"1',
            unescaped_quote,
        ]
        lines = [
            csv_line(cells, quote_all).replace("\n", "") for cells in rows
        ] + malformed
        lines += [
            "",
            "  ",
            "," * 14,
            HEADER,
            csv_line(DELIVERY_HEADER, True),
            '"1"2' + make_trip_line()[3:],
        ]
        rng.shuffle(lines)
        return lines

    base_lines = [HEADER, *make_body()]
    late_ts = "2022-01-01 00:00:00"
    quoted_header = csv_line(DELIVERY_HEADER, quote_all=True)
    special_char_path = "data/_hidden/.é 100%+a=b:[c]*~1.csv.gz"
    files = [
        make_archive_rows("data/2021/plain.csv", *base_lines),
        make_archive_rows(
            "data/resent/plain.csv", *base_lines, landed_at=late_ts, step=3
        ),
        make_archive_rows("data/a same time.csv", *base_lines),
        make_archive_rows("data/other order.csv", HEADER, *reversed(base_lines[1:])),
        make_archive_rows(
            "data/quoted.csv",
            quoted_header,
            *make_body(quote_all=True),
            landed_at=late_ts,
        ),
        make_archive_rows(
            special_char_path, HEADER, *make_body(), landed_at="2021-07-01 03:00"
        ),
        make_archive_rows(
            "data/../up.csv", HEADER, *make_body(), landed_at="2021-07-01 02:59:59.999"
        ),
        make_archive_rows(
            "data/retitled.csv", HEADER.title().replace(" ", "_"), *make_body()
        ),
        make_archive_rows(
            "data/reversed.csv",
            ",".join(reversed(DELIVERY_HEADER)),
            *make_body(),
            landed_at=late_ts,
        ),
        make_archive_rows(
            "data/narrow.csv", ",".join(DELIVERY_HEADER[:13]), *make_body(13)
        ),
        make_archive_rows("data/wide.csv", HEADER + ",Bike ID", *make_body(16)),
        make_archive_rows("data/one column.csv", "gender", "1", "", '"gender"', "2,2"),
        make_archive_rows("data/blank first.csv", "", *base_lines),
        make_archive_rows("data/broken header.csv", '"' + HEADER, make_trip_line()),
        make_archive_rows("data/unrelated.csv", "a,b", "1,2"),
        make_archive_rows("data/header only.csv", HEADER),
        make_archive_rows(
            "data/marked.csv",
            BYTE_ORDER_MARK + HEADER,
            *make_body(),
            BYTE_ORDER_MARK + HEADER,
        ),
        make_archive_rows(
            "data/returns.csv", *(line + "\r" for line in [HEADER, *make_body()])
        ),
        make_archive_rows("staging/data/plain.csv", *base_lines),
        make_archive_rows("database/notes.log", "upload started", "upload\ndone"),
    ]
    rows = [row for file_rows in files for row in file_rows]
    rng.shuffle(rows)
    return rows


def _make_edge_case_uploads() -> list[dict]:
    """Generate file re-upload scenarios, both within one run's window and across runs."""
    upload_times = ["2022-08-01", "2022-10-31 23:59:59", "2022-11-01", "2023-03-01"]
    line1 = make_trip_line(bikeid=1)
    line2 = make_trip_line(bikeid=2)
    bom_header = BYTE_ORDER_MARK + HEADER + "\r"
    uploads_by_path = {
        "data/settled.csv": {0: [HEADER, line1, line1]},
        "data/same size.csv": {0: [HEADER, line1], 2: [HEADER, line2]},
        "data/completed.csv": {
            0: [HEADER, line1[:20]],
            1: [HEADER, line1],
            3: [HEADER, line1, line2],
        },
        "data/unchanged.csv": {1: [HEADER, line1], 3: [HEADER, line1]},
        "data/emptied.csv": {0: [HEADER, line1], 2: [HEADER]},
        "data/spoilt.csv": {0: [HEADER, line1], 3: [REVERSED_HEADER, line1]},
        "data/_put right~1.gz": {
            0: [REVERSED_HEADER, line1],
            2: [bom_header, line2 + "\r", HEADER],
        },
        "staging/ignored.csv": {2: [HEADER, line1]},
    }
    return [
        row
        for path, uploads in uploads_by_path.items()
        for time_index, lines in uploads.items()
        for row in make_archive_rows(path, *lines, landed_at=upload_times[time_index])
    ]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write a small dataset with edge cases in every table and return its path."""
    rng = random.Random(seed)
    archived_trips = make_edge_case_trips(rng, 900)
    return write_data_folder(
        folder,
        trips=archived_trips,
        trip_arrivals=_make_edge_case_arrivals(rng, archived_trips),
        raw_trips=_make_edge_case_raw_trips(rng),
        landing_lines=_make_edge_case_lines(rng),
        upload_lines=_make_edge_case_uploads(),
    )


def _make_city_trip(rng: random.Random, day: datetime, start_station: int) -> dict:
    """Generate a trip, usually to a nearby station during the start station's peak hour.

    Customers ride more slowly than subscribers and have a null birth year.
    """
    end_station = (start_station + rng.choice([1, 1, 2, 3, rng.randrange(24)])) % 24
    is_customer = rng.random() < 0.2
    hour = (8, 13, 18)[start_station % 3] if rng.random() < 0.7 else rng.randrange(24)
    start_time = day + timedelta(hours=hour, seconds=rng.randrange(3_600))
    row = make_trip(
        starttime=str(start_time),
        bikeid=rng.randrange(50),
        birth_year=rng.randint(1950, 2000),
    )
    row |= _make_station_fields("start", start_station) | _make_station_fields(
        "end", end_station
    )
    distance_km = 0.3 + 111 * abs(
        row["start_station_latitude"] - row["end_station_latitude"]
    )
    seconds = int(
        distance_km * (450 if is_customer else 300) * rng.lognormvariate(0, 0.15)
    )
    row |= {
        "tripduration": seconds,
        "stoptime": str(start_time + timedelta(seconds=seconds)),
    }
    return row | ({"usertype": "Customer", "birth_year": None} if is_customer else {})


def write_city_dataset(folder: Path, seed: int = 7) -> str:
    """Write two years of trips and the next quarter's arrivals, both with learnable patterns and edge cases."""
    rng, archived_trips, new_trips = random.Random(seed), [], []
    for offset in range(820):
        day = datetime(2018, 1, 1) + timedelta(days=offset)
        trip_probability = (0.3 if 4 <= day.month <= 9 else 0.15) * (
            0.5 if day.weekday() >= 5 else 1
        )
        trips = [
            _make_city_trip(rng, day, station)
            for station in range(24)
            if rng.random() < trip_probability
        ]
        (archived_trips if day.year < 2020 else new_trips).extend(trips)
    new_trips += make_edge_case_trips(rng, 10)
    arrivals = [
        make_arrival(arrival_id, **row) for arrival_id, row in enumerate(new_trips)
    ]
    return write_data_folder(
        folder,
        trips=archived_trips + make_edge_case_trips(rng, 60),
        trip_arrivals=arrivals,
    )
