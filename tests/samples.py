"""Test data builders. All names, contact details and malformed text are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import (
    BIKES,
    FEEDS,
    FILE_NAME,
    LOADED_AT,
    RENTALS,
    ROW_NUMBER,
    STATIONS,
    USERS,
    Feed,
    Layer,
)

NEW_YEAR = datetime(2026, 1, 1)

# One default record per feed. Together they form a valid rental.
DEFAULT_RECORDS = {
    STATIONS: (
        "S1",
        "Mill Gate",
        "10.0",
        "20.0",
        "10",
        "Old Town",
        "A-1",
        "2020-01-01",
        "active",
    ),
    BIKES: ("B1", "ebike", "available", "2020-01-01", "2025-12-01", "100", "80", "1.0"),
    USERS: (
        *(
            "U1",
            "Ada Test",
            "1990-05-05",
            "F",
            "ada@example.test",
            "+990123456789",
            "1 Any Road",
        ),
        *("Velmora", "Norvane", "North", "verified", "2024-01-01", "0", None),
    ),
    RENTALS: (
        *(
            "R1",
            "U1",
            "B1",
            "S1",
            "S1",
            "2025-03-01 08:00:00",
            "2025-03-01 08:10:00",
            "600",
            "2",
            "10",
        ),
        *("payg", "app", "Phone", "10.0,20.0", "10.0,20.0", "false"),
    ),
}

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_LINES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "landed_at": _UTC_TIMESTAMP,
    }
)
_GRANTS_SCHEMA = pa.schema(
    dict.fromkeys(("role_name", "grant_kind", "grant_value"), pa.string())
)
_CREWS_SCHEMA = pa.schema(
    {
        "crew_id": pa.int64(),
        "city": pa.string(),
        "depot_latitude": pa.float64(),
        "depot_longitude": pa.float64(),
    }
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def raw_table(feed: Feed, records: Iterable[Mapping]) -> pa.Table:
    """Build a raw table from overrides of the default record. Rows load in input order unless ``loaded`` is set."""
    rows = [
        dict(zip(feed.columns, DEFAULT_RECORDS[feed]))
        | {
            FILE_NAME: f"{feed.folder}/a.csv",
            ROW_NUMBER: row_number,
            LOADED_AT: utc(record.get("loaded", "2025-01-01")),
        }
        | dict(record)
        for row_number, record in enumerate(records, start=1)
    ]
    lineage = {
        FILE_NAME: pa.string(),
        ROW_NUMBER: pa.int64(),
        LOADED_AT: _UTC_TIMESTAMP,
    }
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(feed.columns, pa.string()) | lineage)
    )


def raw(spark: SparkSession, feed: Feed, *records: Mapping) -> DataFrame:
    return spark.createDataFrame(raw_table(feed, records))


def raw_layer(spark: SparkSession, **records: Sequence[Mapping]) -> Layer:
    """Build the four raw tables from records keyed by feed name. Omitted feeds get their default record."""
    return Layer(*(raw(spark, feed, *records.get(feed.name, [{}])) for feed in FEEDS))


def write_landing_files(root: Path, files: Mapping[str, str]) -> str:
    """Write files to a landing directory without newline translation."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def make_csv_line(feed: Feed, **overrides: str) -> str:
    """Format the feed's default record as a CSV line, applying any overrides."""
    values = (dict(zip(feed.columns, DEFAULT_RECORDS[feed])) | overrides).values()
    return ",".join("" if value is None else f'"{value}"' for value in values)


def write_default_landing_files(root: Path) -> str:
    return write_landing_files(
        root,
        {
            f"{feed.folder}/plain.csv": f"header\n{make_csv_line(feed)}\n"
            for feed in FEEDS
        },
    )


def build_archive_table(files: Mapping[str, Sequence[str]]) -> pa.Table:
    """Build the landing archive table, with one row per line of each file."""
    rows = [
        dict(
            zip(
                _LINES_SCHEMA.names,
                (
                    path,
                    line_no,
                    line,
                    utc("2025-12-31") + timedelta(minutes=index, seconds=line_no % 3),
                ),
            )
        )
        for index, (path, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(rows[::-1], _LINES_SCHEMA)


def write_dataset(
    output_dir: Path,
    records: Mapping[Feed, Sequence[Mapping]],
    files: Mapping[str, Sequence[str]],
    grants: Sequence[tuple],
) -> str:
    tables = {
        f"raw_{feed.name}": raw_table(feed, records.get(feed, [])) for feed in FEEDS
    }
    tables["landing_lines"] = build_archive_table(files)
    tables["role_grants"] = pa.Table.from_pylist(
        [dict(zip(_GRANTS_SCHEMA.names, grant)) for grant in grants], _GRANTS_SCHEMA
    )
    tables["rebalancing_crews"] = _CREWS_SCHEMA.empty_table()
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class MessyData:
    """Generator for a small dataset dense in edge cases: boundary values, malformed input, ties, nulls and hot keys."""

    LOAD_TIMES = (
        *(
            "2024-12-31 19:00",
            "2025-03-31 23:59:59.999",
            "2025-04-01",
            "2025-04-01 20:00",
            "2025-06-30 23:00",
        ),
        *(
            "2025-07-01",
            "2025-09-15 12:00",
            "2025-10-01",
            "2025-12-31 19:00",
            "2026-01-01",
            "2026-02-01",
        ),
    )
    JUNK = (
        None,
        "",
        "  ",
        "NaN",
        "1e3",
        "1,5",
        ".5",
        "3 km",
        "7\n",
        "\t7",
        "٣",
        "2025",
        "2025-02-30",
        "1" * 19,
    )
    SPOTS = (
        (10.0, 20.0),
        (10.004, 20.003),
        (10.0, 20.012),
        (0.0, 0.0),
        (-16.0, 179.999),
        (89.998, 5.0),
    )
    MOMENTS = (
        *(
            "2024-12-31 23:59:00",
            "2025-01-01",
            "2025-03-09 02:30",
            "2025-03-10 02:30",
            "2025-06-30 23:59:00",
        ),
        *(
            "2025-10-01",
            "2025-11-02 01:30",
            "2025-11-24",
            "2025-12-01 23:59:59",
            "2025-12-31 23:59:00",
        ),
    )

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        row_counts = {STATIONS: 45, BIKES: 110, USERS: 160, RENTALS: 1500}
        records = {
            feed: [self.record(feed) for _ in range(count)]
            for feed, count in row_counts.items()
        }
        for feed, date_column in (
            (STATIONS, "install_date"),
            (BIKES, "last_service_date"),
            (USERS, "registration_date"),
        ):
            records[feed].append({date_column: "2025-12-30"})
        kinds = ("region", "city_zone", "state", None)
        values = ("North", "South", "A-1", "B-2", "a-1", None)
        grants = [
            (self._any("CREW", "DESK", "", None), self._any(*kinds), self._any(*values))
            for _ in range(70)
        ]
        return write_dataset(output_dir, records, self.files(), grants)

    def record(self, feed: Feed) -> dict:
        make_overrides = {
            STATIONS: self._station,
            BIKES: self._bike,
            USERS: self._user,
            RENTALS: self._rental,
        }[feed]
        lineage = {
            "loaded": self._any(*self.LOAD_TIMES),
            FILE_NAME: f"{feed.folder}/{self._any('a', 'B', 'é')}.csv",
        }
        values = dict(zip(feed.columns, DEFAULT_RECORDS[feed])) | make_overrides()
        return {name: self._dirty(value) for name, value in values.items()} | lineage

    def files(self) -> dict[str, list[str]]:
        names = (
            "a.csv",
            "sub/dir/new file.csv",
            "_x+y%41.csv",
            "../ü:[1]*.csv",
            "b.CSV",
            "c.csv.gz",
            "/d.csv",
        )
        files = {
            f"{feed.folder}/{name}": self._csv(feed) for name in names for feed in FEEDS
        }
        objects = [self._json() for _ in range(12)]
        return files | {
            "Stations/header.csv": ["", "only,a,header\r"],
            "Bikes/blank.csv": ["", "\r"],
            "Other/a.csv": self._csv(BIKES),
            "Rentals/lines.ndjson": [
                objects[0],
                " \r",
                objects[1][:-9],
                "7",
                f"[{objects[2]}]",
                objects[3] + "\r",
            ],
            "Rentals/sub/pairs.ndjson": [
                objects[4] + objects[5],
                objects[6] + "]",
                "null",
                "{}",
                objects[7],
            ],
            "Rentals/array.json": [
                "[",
                objects[8] + ",",
                f"{objects[9]}, {{",
                "}",
                "]\r",
                "",
            ],
            "Rentals/cut.json": ["[", objects[10] + ",", objects[11][:-9]],
            "Rentals/mixed.json": [f"[{objects[0]}, null]"],
            "Rentals/none.json": [" [", "", "]\r"],
            "Rentals/reversed.json": ["]", "["],
            "Rentals/blank.json": [""],
            "Rentals/blank.ndjson": ["", " "],
            "Rentals/object.json": [objects[1]],
        }

    def _any(self, *options):
        return self._random.choice(options)

    def _id(self, prefix: str, count: int) -> str:
        """Return a random ID, skewed so that about a third of the rows share the first ID."""
        return f"{prefix}{1 if self._random.random() < 1 / 3 else self._random.randint(2, count)}"

    def _dirty(self, value) -> str | None:
        draw = self._random.random()
        if draw < 0.03 or value is None:
            return self._any(None, self._any(*self.JUNK))
        return (
            f" {value}  "
            if draw < 0.05
            else str(value).upper() if draw < 0.08 else str(value)
        )

    def _near(self, degrees: float) -> float:
        return round(degrees + self._any(0, 0, self._random.uniform(-0.004, 0.004)), 7)

    def _time(self, timestamp: datetime) -> str:
        return timestamp.isoformat(self._any(" ", " ", "T")) + self._any(
            *[""] * 12, "Z", "+05:30", "-18:00", "+18:01"
        )

    def _station(self) -> dict:
        latitude, longitude = self._any(*self.SPOTS, (999, 20), (-16.0, -179.999))
        return {
            "station_id": self._id("S", 12),
            "latitude": f"{self._near(latitude):.6f}5",
            "longitude": f"{self._near(longitude):.7f}",
            "capacity": self._any(0, 1, 2, 3, 4.5, 12, 12, 40, -0.4, -0.5),
            "city_zone": self._any("A-1", "a-1", "B-2"),
            "install_date": self._any("2020-01-01", "2021-01-01", "2024-02-29"),
            "status": self._any(
                "active",
                "In_Service",
                "inactive",
                "out_of_service",
                "under_maintenance",
            ),
        }

    def _bike(self) -> dict:
        return {
            "bike_id": self._id("B", 30),
            "bike_type": self._any(
                "classic", "Regular", "ebike", "ebike", "electric", "electric", "tandem"
            ),
            "status": self._any(
                "available",
                "active",
                "in_service",
                "inactive",
                "out_of_service",
                "repair",
                "in_use",
            ),
            "purchase_date": self._any("2020-01-01", "2020-01-01", "2025-07-05"),
            "last_service_date": self._any(
                "2025-03-09", "2025-07-04", "2025-07-05", None
            ),
            "odometer_km": self._any(0, 100, 8000, 8000.1, 50000, 50001, -0.1),
            "battery_level": self._any(0, 0, 14.5, 15, 24.99, 25, 100, 100.1),
            "firmware_version": self._any("6.1", "6.10", "", "\t"),
        }

    def _user(self) -> dict:
        return {
            "user_id": self._id("U", 45),
            "dob": self._any(*["1990-05-05"] * 5, "2015-12-31", "2016-01-01"),
            "email": self._any(
                *[f"rider{self._random.randint(1, 150)}@example.test"] * 3,
                "Shared@example.test",
            ),
            "phone": self._any("+99", "0", "-", "")
            + str(self._random.randint(1, 90)) * self._any(1, 7),
            "city": self._any(
                "Velmora", "Velmora", "Velmora", "Brühlmere", "ACCOUNTADMIN", None
            ),
            "region": self._any("North", "South"),
            "gender": self._any("male", "M", "female", "f", "other"),
            "kyc_status": self._any(
                "verified",
                "verified",
                "approved",
                "pending",
                "rejected",
                "failed",
                "lost",
            ),
            "registration_date": self._any(
                "2024-01-31", "2025-01-01", "2025-03-10", "2025-03-10", "2025-12-01"
            ),
            "is_student": self._any("1", "0", "Yes", "n", "t", "maybe"),
            "corporate_id": self._any(None, "C1"),
        }

    def _rental(self) -> dict:
        start = datetime.fromisoformat(
            self._any(*self.MOMENTS * 8, "1969-12-31 23:59:30", "2026-03-01")
        )
        start += timedelta(
            seconds=self._any(0, 0, 1, 60, 600, 86400, self._random.randint(0, 400_000))
        )
        end = start + timedelta(seconds=self._any(-1, 0, 1, 60, 60, 600, 600, 4000))
        points = [
            ",".join(f"{self._near(coord):.6f}" for coord in self._any(*self.SPOTS))
            for _ in range(2)
        ]
        return {
            "rental_id": self._any(
                *(f"R{self._random.randint(2, 1400)}" for _ in range(8)),
                "R1",
                "R1",
                "R1",
                None,
            ),
            "user_id": self._id("U", 50),
            "bike_id": self._id("B", 33),
            "start_station_id": self._id("S", 13),
            "end_station_id": self._id("S", 14),
            "start_time": self._time(start),
            "end_time": self._time(end),
            "duration_sec": self._any(
                -1, 0, 59, 59.5, 119, 120, 300, 301, 9000, *range(400, 409)
            ),
            "distance_km": self._any(-0.1, 0, "-0", 1, 2, 2.001, 2.667, 5),
            "price": self._any(1.005, 2.675, 0.01, 10, -4.125, "+007.10", None),
            "channel": self._any(
                "app", "app", "kiosk", "partner", f"promo{self._random.randint(1, 60)}"
            ),
            "device_info": self._any(
                "Kiosk",
                *[f"Phone #{self._random.randint(1, 9000)}"] * 60,
                "Phone #shared",
            ),
            "start_gps": self._any(
                *[points[0]] * 12,
                "90,180",
                "90.1,0",
                "0,-180.01",
                "1,2,3",
                " -090.0 , +0020",
            ),
            "end_gps": points[1],
            "is_flagged": self._any("True", "False", "0", "no", "?"),
        }

    def _csv(self, feed: Feed) -> list[str]:
        def make_field(value: str | None) -> str:
            text = self._any(*[value] * 15, 'a "b", c\\', "x\ry")
            if text is None:
                return ""
            text = text.replace("\n", " ")
            must_quote = not text or any(character in text for character in ',"')
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or self._random.random() < 0.2
                else text
            )

        def make_line() -> str:
            record = self.record(feed)
            text = ",".join(make_field(record[column]) for column in feed.columns)
            return self._any(
                *[text] * 50, "", "", text + ",extra", text + '"', 'cut,"of', " "
            )

        line_ending = self._any("", "\r")
        return [
            text + line_ending
            for text in (
                *self._any([], [""]),
                'any "header',
                *(make_line() for _ in range(10)),
            )
        ]

    def _json(self) -> str:
        record = {
            key: value
            for key, value in self.record(RENTALS).items()
            if self._random.random() < 0.9
        }
        return json.dumps(
            record
            | {"duration_sec": 42, "is_flagged": True, "extra": {"tags": ["]", "}"]}}
        )
