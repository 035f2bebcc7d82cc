"""Tests for ingesting files from disk. All malformed records are synthetic."""

import gzip
import json
import os
import random

import pytest

from spokehouse.feeds import BIKES, FILE_NAME, RENTALS, ROW_NUMBER, USERS
from spokehouse.ingest import loaders
from spokehouse.ingest.json_records import read_json_arrays
from spokehouse.operators.ordered import SLICE_COLUMN
from spokehouse.sources.archive import restore_landing_folder
from spokehouse.sources.landing import LandedFile, LandingFolder
from spokehouse.sources.tables import Warehouse
from spokehouse.streaming.auto_ingest import auto_ingest_job
from tests.comparison import rows
from tests.samples import (
    NEW_YEAR,
    build_archive_table,
    write_landing_files,
    make_csv_line,
)


def load(spark, base_dir, loader, files):
    landing = LandingFolder(
        spark, write_landing_files(base_dir / "landing area", files)
    )
    return loaders.load_incremental(
        Warehouse(spark, str(base_dir / "warehouse")), landing, loader, NEW_YEAR
    )


def listed(landing, folder):
    return [LandedFile(*row) for row in landing.listing(folder).distinct().collect()]


def test_csv_round_trips_arbitrary_text_across_partitions(strained, tmp_path):
    rng = random.Random(0)

    def generate_value():
        return rng.choice(
            [None, "".join(rng.choices("a ,\"\\\t\r#\0é'﻿😀", k=rng.randint(0, 4)))]
        )

    def encode_field(text):
        if text is None:
            return ""
        can_omit_quotes = text and not set(text) & set(',"\r')
        return (
            text
            if can_omit_quotes and rng.random() < 0.7
            else '"' + text.replace('"', '""') + '"'
        )

    records = [tuple(generate_value() for _ in BIKES.columns) for _ in range(3000)]
    records[1500] = ('a "long" field, ' * 5000, *records[1500][1:])
    text = "\r\nheader\n" + "".join(
        ",".join(map(encode_field, row)) + rng.choice(["\n", "\r\n", "\n\n"])
        for row in records
    )
    loaded = load(strained, tmp_path, loaders.BIKE_CSV, {"Bikes/big.csv": text})

    landing = LandingFolder(strained, str(tmp_path / "landing area"))
    assert (
        landing.lines(listed(landing, "Bikes")).select(SLICE_COLUMN).distinct().count()
        > 1
    )
    assert rows(loaded, ROW_NUMBER, *BIKES.columns) == [
        (number, *row) for number, row in enumerate(records, start=1)
    ]


def test_malformed_records_are_skipped_but_count_toward_row_numbers(spark, tmp_path):
    valid_line = make_csv_line(BIKES)
    malformed_lines = [
        valid_line + ",extra",
        valid_line[:-6],
        valid_line[:-1],
        'a"b' + valid_line[4:],
        '"a"b' + valid_line[4:],
        " ",
    ]
    loaded = load(
        spark,
        tmp_path,
        loaders.BIKE_CSV,
        {
            "Bikes/a.csv": "\n".join(
                ["header", valid_line, *malformed_lines, valid_line]
            )
        },
    )
    assert rows(loaded, ROW_NUMBER) == [(1,), (8,)]


def test_loaders_select_files_by_folder_and_suffix(spark, tmp_path):
    included = [
        "Bikes/.a.csv",
        "Bikes/_a +%41[1].csv",
        "Bikes/_resend/_b.csv",
        "Bikes/_resend/b.csv",
    ]
    included += ["Bikes/a b+c%41[1].csv", "Bikes/day=1/_c=1.csv", "Bikes/day=1/a.csv"]
    excluded = ["Bikes/a.CSV", "Bikes/a.csv.tmp", "Bikes/_SUCCESS", "Other/a.csv"]
    loaded = load(
        spark,
        tmp_path,
        loaders.BIKE_CSV,
        dict.fromkeys(included + excluded, f"h\n{make_csv_line(BIKES)}\n"),
    )
    assert rows(loaded, FILE_NAME) == [(name,) for name in included]


def test_hidden_and_long_file_names_load_from_folder_and_archive(
    spark, warehouse, tmp_path
):
    names = ["Bikes/_a.csv", "Bikes/_resend/b.csv", f"Bikes/{'ж' * 120}.csv"]
    lines = ["header", make_csv_line(BIKES)]
    direct = load(
        spark,
        tmp_path / "direct",
        loaders.BIKE_CSV,
        dict.fromkeys(names, "\n".join(lines)),
    )
    archive = spark.createDataFrame(build_archive_table(dict.fromkeys(names, lines)))
    landing = restore_landing_folder(archive, str(tmp_path / "restored"))
    restored = loaders.load_incremental(warehouse, landing, loaders.BIKE_CSV, NEW_YEAR)
    assert (
        rows(direct, FILE_NAME)
        == rows(restored, FILE_NAME)
        == [(name,) for name in names]
    )


def test_incremental_load_does_not_reread_batches_or_append_empty_ones(
    spark, warehouse, tmp_path
):
    valid_csv = f"header\n{make_csv_line(BIKES)}\n"
    load(spark, tmp_path, loaders.BIKE_CSV, {"Bikes/a.csv": valid_csv})
    load(spark, tmp_path, loaders.BIKE_CSV, {"Bikes/empty.csv": "header\n"})
    for file in tmp_path.glob("warehouse/raw/*/*/*.parquet"):
        file.write_text("spoilt, so that any attempt to read it fails")
    load(spark, tmp_path, loaders.BIKE_CSV, {"Bikes/b.csv": valid_csv})
    assert len(warehouse.append_table(BIKES.raw_table).batch_ids()) == 2


def test_json_loaders_preserve_values_verbatim(spark, tmp_path):
    text = r"""{"device_info": {"price":1.5, "a": "}"} ,"start_gps":[12.50,0.0005], "pr\u0069ce": 0.0005}"""
    files = {"Rentals/a.ndjson": text, "Rentals/a.json": f"[{text},\n{text}]"}
    for loader in loaders.JSON_LOADERS:
        loaded = load(spark, tmp_path, loader, files)
    expected = ('{"price":1.5, "a": "}"}', "[12.50,0.0005]", "0.0005")
    assert rows(loaded, "device_info", "start_gps", "price") == [expected] * 3


def test_single_line_json_array_is_split_across_partitions(strained, tmp_path):
    records = [
        {"rental_id": f'{number} }}}}, {{"', "extra": {"a": {}}}
        for number in range(2000)
    ]
    landing = LandingFolder(
        strained, write_landing_files(tmp_path, {"Rentals/a.json": json.dumps(records)})
    )
    files = listed(landing, "Rentals")
    assert landing.stretches(files, "}").select(SLICE_COLUMN).distinct().count() > 1
    loaded = read_json_arrays(landing, files, RENTALS, whole_file_bytes=0)
    assert rows(loaded, "record_number", "rental_id") == [
        (n, record["rental_id"]) for n, record in enumerate(records, 1)
    ]


def test_rejected_rider_file_loads_after_repair(spark, tmp_path):
    valid_csv = f"header\n{make_csv_line(USERS)}\n"
    first_load = load(
        spark,
        tmp_path,
        loaders.USER_CSV,
        {"Users/a.txt": valid_csv, "Users/b.csv": valid_csv + "cut,off\n"},
    )
    assert rows(first_load, FILE_NAME) == [("Users/a.txt",)]

    (tmp_path / "landing area/Users/c.csv.gz").write_bytes(
        gzip.compress(valid_csv.encode())
    )
    second_load = load(
        spark,
        tmp_path,
        loaders.USER_CSV,
        {"Users/a.txt": valid_csv + make_csv_line(USERS), "Users/b.csv": valid_csv},
    )
    assert rows(second_load, FILE_NAME) == [
        ("Users/a.txt",),
        ("Users/b.csv",),
        ("Users/c.csv.gz",),
    ]


def test_ndjson_requires_exactly_one_object_per_line(spark, tmp_path):
    invalid_lines = [
        '{"price": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "null",
        "[{}]",
        "{'price': 1}",
        '{"price": NaN}',
        '{"a": 1,}',
    ]
    first_line = '{"price": "1", "price": " \\u00e9", "channel": true, "Price": 0, "other": {"channel": "x"}}'
    text = "\n".join(
        [
            first_line,
            " \t\r",
            *invalid_lines,
            '{"price": 42, "channel": "a", "channel": null}\r',
        ]
    )
    loaded = load(spark, tmp_path, loaders.RENTAL_NDJSON, {"Rentals/a.ndjson": text})
    assert rows(loaded, ROW_NUMBER, "price", "channel") == [
        (1, " é", "true"),
        (11, "42", None),
    ]


def test_json_numbers_are_preserved_verbatim_and_malformed_ones_rejected(
    spark, tmp_path
):
    valid_numbers = ["0.0005", "24.50", "-12345678.9", "1E+3", "7"]
    escaped_json = json.dumps('{"price": 1.50, "price": 2.50}')
    lines = [
        f'{{"channel": {escaped_json} , "price" : {text}}}'
        for text in (*valid_numbers, "1.", "01.5", "1.5.5", "1e")
    ]
    loaded = load(
        spark, tmp_path, loaders.RENTAL_NDJSON, {"Rentals/a.ndjson": "\n".join(lines)}
    )
    assert rows(loaded, "price", "channel") == sorted(
        (text, json.loads(escaped_json)) for text in valid_numbers
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 10**9], ids=["cut into elements", "parsed whole"]
)
def test_json_array_reader_matches_stdlib_parser(strained, tmp_path, whole_file_bytes):
    rng = random.Random(0)
    records = [
        {"price": f'{n} ]}}, "[{{\\', "extra": [{"a": []}, 1], "channel": None}
        for n in range(300)
    ]
    documents = [json.dumps(records, indent=1), json.dumps(records[:3]), "\n[{}]\n"]
    documents += [
        "[]",
        "{}",
        "[[{}]]",
        "[{}]]",
        "[{}] [{}]",
        "[{},]",
        "[,{}]",
        "[{} {}]",
        "[{},,{}]",
    ]
    documents += [
        "[{}, 1]",
        "[{}, null]",
        '{"all": [{}]}',
        "[{}}",
        "[{]]",
        "[{}] x",
        "[{}]}",
    ]
    for _ in range(60):
        text = json.dumps(records[:2], indent=rng.choice([None, 0]))
        offset = rng.randrange(len(text))
        documents.append(
            text[:offset]
            + rng.choice(["", *'[]{}",\n'])
            + text[offset + rng.randint(0, 1) :]
        )

    def parse_with_stdlib(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return []
        return (
            parsed
            if isinstance(parsed, list)
            and all(isinstance(item, dict) for item in parsed)
            else []
        )

    files = {
        f"Rentals/{number:03d}.json": text for number, text in enumerate(documents)
    }
    landing = LandingFolder(strained, write_landing_files(tmp_path, files))
    loaded = read_json_arrays(
        landing, listed(landing, "Rentals"), RENTALS, whole_file_bytes
    )
    assert rows(loaded, "file_path", "record_number", "price") == [
        (name, number, record.get("price"))
        for name, text in files.items()
        for number, record in enumerate(parse_with_stdlib(text), start=1)
    ]


def test_archive_restore_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    archive = {
        "Bikes/new file.csv": ["é\r", "", ' "x" '],
        "../outside.csv": ["x"],
        "/absolute.csv": ["x"],
    }
    restore_landing_folder(
        spark.createDataFrame(build_archive_table(archive)), str(tmp_path / "landing")
    )
    assert (
        tmp_path / "landing/Bikes/new file.csv"
    ).read_bytes() == 'é\r\n\n "x" \n'.encode()
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert len(list(tmp_path.rglob("*.csv"))) == 3


def test_part_files_load_as_single_file(strained, tmp_path):
    lines = [
        "",
        "header",
        *(make_csv_line(BIKES, bike_id=str(number)) for number in range(1, 50)),
    ]
    archive = strained.createDataFrame(build_archive_table({"Bikes/long.csv": lines}))
    landing = restore_landing_folder(
        archive, str(tmp_path / "landing"), lines_per_piece=4
    )
    assert (tmp_path / "landing/Bikes/long.csv").is_dir()
    loaded = loaders.load_incremental(
        Warehouse(strained, str(tmp_path / "warehouse")),
        landing,
        loaders.BIKE_CSV,
        NEW_YEAR,
    )
    assert rows(loaded, FILE_NAME, ROW_NUMBER, "bike_id") == [
        ("Bikes/long.csv", n, str(n)) for n in range(1, 50)
    ]


def test_json_elements_spanning_part_files_are_reassembled(strained, tmp_path):
    # Spark reads the largest part files first, and here those come last in file order.
    records = [
        {"rental_id": str(n), "channel": "x" * 50 * n, "price": "1"}
        for n in range(1, 9)
    ]
    archive = strained.createDataFrame(
        build_archive_table(
            {"Rentals/a.json": json.dumps(records, indent=1).splitlines()}
        )
    )
    landing = restore_landing_folder(
        archive, str(tmp_path / "landing"), lines_per_piece=7
    )
    loaded = read_json_arrays(landing, listed(landing, "Rentals"), RENTALS)
    assert rows(loaded, "record_number", "rental_id") == [
        (n, str(n)) for n in range(1, 9)
    ]


def test_auto_ingest_loads_files_exactly_once_across_failures_and_batch_loads(
    spark, warehouse, tmp_path, stop_before_publishing
):
    folder = tmp_path / "landing"
    text = f"header\n{make_csv_line(BIKES)}\n"
    landing = LandingFolder(spark, str(folder))
    job = auto_ingest_job(warehouse, landing, loaders.BIKE_CSV)
    write_landing_files(folder, {"Bikes/a.csv": text})
    job.drain()

    write_landing_files(folder, {"Bikes/b.csv": text})
    stop_before_publishing("raw_bikes")
    with pytest.raises(Exception, match="stopped before publishing"):
        job.drain()
    loaders.load_incremental(warehouse, landing, loaders.BIKE_CSV, NEW_YEAR)

    write_landing_files(folder, {"Bikes/old/c.csv": text})
    os.utime(folder / "Bikes/old/c.csv", (86400, 86400))
    job.drain()
    write_landing_files(folder, {"Bikes/_d.csv": text})
    job.drain()
    loaded = warehouse.append_table(BIKES.raw_table).read()
    assert rows(loaded, FILE_NAME) == [
        ("Bikes/_d.csv",),
        ("Bikes/a.csv",),
        ("Bikes/b.csv",),
        ("Bikes/old/c.csv",),
    ]
