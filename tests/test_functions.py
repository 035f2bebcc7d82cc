"""Tests for the column helpers, using hand-computed expected values."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, explode

from spokehouse.functions import geo, numbers, parsing, rules, times
from tests.comparison import to_dict_by_key
from tests.samples import utc

INVALID_NUMBER_CASES = dict.fromkeys(
    [
        None,
        "",
        "NaN",
        "Infinity",
        "1e3",
        "1,5",
        ".5",
        "5.",
        "3 km",
        "7\n",
        "\t7",
        "٣",
        "1" * 19,
    ]
)
NOON = datetime(2025, 3, 9, 12)

PARSING_CASES = {
    parsing.number: {
        " -1.50 ": -1.5,
        "+007": 7.0,
        "9" * 18: 1e18,
        **INVALID_NUMBER_CASES,
    },
    parsing.whole_number: {
        "12.5": 13,
        "-12.5": -13,
        "-0.4": 0,
        "0.4" + "9" * 60: 0,
        "9" * 18 + ".5": 10**18,
        "123456789012345677": 123456789012345677,
        **INVALID_NUMBER_CASES,
    },
    parsing.date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025",
                "2025-1-1",
                "2025-01-01 00:00:00",
                "0000-01-01",
                "01.02.2025",
            ]
        ),
    },
    parsing.clock_time: {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            [
                " 2025-03-09T12:00:00 ",
                "2025-03-09 12:00:00Z",
                "2025-03-09T12:00:00-18:00",
            ],
            NOON,
        ),
        **dict.fromkeys(
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09 12:00:60",
                "2025-02-30 12:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-03-09 12:00:00.5",
                "2025-03-09 12:00:00+18:01",
                "2025-03-09 12:00:00 Z",
            ]
        ),
    },
    parsing.boolean: {
        **dict.fromkeys(["true", "T", " Yes ", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys([None, "", "?", "on", "01", "true\n"]),
    },
    parsing.point: {
        " -29.5 , 78.25 ": (-29.5, 78.25),
        "0,0": (0, 0),
        "+090.0,-180": (90, -180),
        "89.99,179.99": (89.99, 179.99),
        **dict.fromkeys(
            [
                None,
                "90.01,0",
                "0,180.01",
                "91,0",
                "100,0",
                "0,190",
                "1",
                "1,2,3",
                "1,",
                "no fix",
            ]
        ),
    },
}


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parser_accepts_only_valid_formats(strained, read):
    df = strained.createDataFrame(
        [(text,) for text in PARSING_CASES[read]], "text string"
    )
    assert (
        to_dict_by_key(df.withColumn("value", read("text")), "text", "value")
        == PARSING_CASES[read]
    )


def test_coordinates_round_from_exact_decimal_value(spark):
    expected = {
        "1.0000005": 1.000001,
        "-1.0000005": -1.000001,
        "1.00000049999999999999": 1.0,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        to_dict_by_key(
            df.withColumn("value", parsing.parse_rounded_number("text", 6)),
            "text",
            "value",
        )
        == expected
    )


def test_equivalent_timestamps_parse_to_same_instant_in_non_utc_session(strained):
    timestamp_strings = [
        "2025-03-09 08:00:00",
        "2025-03-09T02:30:00Z",
        " 2025-03-08 08:30:00-18:00 ",
    ]
    df = strained.createDataFrame(
        [(text,) for text in timestamp_strings], "text string"
    )
    parsed = df.select(parsing.parse_zoned_timestamp("text", "+05:30").alias("at"))
    is_expected_instant = col("at") == times.instant(utc("2025-03-09 02:30"))
    actual = parsed.select(
        is_expected_instant,
        times.to_utc_ntz("at").alias("clock"),
        times.to_utc_date("at"),
    ).distinct()
    assert actual.withColumn("hour", times.truncate_to_hour("clock")).collect() == [
        (True, datetime(2025, 3, 9, 2, 30), date(2025, 3, 9), datetime(2025, 3, 9, 2))
    ]


def test_rounded_ratio_is_exact_near_half_up_boundary(spark):
    rng, epsilon = random.Random(0), Decimal("1e-12")
    cases = []
    with localcontext(prec=80):
        for _ in range(200):
            count = rng.choice([1, 3, 7, 10**12 + 1])
            total = (
                Decimal(rng.randint(-9999, 9999)) / 100 + Decimal("0.005")
            ) * count + rng.randint(-1, 1) * epsilon
            cases.append(
                (
                    total,
                    count,
                    float((total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)),
                )
            )
    df = spark.createDataFrame(
        [*cases, (Decimal(1), 0, None)],
        "total decimal(38, 12), n bigint, expected double",
    )
    assert (
        df.where(
            ~numbers.rounded_ratio("total", "n").eqNullSafe(col("expected"))
        ).collect()
        == []
    )


def test_prices_are_summed_as_decimals(spark):
    prices = spark.createDataFrame(
        [(0.1,), (0.2,), (1e15,), (None,), (-1e15,), (0.705,)], "price double"
    )
    assert prices.agg(*numbers.price_aggregates()).select(
        numbers.round_money("price_sum"), "price_count"
    ).first() == (1.01, 5)


def test_money_is_rounded_only_once(spark):
    cases = [
        ([1.0049999999999], 1.0, 1.0),
        ([-1.0049999999999], -1.0, -1.0),
        ([2.01, -1e-20], 2.01, 1.0),
        ([-3.0, 0.99], -2.01, -1.01),
        ([-3.0, 0.9900000000000001], -2.01, -1.0),
        ([0.005, -1e-20], 0.0, 0.0),
        ([1e18] * 200, 2e20, 1e18),
        ([None], None, None),
    ]
    prices = spark.createDataFrame(
        cases, "prices array<double>, total double, mean double"
    )
    sums = (
        prices.withColumn("price", explode("prices"))
        .groupBy(prices.columns)
        .agg(*numbers.price_aggregates())
    )
    actual = sums.select(
        "total",
        "mean",
        numbers.round_money("price_sum"),
        numbers.divide_money("price_sum", "price_count"),
    )
    assert [row for row in actual.collect() if row[:2] != row[2:]] == []


def test_rules_do_not_match_null_values(spark):
    conditions = {"it's big": "n > 5", "positive": "n > 0"}
    df = spark.createDataFrame([(9,), (1,), (None,)], "n int")
    actual = df.select(
        rules.first_matching_rule(conditions, "-"),
        rules.all_matching_rules(conditions),
        rules.any_rule_matches(conditions),
    )
    assert actual.collect() == [
        ("it's big", ["it's big", "positive"], True),
        ("positive", ["positive"], True),
        ("-", [], False),
    ]


def test_great_circle_distances(spark):
    point_pairs = [
        ("0,0", "0,1"),
        ("0,179.5", "0,-179.5"),
        ("90,0", "90,77"),
        ("10,20", "-10,-160"),
        ("0,0", "bad"),
    ]
    points = spark.createDataFrame(point_pairs, "a string, b string").withColumns(
        {column: parsing.point(column) for column in "ab"}
    )
    distances = [km for (km,) in points.select(geo.distance_km("a", "b")).collect()]
    assert distances == pytest.approx([111.195, 111.195, 0, 20015.087, None], abs=1e-3)
