import csv
import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillwatch.functions import geo, labels, money, rates, text, times
from tillwatch.scaling.small import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate


def strict_time(value: str) -> datetime | None:
    formats = {
        r"\d\d/\d\d/\d{4} \d\d:\d\d": "%d/%m/%Y %H:%M",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    }
    for pattern, time_format in formats.items():
        if re.fullmatch(pattern, value, re.ASCII):
            try:
                return datetime.strptime(value, time_format)
            except ValueError:
                return None
    return None


def test_parse_time_accepts_only_well_formed_valid_timestamps(apply):
    # Fuzz the timestamps with characters that a lenient cast would accept.
    rng = random.Random(1)
    inputs = [
        "10/03/2024 02:30",
        "29/02/2024 23:59",
        "2024-03-10 02:30:59",
        "01/01/0001 00:00",
        "31/12/9999 10:10",
    ]
    for original in inputs * 6000:
        chars = list(original)
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0123469 -/:T+.Z\n\té٣", "", "00"]
            )
        inputs.append("".join(chars))
    inputs += [
        "",
        "2024",
        "7/3/2024 2:05",
        "29/02/2023 10:00",
        "01/01/0000 00:00",
        "10/03/2024 1:2:3",
        inputs[0] + "\n",
    ]
    assert apply(times.parse_time("x"), inputs, "string") == list(
        map(strict_time, inputs)
    )


def test_custom_time_format_ignores_session_time_zone(apply):
    parsed = apply(
        times.parse_time("x", "M/d/yyyy H:mm"),
        ["3/10/2024 2:30", "13/10/2024 2:30", None],
        "string",
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), None, None]


def test_epoch_seconds_round_trip(apply):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 1, 1),
    ]
    seconds = [
        int((timestamp - datetime(1970, 1, 1)).total_seconds())
        for timestamp in timestamps
    ]
    assert apply(times.epoch_seconds("x"), timestamps, "timestamp_ntz") == seconds
    assert apply(times.from_epoch_seconds("x"), seconds, "bigint") == timestamps


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(apply):
    days = [
        date(2004, 2, 28),
        date(2004, 2, 29),
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
        None,
    ]
    assert apply(times.age_in_years(F.lit(date(2004, 2, 29)), "x"), days, "date") == [
        None,
        0,
        18,
        19,
        20,
        None,
    ]


def test_amount_band_lower_bounds_are_inclusive(apply):
    bands = apply(
        money.amount_band("x"), [9.99, 10.0, 50.0, 100.0, 499.99, 500.0, None], "double"
    )
    assert bands == [
        "Under $10",
        "$10-$50",
        "$50-$100",
        "$100-$500",
        "$100-$500",
        "Over $500",
        None,
    ]
    assert apply(money.amount_band("x", (1, 2.5)), [0.5, 1.0, 3.0], "double") == [
        "Under $1",
        "$1-$2.5",
        "Over $2.5",
    ]
    with pytest.raises(ValueError, match="ascending"):
        money.band_index("x", (5, 5))


def test_to_cents_rounds_half_up(apply):
    assert apply(money.to_cents("x"), [0.004, 0.005, 0.125, 0.29, 19.99], "double") == [
        0,
        1,
        13,
        29,
        1999,
    ]


def test_rate_at_threshold_gets_lower_risk_level(apply):
    assert apply(rates.risk_level("x"), [0.4, 0.41, 1.0, 1.01], "double") == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]


def test_rate_is_zero_for_zero_or_null_denominator(apply):
    assert apply(rates.rate_percent(F.lit(7), "x"), [100, 0, None], "bigint") == [
        7 / 100 * 100,
        0.0,
        0.0,
    ]


def test_labels_match_python_formatting(apply):
    values = [step / 1000 for step in range(0, 3000, 5)] + [1234.5, 9999.995, 1e-9]
    assert apply(labels.format_percent("x"), values, "double") == [
        f"{value:.2f}%" for value in values
    ]
    assert apply(labels.format_money("x"), [1234.5, None], "double") == [
        "$1234.50",
        None,
    ]
    assert apply(labels.format_count("x"), [7, 12651, 10**12], "bigint") == [
        "7",
        "12,651",
        "1,000,000,000,000",
    ]
    assert apply(labels.class_label("x", upper=True), [1, 2], "int") == [
        "FRAUDULENT",
        "LEGITIMATE",
    ]


def test_distances_along_the_equator(apply):
    distance = geo.distance_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), "x")
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    assert apply(distance, [0.0, 90.0, -180.0], "double") == pytest.approx(
        [0, half_circumference / 2, half_circumference]
    )
    assert apply(distance, [999.0, math.nan, None], "double") == [None] * 3


def test_parse_number_accepts_only_decimal_strings(apply):
    assert apply(text.parse_number("x"), [" 12.5 ", "-1e2", "+.5", "5."], "string") == [
        12.5,
        -100.0,
        0.5,
        5.0,
    ]
    invalid_inputs = [
        "$5",
        "5,20",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "31.5N",
        ".",
        "",
        "1 2",
        None,
    ]
    assert apply(text.parse_number("x"), invalid_inputs, "string") == [None] * len(
        invalid_inputs
    )


def test_fields_split_at_commas_outside_quotes(apply):
    lines = [
        "a",
        ",",
        ' a ,"b, c","",d,',
        '"say ""hi""",x',
        '"' + "long, " * 20_000 + '",y',
    ]
    expected = list(csv.reader(lines))
    assert apply(text.split_fields("x"), lines, "string") == expected
    assert apply(text.field_count("x"), lines, "string") == list(map(len, expected))
    assert apply(text.split_fields("x"), ["", None, 'a,"open, end'], "string") == [
        [],
        [],
        ["a", '"open, end'],
    ]
