"""Tests for strict string-to-type parsing and timezone-naive timestamp expressions."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from loadwright.functions import times, typed
from tests import models
from tests.helpers import assert_rows_equal

# Synthetic sample values for each type, used as seeds for random corruption.
SAMPLES = [
    *(
        "0",
        "-0",
        "007",
        "255",
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "٣",
    ),
    *(
        "1.00005",
        "-1.00005",
        "999999999999999.99995",
        "5.",
        ".5",
        "1e3",
        "1E-400",
        "1e999",
        "NaN",
        "Infinity",
    ),
    *(
        "true",
        "FALSE",
        "yes",
        "t",
        "1",
        "2024",
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "0001-01-01 00:00:00",
    ),
    *(
        "2024-03-10T02:30:00.123456Z",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00+01:00",
        "00ff",
        "abc",
        "aqs=",
        "QQ==",
    ),
    *(
        "{34C8619A-839A-432F-D1C9-44C4A87AB460}",
        "34c8619a-839a-432f-d1c9-44c4a87ab460",
        "",
        " ",
        "1\n",
        "\t1",
    ),
]


def corrupt_text(text, rng):
    position = rng.randrange(len(text) + 1)
    inserted = rng.choice(["", " ", "0", "9", "-", ".", "=", "}", "e"])
    return text[:position] + inserted + text[position + rng.randrange(2) :]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        None,
        *SAMPLES,
        *(corrupt_text(text, rng) for text in SAMPLES for _ in range(40)),
    ]


@pytest.mark.parametrize(
    ("parse", "model"),
    [
        (typed.parse_integer, models.integer),
        (
            lambda text: typed.parse_integer(text, "int"),
            lambda text: models.integer(text, 32),
        ),
        (lambda text: typed.parse_decimal(text, "decimal(19,4)"), models.money),
        (typed.parse_double, models.double),
        (typed.parse_boolean, models.boolean),
        (typed.parse_time, models.time),
        (typed.parse_guid, models.guid),
        (typed.parse_hex, models.hex_bytes),
        (typed.parse_base64, models.base64_bytes),
    ],
)
def test_parser_matches_reference_model(spark, texts, parse, model):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_rows_equal(
        df.select("text", parse(col("text"))), [(text, model(text)) for text in texts]
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = times.timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 900_000))
    earlier = times.timestamp_literal(datetime(2024, 3, 10, 1, 59, 59, 999_999))
    transforms = [
        times.iso_seconds,
        times.clock_time,
        times.day_label,
        times.hour_start,
    ]
    row = (
        spark.range(1)
        .select(
            *(fn(timestamp) for fn in transforms),
            times.seconds_between(earlier, timestamp),
        )
        .first()
    )
    assert tuple(row) == (
        "2024-03-10T02:30:05",
        "02:30:05",
        "10 Mar 2024",
        datetime(2024, 3, 10, 2),
        1806,
    )
