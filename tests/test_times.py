from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from postpulse.functions import times
from postpulse.settings import Settings
from tests.build import make_df
from tests.compare import collect_rows

INVALID_TIMESTAMPS = [
    None,
    "",
    "kemarin",
    "Thu Feb 30 10:00:00 +0000 2023",
    "Wed Feb 29 10:00:00 +0000 2023",
    "Wed Dec 00 10:00:00 +0000 2022",
    "Wed Dec 28 24:00:00 +0000 2022",
    "Wed Dec 28 23:59:60 +0000 2022",
    "Wed Dec 8 17:00:00 +0000 2022",
    "wed dec 28 17:00:00 +0000 2022",
    "Xyz Dec 28 17:00:00 +0000 2022",
    "Wed Dec 28 17:00:00 +0000 0000",
    "Wed Dec 28 17:00:00 +0000 2022\n",
    " Wed Dec 28 17:00:00 +0000 2022",
]


def evaluate_column(spark, column, value, data_type="STRING"):
    return collect_rows(
        make_df(spark, [(value,)], f"value {data_type}").select(column)
    )[0][0]


def test_invalid_timestamps_parse_to_null(spark):
    invalid_df = make_df(
        spark, [(text,) for text in INVALID_TIMESTAMPS], "value STRING"
    )
    assert (
        invalid_df.filter(
            times.parse_time_ignoring_offset(col("value")).isNotNull()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text, clock, is_instant",
    [
        ("Wed Dec 28 17:00:00 +0000 2022", datetime(2022, 12, 28, 17), True),
        ("Mon Feb 29 23:59:59 +0000 2024", datetime(2024, 2, 29, 23, 59, 59), True),
        ("Sun Mar 12 02:30:00 +0000 2023", datetime(2023, 3, 12, 2, 30), True),
        ("Wed Dec 28 17:00:00 +0700 2022", datetime(2022, 12, 28, 17), False),
        ("Wed Dec 28 17:00:00 -0000 2022", datetime(2022, 12, 28, 17), False),
    ],
)
def test_wall_clock_parsing_ignores_weekday_and_offset(spark, text, clock, is_instant):
    assert (
        evaluate_column(spark, times.parse_time_ignoring_offset(col("value")), text)
        == clock
    )
    assert evaluate_column(spark, times.parse_post_time(col("value")), text) == (
        clock if is_instant else None
    )


def test_strict_parsing_raises_on_invalid_text_but_allows_null(spark):
    parsed_time = times.parse_post_time(col("value"), strict=True)
    assert evaluate_column(spark, parsed_time, None) is None
    with pytest.raises(PySparkException, match="not a UTC post time: kemarin"):
        evaluate_column(spark, parsed_time, "kemarin")


@pytest.mark.parametrize(
    "instant, zone, day, hour",
    [
        (
            datetime(2022, 12, 28, 16, 59, 59, 999_999),
            "Asia/Jakarta",
            date(2022, 12, 28),
            23,
        ),
        (datetime(2022, 12, 28, 17), "+07:00", date(2022, 12, 29), 0),
        (datetime(1969, 12, 31, 16, 59, 59), "+07:00", date(1969, 12, 31), 23),
        (datetime(2023, 7, 1, 22), "Europe/Berlin", date(2023, 7, 2), 0),
    ],
)
def test_local_date_and_hour(spark, instant, zone, day, hour):
    assert (
        evaluate_column(
            spark, times.local_date(col("value"), zone), instant, "TIMESTAMP"
        )
        == day
    )
    assert (
        evaluate_column(
            spark, times.local_hour(col("value"), zone), instant, "TIMESTAMP"
        )
        == hour
    )


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "+07:00"])
def test_previous_local_day_rolls_over_at_local_midnight(zone):
    before_midnight = datetime(2023, 1, 1, 16, 59, 59, tzinfo=UTC)
    at_midnight = datetime(2023, 1, 1, 17, tzinfo=UTC)
    assert times.previous_local_day(before_midnight, zone) == date(2022, 12, 31)
    assert times.previous_local_day(at_midnight, zone) == date(2023, 1, 1)


def test_previous_local_day_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.previous_local_day(datetime(2023, 1, 1), Settings().lake_zone)
