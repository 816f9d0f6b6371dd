"""Sessions and versions against plain results, with users and customers split into ranges of a few rows."""

import datetime as dt

import pytest

from tempest import schemas
from tempest.operators import monitoring
from tempest.operators.runs import customer_versions, user_sessions

START = dt.datetime(2026, 1, 1)
DECODED = "user long, rowtime timestamp, message string"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("rows_per_bucket", [4, 1000])
def test_sessions_cross_ranges_and_count_resent_messages_once(spark, rows_per_bucket):
    """Made-up messages: one user talks for long, is silent for exactly the gap, and then for longer."""
    rows = [(1, at(10 * k), "hi") for k in range(30)]
    rows += [(1, at(290 + 30), None), (1, at(290 + 30), None), (1, at(290 + 30), "x"), (1, at(290 + 61), "y")]
    rows += [(2, at(0), "hi"), (None, at(0), "hi"), (2, None, "hi")]
    found = user_sessions(spark.createDataFrame(rows, DECODED), rows_per_bucket=rows_per_bucket).collect()
    assert sorted(tuple(row) for row in found) == [
        (1, at(0), at(320), 32, 1), (1, at(351), at(351), 1, 0), (2, at(0), at(0), 1, 0)
    ]


@pytest.mark.parametrize("rows_per_bucket", [4, 1000])
def test_versions_carry_known_values_and_come_back(spark, rows_per_bucket):
    """Made-up orders of one customer, who is unknown at first, moves and moves back."""
    shown = [(None, None), *[("Ann ", None)] * 9, *[(" Ann", "france")] * 9, (None, "FRANCE "), ("Ann", "PERU"), ("Ann", "France")]
    rows = [(k, 7, name, country, 1.0, "Euro", at(k // 2)) for k, (name, country) in enumerate(shown)]
    orders = spark.createDataFrame([*rows, rows[5]], schemas.CUSTOMER_ORDERS)
    found = sorted(tuple(row) for row in customer_versions(orders, rows_per_bucket).collect())
    assert found == [
        (7, 1, None, None, at(0), at(0), 1),
        (7, 2, "Ann", None, at(0), at(5), 9),
        (7, 3, "Ann", "FRANCE", at(5), at(10), 10),
        (7, 4, "Ann", "PERU", at(10), at(10), 1),
        (7, 5, "Ann", "FRANCE", at(10), None, 1),
    ]


def test_empty_tables_give_empty_reports(spark, tmp_path):
    readings = spark.createDataFrame([], schemas.READINGS)
    assert user_sessions(spark.createDataFrame([], DECODED)).isEmpty()
    assert customer_versions(spark.createDataFrame([], schemas.CUSTOMER_ORDERS)).isEmpty()
    assert monitoring.split_glitches(readings, str(tmp_path / "glitches")).isEmpty()
    assert monitoring.uptime_daily(readings).isEmpty()
    lost = monitoring.watermark_backtest(readings, [1_000, 5_000]).collect()
    assert [tuple(row) for row in lost] == [(1_000, 0, 0, 0, 0, 0), (5_000, 0, 0, 0, 0, 0)]


def test_a_dead_sensor_is_silent_on_every_later_day(spark):
    """Made-up readings: one sensor dies on the first day, another goes on to the third."""
    day = 86_400_000
    rows = [(0, "dead", 1_000, 50.0, None), (1, "live", day - 500, 50.0, None), (2, "live", 2 * day + 10, 50.0, None)]
    found = monitoring.uptime_daily(spark.createDataFrame(rows, schemas.READINGS)).collect()
    first = dt.date(1970, 1, 1)
    assert sorted(tuple(row) for row in found) == [
        ("dead", first, day - 1_000, day - 2_000, day - 2_000),
        ("dead", first + dt.timedelta(1), day, day, day),
        ("dead", first + dt.timedelta(2), 10, 10, 10),
        ("live", first, 500, 0, 0),
        ("live", first + dt.timedelta(1), day, day - 500, day - 500),
        ("live", first + dt.timedelta(2), 10, 10, 10),
    ]
