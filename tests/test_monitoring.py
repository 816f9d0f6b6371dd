import os

import pytest
from compare import assert_same

from tempest import schemas
from tempest.operators.monitoring import danger_incidents, jump_rule_backtest, misnamed_alerts, misspelled_ids
from tempest.plans import messages, monitoring, orders

SPLIT = [
    (monitoring.danger_incidents, monitoring.DANGER_INCIDENTS_SQL),
    (monitoring.jump_rule_backtest, monitoring.JUMP_RULE_BACKTEST_SQL),
    (monitoring.sensor_glitches, monitoring.SENSOR_GLITCHES_SQL),
    (monitoring.sensor_uptime_daily, monitoring.SENSOR_UPTIME_DAILY_SQL),
    (monitoring.watermark_backtest, monitoring.WATERMARK_BACKTEST_SQL),
    (monitoring.misnamed_sensor_alerts, monitoring.MISNAMED_SENSOR_ALERTS_SQL),
    (messages.user_sessions, messages.USER_SESSIONS_SQL),
    (orders.customer_history, orders.CUSTOMER_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", SPLIT, ids=[c[0].__name__ for c in SPLIT])
@pytest.mark.parametrize("sf,rows_per_bucket", [("sf0.01", 700), ("odd", 2_000_000)])
def test_reports_match_sql(spark, data_root, fn, sql, sf, rows_per_bucket):
    folder = os.path.join(data_root, sf)
    assert_same(fn(spark, folder, rows_per_bucket=rows_per_bucket), folder, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    assert_same(monitoring.monitoring_coverage(spark, folder), folder, monitoring.MONITORING_COVERAGE_SQL)


def test_a_run_crosses_ranges_and_infinite_jumps_count(spark):
    """Made-up readings of one sensor that is in danger from the third to the last but one."""
    heat = [50.0, 50.0, *[200.0] * 40, float("inf"), float("inf"), 50.0]
    readings = spark.createDataFrame([(k, "s_1", k, t, None) for k, t in enumerate(heat)], schemas.READINGS)
    thresholds = spark.createDataFrame([(0, "s_1", 0, 40.0)], schemas.THRESHOLDS)
    runs = [tuple(row) for row in danger_incidents(readings, thresholds, rows_per_bucket=4).collect()]
    assert runs == [("s_1", 2, 43, 2, 43, 42, float("inf"), False)]
    found = {row["rule"]: row["alerts"] for row in jump_rule_backtest(readings, [1.0, 150.0], rows_per_bucket=4).collect()}
    assert found == {1.0: 3, 150.0: 2}


def test_alerts_are_found_under_misspelled_ids(spark):
    """Made-up readings at 100 degrees Celsius; the third has a threshold of its own and was reported already."""
    ids = ["SENSOR-007 ", "sensor_7", "sensor_07", "sensor_000", "sensor_7\n", "sensor7", "Sensor_8"]
    readings = spark.createDataFrame([(k, name, k, 212.0, None) for k, name in enumerate(ids, 10)], schemas.READINGS)
    limits = [("sensor_7", 50.0), ("sensor_07", 60.0), ("sensor_0", 70.0), ("sensor_8", 100.0)]
    thresholds = spark.createDataFrame([(k, name, k, limit) for k, (name, limit) in enumerate(limits)], schemas.THRESHOLDS)
    wrong = misspelled_ids(readings)
    assert {tuple(row) for row in wrong.collect()} == {
        ("SENSOR-007 ", "sensor_7"), ("sensor_07", "sensor_7"), ("sensor_000", "sensor_0"), ("Sensor_8", "sensor_8")
    }
    found = sorted(tuple(row) for row in misnamed_alerts(readings, thresholds, wrong).collect())
    assert found == [(10, "SENSOR-007 ", "sensor_7", 10, 100.0, 50.0), (13, "sensor_000", "sensor_0", 13, 100.0, 70.0)]
