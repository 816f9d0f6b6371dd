import os

import pytest
from compare import assert_same

from tempest.plans import alerts

CASES = [
    (alerts.sensor_jump_alerts, alerts.SENSOR_JUMP_ALERTS_SQL),
    (alerts.global_jump_alerts, alerts.GLOBAL_JUMP_ALERTS_SQL),
    (alerts.expiring_jump_alerts, alerts.EXPIRING_JUMP_ALERTS_SQL),
    (alerts.idle_sensors, alerts.IDLE_SENSORS_SQL),
    (alerts.shard_high_counts, alerts.SHARD_HIGH_COUNTS_SQL),
    (alerts.sensor_shard_high_counts, alerts.SENSOR_SHARD_HIGH_COUNTS_SQL),
    (alerts.danger_alerts, alerts.DANGER_ALERTS_SQL),
    (alerts.danger_alert_counts, alerts.DANGER_ALERT_COUNTS_SQL),
    (alerts.rule_jump_alerts, alerts.RULE_JUMP_ALERTS_SQL),
    (alerts.sensor_daily_health, alerts.SENSOR_DAILY_HEALTH_SQL),
    (alerts.alerts_daily_summary, alerts.ALERTS_DAILY_SUMMARY_SQL),
    (alerts.late_row_drop, alerts.LATE_ROW_DROP_SQL),
    (alerts.late_rows_by_sensor, alerts.LATE_ROWS_BY_SENSOR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf,rows_per_bucket", [("sf0.01", 2_000_000), ("sf0.01", 700), ("odd", 300)])
def test_alert_queries_match_sql(spark, data_root, fn, sql, sf, rows_per_bucket):
    """Splitting keys into many small buckets must not change any result."""
    folder = os.path.join(data_root, sf)
    assert_same(fn(spark, folder, rows_per_bucket=rows_per_bucket), folder, sql)
