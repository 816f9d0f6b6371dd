import os

import pytest
from compare import assert_same

from tempest.plans import readings, rules, sensor_windows

CASES = [
    (readings.conformed_readings, readings.CONFORMED_READINGS_SQL),
    (readings.sensor_numbers, readings.SENSOR_NUMBERS_SQL),
    (readings.tagged_readings, readings.TAGGED_READINGS_SQL),
    (rules.active_rules, rules.ACTIVE_RULES_SQL),
    (rules.current_thresholds, rules.CURRENT_THRESHOLDS_SQL),
    (sensor_windows.early_window_counts, sensor_windows.EARLY_WINDOW_COUNTS_SQL),
    (sensor_windows.reading_bundles, sensor_windows.READING_BUNDLES_SQL),
    (sensor_windows.reading_threshold_cogroup, sensor_windows.READING_THRESHOLD_COGROUP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, fn, sql, sf):
    folder = os.path.join(data_root, sf)
    assert_same(fn(spark, folder), folder, sql)
