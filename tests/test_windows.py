import os

import pytest
from compare import assert_same

from tempest.plans import sensor_windows


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_sensor_window_averages_match_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    n = assert_same(sensor_windows.sensor_window_averages(spark, folder), folder,
                    sensor_windows.SENSOR_WINDOW_AVERAGES_SQL)
    assert n > 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_window_counts_match_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    assert assert_same(sensor_windows.window_counts(spark, folder), folder, sensor_windows.WINDOW_COUNTS_SQL) > 0


def test_window_counts_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(sensor_windows.window_counts(spark, folder), folder, sensor_windows.WINDOW_COUNTS_SQL)
