import bisect
import math
import os

import pytest
from compare import duckdb_rows

from tempest.plans import sensor_windows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_active_sensor_estimates_within_five_percent(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    _, exact = duckdb_rows(folder, sensor_windows.EXACT_ACTIVE_SENSORS_SQL)
    want = {w: (s, n) for w, s, n in exact}
    got = {r["window_start_ms"]: (r["sensors"], r["readings"])
           for r in sensor_windows.approx_active_sensors(spark, folder).collect()}
    assert got.keys() == want.keys()
    for w, (s, n) in want.items():
        assert got[w][1] == n
        assert abs(got[w][0] - s) <= 0.05 * s


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    _, exact = duckdb_rows(folder, sensor_windows.EXACT_TEMPERATURE_RANKS_SQL)
    groups = {(i, h): v for i, h, v in exact}
    got = sensor_windows.approx_temperature_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["id"], r["hour_start_ms"])]
        assert r["cnt"] == len(vals)
        slack = math.ceil(0.01 * len(vals))
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * len(vals))
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo - slack <= target <= hi + slack, (r, q)
