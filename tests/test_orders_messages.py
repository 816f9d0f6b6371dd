import os

import pytest
from compare import assert_same

from tempest.plans import messages, orders

CASES = [
    (orders.country_orders, orders.COUNTRY_ORDERS_SQL),
    (orders.catalog_orders_scan, orders.CATALOG_ORDERS_SCAN_SQL),
    (orders.france_revenue_by_customer, orders.FRANCE_REVENUE_BY_CUSTOMER_SQL),
    (orders.rates_as_of, orders.RATES_AS_OF_SQL),
    (orders.france_revenue_converted, orders.FRANCE_REVENUE_CONVERTED_SQL),
    (orders.latest_rates, orders.LATEST_RATES_SQL),
    (orders.rates_snapshot, orders.RATES_SNAPSHOT_SQL),
    (messages.message_table, messages.MESSAGE_TABLE_SQL),
    (messages.message_user_counts, messages.MESSAGE_USER_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, fn, sql, sf):
    folder = os.path.join(data_root, sf)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("fn,sql", [(orders.rates_as_of, orders.RATES_AS_OF_SQL),
                                    (orders.france_revenue_converted, orders.FRANCE_REVENUE_CONVERTED_SQL)])
def test_asof_without_broadcast_matches(spark, data_root, fn, sql):
    """The interleaved scan used for large versions tables gives the same rows as the broadcast ranges."""
    folder = os.path.join(data_root, "sf0.01")
    assert_same(fn(spark, folder, max_broadcast_rows=0), folder, sql)


def test_rates_view(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = orders.rates_view(spark, folder)
    assert df.columns == ["seq", "r_currency", "r_rate", "r_version_time", "r_proctime"]
    assert spark.table("Rates").count() == spark.read.parquet(f"{folder}/rates.parquet").count()
