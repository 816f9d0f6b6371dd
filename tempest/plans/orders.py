"""Order and exchange-rate jobs: country filters, revenue sums, versioned rates and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest import schemas
from tempest.operators.asof import DEFAULT_MAX_BROADCAST_ROWS, asof_join, snapshot
from tempest.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from tempest.operators.runs import customer_versions
from tempest.session import scratch_path
from tempest.sources import catalog
from tempest.sources.tables import read_table, table_path

ORDERS_DATABASE = "shop_db"
ORDERS_TABLE = "orders_demo"
MONEY = "decimal(38,2)"


def country_orders(spark: SparkSession, base: str, country: str = "FRANCE") -> DataFrame:
    """Orders whose customer country equals ``country`` exactly; repeated rows kept."""
    return read_table(spark, base, "customer_orders").filter(F.col("c_country") == F.lit(country))


COUNTRY_ORDERS_SQL = "SELECT * FROM customer_orders WHERE c_country = 'FRANCE'"


def catalog_orders_scan(spark: SparkSession, base: str) -> DataFrame:
    """Register the orders table as shop_db.orders_demo, make it current and scan it by bare name."""
    catalog.register_external_table(
        spark, table_path(base, "customer_orders"), ORDERS_DATABASE, ORDERS_TABLE, schemas.CUSTOMER_ORDERS
    )
    return catalog.scan(spark, ORDERS_TABLE)


CATALOG_ORDERS_SCAN_SQL = "SELECT * FROM customer_orders"


def revenue_by_customer(orders: DataFrame, country: str = "FRANCE") -> DataFrame:
    """Exact decimal revenue per (customer id, name) over one country's distinct orders.

    Null revenues are skipped; refunds (negative) count. Output: cID, cName, revSum.
    """
    o = orders.filter(F.col("c_country") == F.lit(country)).dropDuplicates(["order_id"])
    return o.groupBy(F.col("c_id").alias("cID"), F.col("c_name").alias("cName")).agg(
        F.sum(F.col("revenue").cast(MONEY)).cast(MONEY).alias("revSum")
    )


def run_revenue_by_customer(
    spark: SparkSession, catalog_name: str, database: str, table: str, country: str = "FRANCE"
) -> DataFrame:
    """Job: read the orders table from a catalog by name and sum revenue per customer of ``country``."""
    return revenue_by_customer(catalog.scan(spark, table, database, catalog_name), country)


def france_revenue_by_customer(spark: SparkSession, base: str, country: str = "FRANCE") -> DataFrame:
    """Revenue per customer id and name over orders from FRANCE, read through the catalog."""
    catalog.register_external_table(
        spark, table_path(base, "customer_orders"), ORDERS_DATABASE, ORDERS_TABLE, schemas.CUSTOMER_ORDERS
    )
    return run_revenue_by_customer(spark, catalog.DEFAULT_CATALOG, ORDERS_DATABASE, ORDERS_TABLE, country)


FRANCE_REVENUE_BY_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE c_country = 'FRANCE')
SELECT c_id AS cID, c_name AS cName, sum(CAST(revenue AS DECIMAL(38,2))) AS revSum FROM o GROUP BY 1, 2
"""


def _orders_with_rates(orders: DataFrame, rates: DataFrame, max_broadcast_rows: int) -> DataFrame:
    return asof_join(
        orders.dropDuplicates(["order_id"]),
        rates,
        key="currency",
        fact_time="order_time",
        version_time="version_time",
        version_order="seq",
        version_cols=["rate"],
        max_broadcast_rows=max_broadcast_rows,
    )


def rates_as_of(
    spark: SparkSession, base: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Each distinct order joined to its currency's rate version valid at its order time."""
    j = _orders_with_rates(
        read_table(spark, base, "customer_orders"), read_table(spark, base, "rates"), max_broadcast_rows
    )
    return j.select("order_id", "currency", "order_time", "rate", "version_time", "seq")


RATES_ASOF_CTE = """
o AS (SELECT DISTINCT * FROM customer_orders),
m AS (SELECT o.order_id, r.rate, r.version_time, r.seq,
             row_number() OVER (PARTITION BY o.order_id ORDER BY r.version_time DESC, r.seq DESC) AS rn
      FROM o JOIN rates r ON r.currency = o.currency AND r.version_time <= o.order_time),
v AS (SELECT o.*, m.rate, m.version_time, m.seq FROM o JOIN m ON o.order_id = m.order_id AND m.rn = 1)"""

RATES_AS_OF_SQL = f"""
WITH {RATES_ASOF_CTE}
SELECT order_id, currency, order_time, rate, version_time, seq FROM v
"""


def france_revenue_converted(
    spark: SparkSession, base: str, country: str = "FRANCE", max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Revenue per FRANCE customer after converting each order by the rate version valid at its order time."""
    orders = read_table(spark, base, "customer_orders").filter(F.col("c_country") == F.lit(country))
    j = _orders_with_rates(orders, read_table(spark, base, "rates"), max_broadcast_rows)
    j = j.filter(F.col("revenue").isNotNull())
    value = F.col("revenue").cast("decimal(20,2)") * F.col("rate").cast("decimal(20,0)")
    return j.groupBy(F.col("c_id").alias("cID"), F.col("c_name").alias("cName")).agg(
        F.sum(value).cast(MONEY).alias("revSum"), F.count(F.lit(1)).alias("orders")
    )


FRANCE_REVENUE_CONVERTED_SQL = f"""
WITH {RATES_ASOF_CTE}
SELECT c_id AS cID, c_name AS cName,
       CAST(sum(CAST(revenue AS DECIMAL(20,2)) * CAST(rate AS DECIMAL(18,0))) AS DECIMAL(38,2)) AS revSum,
       count(*) AS orders
FROM v WHERE c_country = 'FRANCE' AND revenue IS NOT NULL GROUP BY 1, 2
"""


def rates_view(spark: SparkSession, base: str, view: str = "Rates") -> DataFrame:
    """The rates table with positional names r_currency, r_rate, r_version_time and a processing-time column."""
    df = read_table(spark, base, "rates").toDF("seq", "r_currency", "r_rate", "r_version_time")
    df = df.withColumn("r_proctime", F.current_timestamp())
    df.createOrReplaceTempView(view)
    return spark.table(view)


def latest_rates(spark: SparkSession, base: str) -> DataFrame:
    """Latest exchange-rate version per currency (largest version_time, then larger seq)."""
    return snapshot(read_table(spark, base, "rates"), "currency", "version_time", "seq").select(
        "currency", "rate", "version_time", "seq"
    )


LATEST_RATES_SQL = """
SELECT currency, arg_max(rate, (version_time, seq)) AS rate, max(version_time) AS version_time,
       arg_max(seq, (version_time, seq)) AS seq
FROM rates GROUP BY currency
"""


def rates_snapshot(spark: SparkSession, base: str, at: str = "2026-06-02 12:00:00") -> DataFrame:
    """Exchange-rate version valid per currency at time ``at`` (UTC)."""
    return snapshot(read_table(spark, base, "rates"), "currency", "version_time", "seq", at).select(
        "currency", "rate", "version_time", "seq"
    )


RATES_SNAPSHOT_SQL = """
SELECT currency, arg_max(rate, (version_time, seq)) AS rate, max(version_time) AS version_time,
       arg_max(seq, (version_time, seq)) AS seq
FROM rates WHERE version_time <= TIMESTAMP '2026-06-02 12:00:00' GROUP BY currency
"""


def customer_history(
    spark: SparkSession, base: str, path: str | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each customer's names and countries with the times from and to which they held.

    The history is written to ``path``, by default a new folder under ``spark.checkpoint.dir``.
    """
    path = path or scratch_path(spark, "customer-history")
    customer_versions(read_table(spark, base, "customer_orders"), rows_per_bucket).write.parquet(path)
    return spark.read.parquet(path)


CUSTOMER_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, c_id, order_time, trim(c_name) AS n, upper(trim(c_country)) AS c FROM customer_orders),
k AS (SELECT *, last_value(n IGNORE NULLS) OVER w AS name, last_value(c IGNORE NULLS) OVER w AS country
      FROM o WINDOW w AS (PARTITION BY c_id ORDER BY order_time, order_id)),
f AS (SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR country IS DISTINCT FROM lag(country) OVER w AS opening
      FROM k WINDOW w AS (PARTITION BY c_id ORDER BY order_time, order_id)),
v AS (SELECT *, count(*) FILTER (WHERE opening) OVER (PARTITION BY c_id ORDER BY order_time, order_id) AS version FROM f)
SELECT c_id, version, any_value(name) AS name, any_value(country) AS country, min(order_time) AS valid_from,
       lead(min(order_time)) OVER (PARTITION BY c_id ORDER BY version) AS valid_to, count(*) AS orders
FROM v GROUP BY c_id, version
"""
