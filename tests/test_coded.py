import os

import pytest
from compare import assert_same

from tempest.functions import parse_coded_line


def test_line_grammar(spark):
    lines = [
        ("a|1000", ("ok", "a", 1000)),
        ("a|1000|", ("ok", "a", 1000)),
        ("a|1000||", ("ok", "a", 1000)),
        ("a|1000|x", ("extra_fields", "a", 1000)),
        ("a", ("malformed", None, None)),
        ("a|", ("malformed", None, None)),
        ("", ("malformed", None, None)),
        ("|", ("malformed", None, None)),
        ("a|abc", ("malformed", None, None)),
        ("a|1.5", ("malformed", None, None)),
        ("a| 12", ("malformed", None, None)),
        ("a|12 ", ("malformed", None, None)),
        ("a||5", ("malformed", None, None)),
        ("|7", ("ok", "", 7)),
        ("a|-5", ("ok", "a", -5)),
        ("a|+5", ("ok", "a", 5)),
        ("a|9223372036854775808", ("malformed", None, None)),
        ("a\t5", ("malformed", None, None)),
        ("a|5\n", ("malformed", None, None)),
        (" Café|5|", ("ok", " Café", 5)),
    ]
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(lines)], "seq bigint, line string")
    got = {r["seq"]: (r["p"]["status"], r["p"]["code"], r["p"]["ts_ms"])
           for r in df.select("seq", parse_coded_line("line").alias("p")).collect()}
    for i, (line, want) in enumerate(lines):
        assert got[i] == want, (line, got[i], want)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from compare import assert_same

    from tempest.plans import alerts, messages, orders

    folder = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for fn, sql in [(alerts.sensor_daily_health, alerts.SENSOR_DAILY_HEALTH_SQL),
                        (messages.message_table, messages.MESSAGE_TABLE_SQL),
                        (orders.rates_snapshot, orders.RATES_SNAPSHOT_SQL)]:
            assert_same(fn(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_the_state_of_one_frequent_code_is_spread_over_tasks(spark, tmp_path):
    from tempest.streaming import jobs

    minutes = range(60, 180, 10)
    lines = spark.createDataFrame([(k, f"a|{k * 60_000}") for k in minutes], "seq long, line string")
    lines.coalesce(1).write.parquet(str(tmp_path / "feed"))
    feeds = [spark.readStream.schema("seq long, line string").parquet(str(tmp_path / "feed")) for _ in range(2)]
    jobs.run_to_files(jobs.coded_interval_join_stream(*feeds), str(tmp_path / "out"), str(tmp_path / "state"))
    pairs = spark.read.parquet(str(tmp_path / "out")).select("l_seq", "r_seq").collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in minutes for b in minutes if abs(a - b) <= 60]
    state = spark.read.format("statestore").option("joinSide", "right").load(str(tmp_path / "state"))
    assert state.select("partition_id").distinct().count() > 1
