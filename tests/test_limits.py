"""Inputs at the edge of what the jobs accept. All rows are made up for the tests."""

import subprocess
import sys

from pyspark.sql import functions as F
from tempest.session import package_zip
from tempest.sources.messages import decode_messages

LOW, HIGH = -(2**63), 2**63 - 1


def test_only_one_json_object_is_a_message(spark):
    payloads = ['{"user":1}', ' {"user":1}\n', '{"user":1}}', '{"user":1}{"user":2}', '{"user":1} x}', '{"user":1},{"user":2}', "[1]"]
    rows = [(0, k, payload) for k, payload in enumerate(payloads)]
    records = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, payload string")
    found = {r["kafka_offset"]: r["status"] for r in decode_messages(records).collect()}
    assert [found[k] for k in range(len(payloads))] == ["ok", "ok"] + ["broken"] * 5


def test_a_repeated_field_name_keeps_its_last_value(spark):
    rows = [(0, 0, '{"user":1,"user":2,"message":"a"}')]
    found = decode_messages(spark.createDataFrame(rows, "topic_partition int, kafka_offset long, payload string")).first()
    assert (found["status"], found["user"], found["message"]) == ("ok", 2, "a")


def test_the_package_works_from_its_zip():
    code = f"import sys; sys.path.insert(0, {package_zip()!r}); import tempest.streaming.stateful as s; print(s.__file__)"
    shown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd="/", check=True).stdout
    assert "tempest.zip" in shown


def test_a_copied_line_is_dropped_three_batches_later(spark, tmp_path):
    from tempest.streaming.jobs import run_coded_events

    feed = str(tmp_path / "feed")
    for seqs in ((1, 2), (3,), (4,), (1, 5)):
        lines = spark.createDataFrame([(k, f"a|{k}") for k in seqs], "seq long, line string")
        lines.coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema("seq long, line string").parquet(feed)
        run_coded_events(stream, *(str(tmp_path / name) for name in ("out", "bad", "state"))).awaitTermination(60)
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3, 4, 5]


def test_a_copied_reading_is_ingested_once(spark, tmp_path):
    from tempest import schemas
    from tempest.streaming.jobs import run_reading_arrivals, run_readings_ingest

    feed, kind = str(tmp_path / "feed"), schemas.BY_NAME["readings"]
    paths = [str(tmp_path / name) for name in ("clean", "bad", "state", "arrivals", "arrivals-state")]
    # Seq 1 comes first without a temperature; its valid copy must not be lost.
    for rows in ([(1, None), (2, 2.0)], [(1, 1.0), (3, 3.0)], [(4, 4.0)], [(2, 2.0), (1, None), (5, 5.0)]):
        readings = spark.createDataFrame([(seq, "s_1", seq, degrees, None) for seq, degrees in rows], kind)
        readings.coalesce(1).write.mode("append").parquet(feed)
        run_readings_ingest(spark.readStream.schema(kind).parquet(feed), *paths[:3])
        run_reading_arrivals(spark.readStream.schema(kind).parquet(feed), *paths[3:])
    for path, seqs in ((paths[0], [1, 2, 3, 4, 5]), (paths[1], [1]), (paths[3], [1, 2, 3, 4, 5])):
        assert sorted(r["seq"] for r in spark.read.parquet(path).collect()) == seqs


def test_csv_keeps_every_id(spark, tmp_path):
    from tempest import schemas
    from tempest.sources.csv import read_readings_csv, read_readings_csv_stream, write_readings_csv

    ids = ["", None, " a ", "a\nb", "a\r\nb", 'say "a"', "a\\", 'a\\"', "a,b", "\n", "#a", '""', "NaN", "null"]
    rows = [(k, text, None if k % 2 else k, float("nan") if k % 3 else None, None) for k, text in enumerate(ids)]
    path = str(tmp_path / "csv")
    write_readings_csv(spark.createDataFrame(rows, schemas.READINGS).coalesce(2), path)
    assert {r["seq"]: r["id"] for r in read_readings_csv(spark, path).collect()} == dict(enumerate(ids))
    found = read_readings_csv_stream(spark, path).writeStream.format("memory").queryName("csv_ids")
    found.trigger(availableNow=True).start().awaitTermination()
    assert {r["seq"]: r["id"] for r in spark.table("csv_ids").collect()} == dict(enumerate(ids))


def test_a_half_written_attempt_is_completed(spark, tmp_path):
    from tempest.session import write_once

    rows = spark.createDataFrame([(k, None if k % 3 else "s", k / 3) for k in range(30)], "seq long, id string, total double")
    path = tmp_path / "batch=0"
    rows.where("seq < 12").write.parquet(str(path))
    (path / "_SUCCESS").unlink()
    for _ in range(2):
        write_once(rows, str(path))
        assert sorted(r["seq"] for r in spark.read.parquet(str(path)).collect()) == list(range(30))
    write_once(rows, str(tmp_path / "batch=1"))
    assert spark.read.parquet(str(tmp_path / "batch=1")).count() == 30


def test_a_payload_is_parsed_once(spark):
    records = spark.createDataFrame([(0, 0, '{"user":1}')], "topic_partition int, kafka_offset long, payload string")
    known = decode_messages(records).where("status = 'ok' AND user IS NOT NULL")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert [r["user"] for r in known.collect()] == [1]
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_a_task_sorts_a_bounded_number_of_rows(spark, monkeypatch):
    from tempest.operators import ordered
    from tempest.operators.alerts import jump_alerts

    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 500)
    readings = spark.range(10_000).selectExpr("id AS seq", "concat('s_', id % 1000) AS id", "seq AS ts_ms", "seq % 7 * 10D AS temperature")
    alerts = jump_alerts(readings)
    sizes = alerts.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 10 and max(r["count"] for r in sizes) < 1_500
