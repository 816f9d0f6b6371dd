import os
import tempfile

from tempest import cli


def test_window_averages_job_writes_table(spark, data_root):
    """The job entry point reads with the declared schema and writes the same rows as the query."""
    from compare import assert_same

    from tempest.plans.sensor_windows import SENSOR_WINDOW_AVERAGES_SQL

    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-out-")
    args = cli._parser().parse_args(
        ["window-averages", "--input", f"{folder}/readings.parquet", "--output", f"{out}/avg", "--size-ms", "1000"]
    )
    args.fn(spark, args)
    assert_same(spark.read.parquet(f"{out}/avg"), folder, SENSOR_WINDOW_AVERAGES_SQL)


def test_stream_job_resumes_from_checkpoint(spark, data_root):
    """Running the stream job twice over the same input adds nothing the second time."""
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="cli-stream-")
    spark.read.parquet(f"{folder}/readings.parquet").write.parquet(f"{work}/in/part-0")
    argv = ["jump-alerts-stream", "--input", f"{work}/in/*", "--output", f"{work}/out", "--checkpoint", f"{work}/ck"]
    args = cli._parser().parse_args(argv)
    args.fn(spark, args)
    first = spark.read.parquet(f"{work}/out").count()
    args.fn(spark, args)
    assert spark.read.parquet(f"{work}/out").count() == first > 0
