"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for. Adaptive execution
# re-plans joins and coalesces or splits skewed shuffle partitions at run time;
# UTC keeps epoch-millisecond arithmetic and day boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tempest", **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts live under it, so on a
    cluster it must be shared storage that every executor and a restarted
    driver can reach. Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tempest-checkpoint-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def package_zip() -> str:
    """Zip this package into a new folder of the driver's and return the file's path."""
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    path = Path(tempfile.mkdtemp(prefix="tempest-package-")) / "tempest.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*")):
            if file.is_file() and "__pycache__" not in file.parts:
                archive.write(file, file.relative_to(package.parent))
    return str(path)


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers, once per application.

    Operators that run Python functions on executors call this. Spark serves
    the zipped package from the driver, and workers import from it.
    """
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        context.addPyFile(package_zip())
        _SHIPPED.add(context.applicationId)


def read_if_there(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None if there is none; any other error is raised."""
    from pyspark.errors import AnalysisException

    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_once(df, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` unless a committed copy is there already.

    Used for outputs keyed by a micro-batch id or a table version, which a
    retry may write again. A committed copy (``_SUCCESS`` present) is kept. An
    attempt that broke off while its files were moved into place has left some
    of the rows; only the others are added then. Rows are told apart by their
    columns other than floating-point ones, whose sums can differ in the last
    digit between attempts. Nothing is deleted.
    """
    from functools import reduce

    from pyspark.errors import AnalysisException

    spark = df.sparkSession
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    left = read_if_there(spark, path, df.schema)
    if left is not None and not left.isEmpty():
        names = [field.name for field in df.schema if field.dataType.simpleString() not in ("double", "float")]
        left = left.select(*(left[name].alias(f"left_{name}") for name in names))
        df = df.join(left, reduce(lambda a, b: a & b, (df[name].eqNullSafe(left[f"left_{name}"]) for name in names)), "left_anti")
    df.write.mode("append").parquet(path)
