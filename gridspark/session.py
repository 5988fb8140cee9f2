"""Session helpers: time zone, output folders and lineage cuts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_STATE_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gridspark") -> SparkSession:
    """A session configured the way the jobs expect: UTC wall clock, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


# Readings take about twenty times their shuffled size when a task sorts them, and arrays of hours
# make rows of 100 kB and more: Spark's defaults (64 MB and 10,000 rows) would fill an executor.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Shuffles start with this many partitions, or the session's number if that is higher, and small ones
# are merged up to the size above.  With few partitions to start from, a task would grow with the input.
FIRST_PARTITIONS = 500


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and bound what a task holds unless the session already does.

    Timestamps are wall-clock ``TIMESTAMP_NTZ`` values.  Functions such as
    ``date_trunc`` return zoned timestamps, which we cast back; that round trip
    only preserves wall-clock time in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = max(FIRST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, size in {**TASK_SIZES, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(first)}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    return spark


_LOCAL_FALLBACK: dict[str, str] = {}
# Version of the layout of incremental state (tables, logs, checkpoints); a change of layout
# gets new folders instead of resuming state written in an older layout.
STATE_VERSION = "v6"
NAMESPACE_KEY = "spark.gridspark.namespace"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir``, which a cluster has to name.  A local run
    without it gets a fresh local folder, once per application.  A run namespace (``spark.gridspark.namespace``) keeps the
    state of separate runs apart under the same shared folder.
    """
    current = spark.conf.get(_STATE_KEY, None) or spark.sparkContext.getConf().get(_STATE_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_STATE_KEY} to a folder that the driver and all executors share")
        app = spark.sparkContext.applicationId
        current = _LOCAL_FALLBACK.get(app)
        if current is None:
            current = tempfile.mkdtemp(prefix="gridspark-")
            _LOCAL_FALLBACK[app] = current
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    namespace = spark.conf.get(NAMESPACE_KEY, None)
    return os.path.join(current, namespace) if namespace else current


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return os.path.join(shared_dir(spark), *parts)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and, if it is relative, the folder it starts from.

    One location has one such form, whatever the working folder is.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def input_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for a job's written state, stable per job and input location.

    Incremental jobs keep their tables and processed-input logs here, so runs over
    different inputs never mix and a rerun over the same input resumes.
    """
    import hashlib

    digest = hashlib.sha1("|".join(full_path(spark, i) for i in inputs).encode()).hexdigest()[:16]
    return output_path(spark, f"{job}-{STATE_VERSION}", digest)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (``mapInPandas``) pickle functions by
    reference, so the workers need the package; it is zipped into a fresh local
    folder and added with ``addPyFile``, the same mechanism as ``--py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="gridspark-pkg-"), "gridspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
