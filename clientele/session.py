"""Spark session helpers shared by the command line and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "clientele", driver_memory: str = "16g"
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    join partitions are split at run time; the session time zone is pinned to
    UTC so dates never shift.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder for intermediate tables, on storage that all executors share.

    Spark makes it below ``spark.checkpoint.dir``. A local session without that
    setting gets a temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="clientele-"))
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def state_root(spark: SparkSession) -> str:
    """The folder below which jobs keep state that outlives the application.

    ``clientele.state.dir`` names it; without that setting it is
    ``spark.checkpoint.dir`` itself, not the folder that Spark makes in it anew for
    every application. A local session that sets neither keeps state only while it runs.
    """
    conf = spark.sparkContext.getConf()
    root = (
        spark.conf.get("clientele.state.dir", None)
        or conf.get("clientele.state.dir", None)
        or conf.get("spark.checkpoint.dir", None)
        or ensure_checkpoint_dir(spark)
    )
    return root.rstrip("/")


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for durable job state."""
    return "/".join([state_root(spark), "clientele", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def files_tag(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a table's files in one string, which changes when the table does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))
