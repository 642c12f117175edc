"""Session helpers: table loading, shared work folders and stored intermediate tables."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Rows per Arrow batch sent to Python workers; a decoded scan page can take tens of megabytes.
IMAGE_BATCH_ROWS = 64
SMALL_FILE_COST = 128 << 10  # bytes that could be read in the time it takes to open a page image


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "docscan", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI.

    ``driver_memory`` applies when this call starts the JVM (local mode); on a cluster it is
    set at submission.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Page images are large rows: keep Arrow batches to Python workers small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(IMAGE_BATCH_ROWS))
        .config("spark.ui.enabled", "false")
        # Checkpointed intermediate results are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly a table's one Parquet file: a file stream source needs a folder or a glob."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh folder of its own, which is also registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="docscan-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run of one job; not yet created, so
    writers that refuse existing paths can write to it."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows doesn't compute it again, also after an executor is lost, and the planner knows its
    size: it broadcasts the table only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """What is stored inside reads about a thousand small files in a task, where Spark's default is some thirty."""
    key = "spark.sql.files.openCostInBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(SMALL_FILE_COST))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
