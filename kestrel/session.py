"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "kestrel") -> SparkSession:
    """A local session tuned for tests and single-machine runs (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    On a cluster the folder must be configured (it has to be visible to every executor).
    In local mode an unset value is replaced by a fresh folder, set as the context's
    checkpoint directory so that ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stream_path(data_dir: str, name: str) -> str:
    """Path of a named table as a streaming source, whether it is one file or a folder of part files.

    A pattern, because Spark rejects the path of a single file as a stream's base folder.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def stream_files(reader, schema, source: str, files_per_batch: int | None):
    """A stream over the Parquet files of ``source``, in batches of at most ``files_per_batch`` files."""
    reader = reader.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


class adaptive_off:
    """Turn adaptive execution off inside an iteration over tiny per-step aggregates.

    Each step of such a loop aggregates to model-sized state (k centres, d x d sums); its
    plan cannot improve at run time, while re-planning every stage costs more than the step.
    The previous setting is restored on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.prev: str | None = None

    def __enter__(self):
        self.prev = self.spark.conf.get("spark.sql.adaptive.enabled", "true")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.adaptive.enabled", self.prev or "true")
        return False


@contextmanager
def shuffle_width(df: DataFrame):
    """Shuffle what runs inside into at least two partitions for each one in which ``df`` is read.

    Files are read in parts of bounded size, so tasks after the shuffle stay bounded too, however
    large the input is. Adaptive execution still joins small partitions. The setting is restored on exit.
    """
    spark, name = df.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), 2 * df.rdd.getNumPartitions())))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread(df):
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small file with a single row group is read by one task; parsing it would then run on one
    core. Larger inputs already have many splits and are returned unchanged (no shuffle).
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def packed(df: DataFrame, rows: int, per_task: int = 200_000) -> DataFrame:
    """``df``, which has about ``rows`` narrow rows, in no more partitions than these rows and the cores need.

    Every task of a shuffle writes files of its own, which outweigh the rows of a small table. No rows move.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // per_task))
