"""Spark session settings and the shared working folder.

Jobs that write tables or stream state keep them under the folder the cluster
names in ``spark.checkpoint.dir``. A local session without that setting gets a
fresh temporary folder; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

R = TypeVar("R")
# Independent jobs submitted at once. Each job still spreads over every
# executor; running a few together fills the cores a small or skewed stage
# leaves idle. Kept low so concurrent shuffles do not crowd executor memory.
MAX_CONCURRENT_JOBS = 4

# Settings that make the plans scale: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions and turns small
# build sides into broadcasts only after their real size is known.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "seatwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; set only when it is unset and the session runs
    in local mode.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for it")
        root = tempfile.mkdtemp(prefix="seatwise-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/seatwise/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "steps") -> DataFrame:
    """Materialise ``df`` as a table under the shared root and read it back.

    Used where a step reads its input more than once and steps are chained,
    so the plan would otherwise grow with every step. The rows are computed
    once and written as Parquet to the shared folder, so the result survives
    the loss of an executor. (An eager ``checkpoint()`` would compute the
    rows twice: once to count them and once to write them.)
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_jobs(tasks: dict[str, Callable[[], R]],
             workers: int = MAX_CONCURRENT_JOBS) -> dict[str, R]:
    """Run independent Spark actions from a few driver threads.

    Returns each task's result by name, in the order given; the first
    failure is raised once every submitted task has finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}
