"""Session construction and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Work folders made by this process; only these are ever removed.
_made: list[str] = []


def build_session(
    master: str | None = None,
    app_name: str = "recaudo",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs.

    AQE stays on so that shuffle partitions are coalesced and skewed joins are split
    at run time; the UI is off because the jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``. Jobs that
    write intermediate tables put them here, so that every executor can reach them.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own scratch folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recaudo-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    _made.append(f"{root}/work/{name}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the result.

    Used where a plan is reused by several actions that must see identical rows, or
    where an iterative job would otherwise grow its lineage without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def open_writers(spark: SparkSession, most: int) -> Iterator[None]:
    """Within it, a task that writes a partitioned table keeps up to ``most`` folders open and does not sort its rows first.

    Rows of further folders are sorted as usual.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under its own ``work_dir``."""
    if not any(path.startswith(made) for made in _made):
        raise ValueError(f"not a work folder of this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def clear_work(spark: SparkSession) -> None:
    """Delete every work folder this process made, once their results have been stored."""
    while _made:
        remove_folder(spark, _made[-1])
        _made.pop()
