"""Scratch storage shared by all executors, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new empty folder under ``spark.checkpoint.dir``, kept until the application exits."""
    return Folder(spark, _shared_root(spark)).create_temporary_child(
        f"spokeflow-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage like ``checkpoint()``, but also enables column pruning and gives the
    planner the actual size instead of an estimate compounded across upstream joins.
    """
    return _read_materialized(df, create_scratch_folder(df.sparkSession, label).path)


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Scratch tables that are needed only until an operator has materialized its result."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def new_path(self, label: str) -> str:
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the workspace is closed."""
        return _read_materialized(df, self.new_path(label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the block ends."""
    root = Folder(spark, _shared_root(spark))
    with root.staging(f"spokeflow-{label}") as name:
        yield Workspace(root / name)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    Shuffle files otherwise remain until garbage collection triggers their cleanup, so they
    accumulate on disk across steps even though each step has materialized its result.
    """
    is_configured = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
