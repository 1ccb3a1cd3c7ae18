"""Materialize intermediate results in a directory shared across the cluster.

Results are written to storage rather than cached, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyvolt.storage.files import FileSystemClient, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def generate_unique_name() -> str:
    """Return a random name that is unique across runs."""
    return uuid.uuid4().hex


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyvolt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for results that outlive a call."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_name()}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for plans that use it more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class ScratchDir:
    """A per-job directory for intermediate results."""

    def __init__(self, spark: SparkSession):
        self.path = new_folder_path(spark, "scratch")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the scratch directory is removed."""
        return materialize_to_parquet(df, f"{self.path}/{generate_unique_name()}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a new scratch directory and remove it on exit."""
    scratch_dir = ScratchDir(spark)
    try:
        yield scratch_dir
    finally:
        FileSystemClient(spark, scratch_dir.path).remove_own(scratch_dir.path)
