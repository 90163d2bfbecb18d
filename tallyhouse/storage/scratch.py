"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Rows are staged as Parquet. That cuts their lineage in a way that survives the loss of executors, lets
each later reader prune columns, and tells the planner their true size before it considers a broadcast.
"""

import atexit
import posixpath
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import hadoop_path


class Scratch:
    """A temporary folder, deleted when its `with` block exits or otherwise when the application ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = posixpath.join(
            _shared_scratch_folder(spark), f"tallyhouse-{uuid4().hex}"
        )
        self._fs, self._path = hadoop_path(spark, self.folder)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def stage(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows` and return a scan of the result. `options` are passed to the Parquet writer."""
        location = posixpath.join(self.folder, uuid4().hex)
        rows.write.options(**options).parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` and return a scan of the result that stays valid until the application ends."""
    return Scratch(rows.sparkSession).stage(rows, **options)


def _shared_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "on a cluster, spark.checkpoint.dir must name a folder that every executor can reach"
        )
    return _local_scratch_folder()


@cache
def _local_scratch_folder() -> str:
    """Return a fallback temporary folder for local-mode sessions with no checkpoint directory configured."""
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
