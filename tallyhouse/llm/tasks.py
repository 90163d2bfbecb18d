"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches."""

import ctypes
import io
import posixpath
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.arrays import slice_by_size
from tallyhouse.storage.files import hadoop_path, qualify_path
from tallyhouse.storage.scratch import Scratch

# Maximum text bytes per batch, unless a single text is larger. Working arrays use tens of times as much memory.
BATCH_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 128

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_package_upload_lock = Lock()

type Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, limiting the binary columns of each batch to `BATCH_BYTES`."""

    def process_partition(batches):
        share_allocator()
        try:
            yield from func(_limit_batch_size(batches))
        finally:
            release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each batch with `map_partitions`. It must return a dict of columns in schema order."""
    return map_partitions(
        df, lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func` to each group to produce a dict of columns. The caller must ensure group sizes are bounded."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: apply_to_group(func, group), schema
    )


def apply_to_group(func: Callable[..., dict], *inputs) -> pa.Table:
    """Apply `func` to one group and return the resulting columns as an Arrow table."""
    share_allocator()
    return pa.table(func(*inputs))


def share_allocator() -> None:
    """Make Arrow use the system allocator, as NumPy does, so each can reuse memory freed by the other."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def stage_and_clean_shuffle(scratch: Scratch, df: DataFrame) -> DataFrame:
    """Stage the result of a large shuffle and delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return scratch.stage(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it doesn't need to be installed on them."""
    with _package_upload_lock:
        _upload_package(spark.sparkContext)


@cache
def _upload_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive already submitted with the application.
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    location = posixpath.join(Scratch(spark).folder, f"{package_dir.name}-modules.zip")
    fs, path = hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(archive.getvalue())
    context.addPyFile(qualify_path(spark, location))


def _limit_batch_size(batches: Batches) -> Batches:
    for batch in batches:
        row_sizes = pa.repeat(ROW_BYTES, batch.num_rows)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes = pc.add(row_sizes, pc.binary_length(column).fill_null(0))
        for row_slice in slice_by_size(row_sizes.to_numpy(), BATCH_BYTES):
            yield batch[row_slice]
