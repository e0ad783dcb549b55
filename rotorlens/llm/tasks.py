"""Helpers for running this package's functions in Spark tasks and materializing the results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rotorlens.session import session_settings
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.sources.scratch import new_scratch_path, get_checkpoint_folder

Batches = Iterator[pa.RecordBatch]

# Parquet write options for corpus-sized tables: good compression, and small row groups to limit memory use.
BULKY = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**24),
}

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's 64 MiB default is too large: every running task holds several times the batch size off-heap.
_BATCH_BYTES = 6_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the session's Arrow batch size unless it is already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip on shared storage so that current and future executors can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = (
        f"{get_checkpoint_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    sc.addPyFile(archive_path)
    _contexts_with_library.add(sc)


def map_batches(
    rows: DataFrame, func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Apply `func(batches, **kwargs)` to the Arrow batches of each partition.

    Python workers are reused across tasks, so each task releases unused Arrow pool memory when it finishes.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches, **kwargs)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def stored(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage, to survive executor loss, and clean up its shuffle files."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with session_settings(spark, _FREE_SHUFFLE_FILES):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup:

        def store(rows: DataFrame, **options: str) -> DataFrame:
            folder = OwnedFolder(
                Folder(
                    rows.sparkSession, new_scratch_path(rows.sparkSession, "scratch")
                )
            )
            cleanup.callback(folder.remove)
            return stored(rows, folder.path, **options)

        yield store
