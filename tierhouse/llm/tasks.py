"""Run this package's Python functions over Arrow batches on executors."""

from __future__ import annotations

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]
Kept = TypeVar("Kept")

_ARCHIVE_NAME = "tierhouse-tasks.zip"
_SHIP_LOCK = Lock()

# Maximum number of rows held as Python objects at a time.
_ROWS_PER_BATCH = 256

# Keep batches small, since an executor holds several copies of each in off-heap memory.
BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield sequences of columns in `schema` order.

    Batches are limited to about `BATCH_BYTES`, unless the session already configures a limit.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    step_id = uuid.uuid4().hex

    def process_partition(batches: Batches) -> Batches:
        _reset_cache_on_new_step(step_id)
        for result in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(result, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values. It may yield any number of rows matching `schema`."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        return as_columns(result for row in as_rows(batches) for result in func(*row))

    return map_batches(df, process_partition, schema)


def as_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def as_columns(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Transpose rows into the columnar batches that `map_batches` expects."""
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield list(zip(*batch))


@lru_cache(maxsize=1)
def get_worker_cached(build: Callable[..., Kept], *args: Hashable) -> Kept:
    """Return `build(*args)`, cached on the Python worker for later tasks of the same `map_batches` call."""
    return build(*args)


@lru_cache(maxsize=1)
def _reset_cache_on_new_step(step_id: str) -> None:
    """Clear the worker's cache, unless its previous task belonged to the same step."""
    get_worker_cached.cache_clear()
    # Cached objects may contain reference cycles, and array workloads rarely trigger a full garbage collection.
    gc.collect()
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks, and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed. It is shipped once per SparkContext."""
    with _SHIP_LOCK:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = Folder(spark, scratch_folder(spark))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(_ARCHIVE_NAME))
