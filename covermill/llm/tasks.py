"""Running Arrow and numpy code inside tasks, on steps of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import covermill
from covermill.llm.ragged import run_starts
from covermill.sources.files import SharedPath
from covermill.sources.scratch import new_scratch_dir

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[object]

CHUNK_BYTES = 1 << 20

# Steps keep arrays per row as well as per byte, so even an empty row takes this much of a step.
_ROW_BYTES = 1 << 10

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``function`` on the batches of each partition. It yields the columns of ``schema``."""
    prepare_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker lives on, and would keep this task's free buffers through all later stages.
        pa.default_memory_pool().release_unused()

    # The name tells the steps apart in plans and event logs.
    run.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    return rows.mapInArrow(run, spark_schema)


def chunk_batches(
    batches: Batches, column: str, step_bytes: int = CHUNK_BYTES
) -> Batches:
    """Cut batches so that each holds at most ``step_bytes`` of a column, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = run_starts((np.cumsum(sizes) - sizes) // step_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by non-null ``keys`` so that none ends inside a group.

    Each comes with the bounds of its groups. The caller sees to it that groups are bounded.
    """
    open_group: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*open_group, batch])
        starts = run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        open_group = [rows.slice(start) for start in starts[-1:]]
    for rows in open_group:
        yield rows, np.array([0, rows.num_rows])


def prepare_session(spark: SparkSession) -> None:
    """Make the session ready to run this library's Python tasks.

    Spark's default batch of 10,000 documents takes tens of megabytes, several times over: outside
    the JVM's heap and again in the worker. So a session without a byte limit of its own gets one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this library even if it is not installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(covermill.__file__).parent
    # A package that was imported from an archive has come with the application's files.
    if package.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        shared = SharedPath(spark, f"{new_scratch_dir(spark, 'package')}.zip")
        shared.create(content.getvalue())
        shared.remove_on_exit()
        spark.sparkContext.addPyFile(shared.uri)
    _contexts_with_package.add(spark.sparkContext)
