"""Working storage in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from covermill.sources.files import SharedPath


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="covermill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/covermill-{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The new directory is removed when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "step")
    rows.write.mode("errorifexists").parquet(scratch_dir)
    SharedPath(spark, scratch_dir).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
