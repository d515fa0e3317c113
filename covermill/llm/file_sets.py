"""Manifest-based commit protocol for files that tasks write in a custom format.

Each task attempt writes uniquely named files and returns one row per file. Spark commits those rows
as the directory's manifest, and readers rely only on the manifest. Files from failed or speculative
attempts are therefore never read, and a directory without a manifest is incomplete::

    base_dir/files/00007-00000-<attempt>.warc.gz
    base_dir/manifest/part-....parquet
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators.joins import get_shuffle_partitions
from covermill.sources.files import SharedPath

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class FileSet:
    """A directory accessible to both Spark and ``pyarrow.fs``, such as on HDFS, S3 or a mount."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> FileSet:
        # Hadoop and Arrow use different URI schemes for S3.
        return cls(SharedPath(spark, base_dir).uri.replace("s3a://", "s3://", 1))

    def create(self, name: str) -> pa.NativeFile:
        filesystem, path = self._locate(name)
        filesystem.create_dir(posixpath.dirname(path))
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_dir = fs.FileSystem.from_uri(self.uri)
        return filesystem, f"{base_dir}/files/{name}"


def attempt_file_names(suffix: str) -> Iterator[str]:
    """Generate file names for this task attempt that sort by partition id, then write order."""
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    return (
        f"{partition_id:07d}-{file_index:05d}-{attempt_id}{suffix}"
        for file_index in count()
    )


def commit_manifest(files: DataFrame, base_dir: str) -> None:
    """Run the tasks that write ``files`` and commit their rows, with the partition id as ``part``.

    Fails before writing any file if the directory already has a manifest.
    """
    files.withColumn("part", F.spark_partition_id()).write.parquet(
        f"{base_dir}/manifest"
    )


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/manifest")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest by file to spread the work: each tiny row refers to a large file."""
    return manifest.repartition(get_shuffle_partitions(manifest), "file")
