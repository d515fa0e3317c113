"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory safely: it deletes the old files before the new ones are
complete. Each write therefore goes to a new directory, and a small version manifest, created last,
lists the directories that make up the table::

    claim_metrics/data/<random name>/part-....parquet
    claim_metrics/versions/0000000002.json

A failed write leaves the previous version current. This module never deletes data. For SQL users, a
table can maintain a catalog view over its current directories.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covermill.functions import ColumnOrName, as_column
from covermill.sources.files import SharedPath
from covermill.sources.schemas import create_empty_df
from covermill.sources.scratch import resolve_output_dir

logger = logging.getLogger(__name__)

# Name of the partition that holds rows with a null partition value.
NULL_PARTITION = "\0null"

# Spark writes empty strings and nulls to the same partition directory, so values get a prefix.
_PARTITION_COLUMN = "part"
_PARTITION_VALUE_PREFIX = "v"


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version after this one had opened the table."""


class PublishedTable:
    """A table of named partitions ("parts"), such as one per population, snapshot or micro-batch.

    An instance sees the version that was current when it was opened, plus its own commits.

    Args:
        initial: The DataFrame that reads return until the first version is published.
        view: The name of a catalog view to keep in sync with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        view: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.version = 0
        self._initial = initial
        self._view = view
        self._folders: dict[str, str] = {}
        self._notes: dict[str, dict] = {}
        self._schema = StructType()
        self._versions = SharedPath(spark, f"{path}/versions")
        if latest_manifest := next(self._versions.names("*.json"), None):
            self._adopt(json.loads((self._versions / latest_manifest).read_text()))

    @property
    def parts(self) -> list[str]:
        """Names of the table's partitions, oldest first."""
        return list(self._folders)

    def note(self, part: str) -> dict:
        """Return the metadata from a partition's last write, even if the partition was dropped."""
        return dict(self._notes.get(part, {}))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or only the named partitions, ignoring any that do not exist."""
        if self.version == 0:
            if self._initial is None:
                raise FileNotFoundError(f"nothing has been published at {self.path}")
            return self._initial
        names = self.parts if parts is None else parts
        paths = [
            f"{self.path}/{self._folders[name]}"
            for name in names
            if name in self._folders
        ]
        if not paths:
            return create_empty_df(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def publish(
        self, df: DataFrame, part: str = "all", **metadata: object
    ) -> PublishedTable:
        """Overwrite the whole table with ``df``, which may be derived from it.

        In all publish methods, extra keyword arguments are stored as metadata of the written
        partitions; see :meth:`note`.
        """
        return self._commit({}, {part: self._write(df)}, df.schema, metadata)

    def publish_part(
        self, df: DataFrame, part: str, **metadata: object
    ) -> PublishedTable:
        """Add or overwrite one partition, leaving the others unchanged."""
        self._require_own_columns(df)
        return self._commit(self._folders, {part: self._write(df)}, df.schema, metadata)

    def publish_split(
        self,
        df: DataFrame,
        by: ColumnOrName,
        replacing: Sequence[str] | None = None,
        **metadata: object,
    ) -> PublishedTable:
        """Publish one partition per string value of ``by``, with nulls in ``NULL_PARTITION``.

        Args:
            replacing: The partitions to drop even if ``df`` has no rows for them. Defaults to all.
        """
        dropped = self.parts if replacing is None else replacing
        retained = {
            name: folder
            for name, folder in self._folders.items()
            if name not in dropped
        }
        if retained:
            self._require_own_columns(df)
        prefixed_df = df.withColumn(
            _PARTITION_COLUMN, F.concat(F.lit(_PARTITION_VALUE_PREFIX), as_column(by))
        )
        folder = self._write(prefixed_df, _PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}={_PARTITION_VALUE_PREFIX}"
        written = {}
        for name in SharedPath(self.spark, f"{self.path}/{folder}").names(
            f"{_PARTITION_COLUMN}=*"
        ):
            part = (
                unquote(name.removeprefix(prefix))
                if name.startswith(prefix)
                else NULL_PARTITION
            )
            written[part] = f"{folder}/{name}"
        return self._commit(
            retained, written, df.schema, metadata, also_noted=replacing or ()
        )

    def append(self, df: DataFrame) -> PublishedTable:
        """Append ``df`` as a partition named after the new version."""
        return self.publish_part(df, f"version-{self.version + 1}")

    def append_if_any(self, df: DataFrame) -> bool:
        """Append ``df`` if it has rows or no version exists yet. Return whether it had rows."""
        self._require_own_columns(df)
        folder = self._write(df)
        written_df = self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
        has_rows = not written_df.isEmpty()
        if has_rows or self.version == 0:
            self._commit(
                self._folders, {f"version-{self.version + 1}": folder}, df.schema, {}
            )
        return has_rows

    def merge_parts(
        self, parts: Sequence[str], merged_df: DataFrame | None = None
    ) -> PublishedTable:
        """Compact partitions into one, replacing their rows with ``merged_df`` if given."""
        retained = {
            name: folder for name, folder in self._folders.items() if name not in parts
        }
        folder = self._write(self.read(parts) if merged_df is None else merged_df)
        return self._commit(
            retained, {f"version-{self.version + 1}": folder}, self._schema, {}
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories that the latest versions do not reference, for external cleanup.

        Call this only while no job is writing to the table, since an uncommitted write looks unused.
        """
        referenced = {
            folder.split("/")[1]
            for name in islice(self._versions.names("*.json"), max(keep_versions, 1))
            for folder in json.loads((self._versions / name).read_text())[
                "folders"
            ].values()
        }
        data_path = SharedPath(self.spark, f"{self.path}/data")
        return [
            f"{data_path}/{name}"
            for name in data_path.names("*")
            if name not in referenced
        ]

    def _require_own_columns(self, df: DataFrame) -> None:
        if self.version and df.schema.simpleString() != self._schema.simpleString():
            raise ValueError(f"the rows do not have the columns of {self.path}")

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _commit(
        self,
        retained: Mapping[str, str],
        written: Mapping[str, str],
        schema: StructType,
        metadata: Mapping[str, object],
        also_noted: Sequence[str] = (),
    ) -> PublishedTable:
        version = self.version + 1
        metadata_by_part = self._notes | dict.fromkeys(
            [*written, *also_noted], metadata
        )
        manifest = {
            "version": version,
            "folders": {**retained, **written},
            "notes": {part: entry for part, entry in metadata_by_part.items() if entry},
            "schema": schema.jsonValue(),
        }
        try:
            (self._versions / f"{version:010d}.json").create_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version}"
            ) from error
        self._adopt(manifest)
        logger.info("published version %d of %s", version, self.path)
        return self

    def _adopt(self, manifest: Mapping) -> None:
        self.version = manifest["version"]
        self._folders = dict(manifest["folders"])
        self._notes = dict(manifest.get("notes", {}))
        self._schema = StructType.fromJson(manifest["schema"])
        if self._view:
            self._point_view()

    def _point_view(self) -> None:
        """Sync the catalog view. Also runs on open, to recover from a crash right after a commit."""
        column_types = {
            _quote_identifier(field.name): field.dataType.simpleString()
            for field in self._schema
        }
        selects = [
            f"SELECT {', '.join(column_types)} FROM parquet.{_quote_identifier(f'{self.path}/{folder}')}"
            for folder in self._folders.values()
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        query = " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
        # Replacing a view drops it first, whereas ALTER VIEW is atomic.
        command = "ALTER" if self.spark.catalog.tableExists(self._view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self._view} AS {query}")


def output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    initial: DataFrame | None = None,
    view: str | None = None,
) -> PublishedTable:
    """Open the table ``name`` in a job's output directory."""
    return PublishedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}", initial, view
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
