"""Identify an input table's unprocessed files for incremental ingestion.

Load timestamps are unreliable for this: a late-arriving row may have an old or null load timestamp.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame

from covermill.operators.joins import build_pushdown_filter, filter_by_keys

_FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def has_files(rows: DataFrame) -> bool:
    """Check whether ``rows`` exposes source file metadata. Views and database tables do not."""
    try:
        rows.select(_select_file_metadata(rows))
    except AnalysisException:
        return False
    return True


def files_of(rows: DataFrame) -> DataFrame:
    """Return each source file's path, size and modification time without reading data columns."""
    return rows.select(_select_file_metadata(rows)).distinct()


def filter_by_source_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Filter to rows from the given files. Other files are pruned unless the list is very large."""
    rows_with_metadata = rows.select("*", *_select_file_metadata(rows)).where(
        build_pushdown_filter(files.select("file_path"))
    )
    return filter_by_keys(rows_with_metadata, files).drop(*_FILE_COLUMNS)


def _select_file_metadata(rows: DataFrame) -> list[Column]:
    return [
        rows.metadataColumn("_metadata")[name].alias(name) for name in _FILE_COLUMNS
    ]
