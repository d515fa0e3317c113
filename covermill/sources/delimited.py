"""Read and write CSV extract files losslessly.

The files follow RFC 4180 and start with a header. Null is an empty field and an empty string is
``""``. Quoted values may contain line breaks, so the files are not splittable across tasks: a large
extract should be delivered as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from covermill.sources.schemas import TEXT
from covermill.sources.tables import FILE_STREAM_OPTIONS

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_extract(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV extract files to ``output_dir``, which must not already exist."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.options(**_CSV_OPTIONS, timestampFormat=timestamp_format).csv(output_dir)


def stream_extracts(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the extract files under ``input_dir`` as a stream.

    The raw text of a malformed record is kept in ``unreadable_record``. A header that does not
    match the schema fails the stream, since that file's values would land in the wrong columns.
    """
    read_schema = StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, TEXT)])
    reader = spark.readStream.schema(read_schema).options(
        **_CSV_OPTIONS,
        **FILE_STREAM_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Empty fields are always null; the default nullValue would also turn "" into null.
        nullValue=uuid.uuid4().hex,
        recursiveFileLookup=True,
    )
    return reader.csv(input_dir)
