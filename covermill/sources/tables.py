"""Batch and streaming readers for input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from covermill.sources.files import SharedPath
from covermill.sources.normalized import ASSEMBLERS
from covermill.sources.published import PublishedTable
from covermill.sources.schemas import (
    DATE,
    ID_COLUMNS,
    INT,
    LONG,
    MONEY,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    TEXT,
    SchemaError,
    conform_to_schema,
)

CATALOG_PREFIX = "catalog:"

FILE_STREAM_OPTIONS = {
    # Split a backlog across several micro-batches.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark silently skips a late file that is over a week older than the newest one.
    "maxFileAge": "36500d",
}

# For each streamed data type, a SQL literal that never occurs in the source data.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\uffffabsent\uffff'",
    INT: "-2147483611",
    LONG: "-9223372036854775711",
    DATE: "DATE '9997-11-13'",
    MONEY: "-9999999999999997.11",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate its schema.

    ``data_dir`` is a directory or ``catalog:DATABASE``; see :func:`scan_table`. A missing table is
    built from its normalized source tables, if it has an assembler.
    """
    if table in ASSEMBLERS and not _table_exists(spark, data_dir, table):
        try:
            return conform_to_schema(
                ASSEMBLERS[table](partial(scan_table, spark, data_dir)), table
            )
        except AnalysisException as error:
            raise SchemaError(
                f"{data_dir} has neither the table {table} nor its parts"
            ) from error
    return conform_to_schema(scan_table(spark, data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read and validate several input tables, returning them in the order given.

    An ID that is a string in any table is cast to string in all, so that joins never parse it.
    """
    # Opening a table is I/O-bound (file listings and footers), so open them concurrently.
    with ThreadPoolExecutor() as pool:
        dfs = list(pool.map(partial(read_table, spark, data_dir), tables))
    string_columns = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }
    for name in string_columns & ID_COLUMNS:
        dfs = [
            (
                df.withColumn(name, F.col(name).cast(TEXT))
                if name in map(str.lower, df.columns)
                else df
            )
            for df in dfs
        ]
    return dfs


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table from an input location, without validating or casting.

    In a directory, a published table takes precedence over ``TABLE.parquet``, which may be a file
    or a directory. ``catalog:DATABASE`` reads from the catalog, and ``catalog:`` alone uses the
    current database.
    """
    if name := _resolve_catalog_name(data_dir, table):
        return spark.table(name)
    if _is_published(spark, data_dir, table):
        return PublishedTable(spark, f"{data_dir}/{table}").read()
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream, using its declared schema.

    A micro-batch fails if one of its files is missing a required column that the stream uses.
    """
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if name := _resolve_catalog_name(data_dir, table):
        return conform_to_schema(reader.table(name), table)
    path = f"{data_dir}/{table}.parquet"
    if SharedPath(spark, path).is_file():
        # The file source accepts a directory or a glob, but not the path of a single file.
        path = f"{data_dir}/{{{table}.parquet}}"
    return _stream_validated_files(reader, path, table)


def _stream_validated_files(
    reader: DataStreamReader, path: str, table: str
) -> DataFrame:
    """Stream Parquet files, detecting missing columns by the sentinel default Spark fills in."""
    schema, validated_columns = StructType(), {}
    for field in SCHEMAS[table]:
        name = field.name
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType)
        if name in OPTIONAL_COLUMNS or not sentinel:
            schema.add(field)
            continue
        schema.add(name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        error = F.raise_error(f"a file of table {table} lacks the column {name}")
        validated_columns[name] = F.when(
            F.col(name) == F.expr(sentinel), error
        ).otherwise(F.col(name))
    return reader.schema(schema).parquet(path).withColumns(validated_columns)


def _is_published(spark: SparkSession, data_dir: str, table: str) -> bool:
    return SharedPath(spark, f"{data_dir}/{table}/versions").exists()


def _table_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    if name := _resolve_catalog_name(data_dir, table):
        return spark.catalog.tableExists(name)
    parquet_path = SharedPath(spark, f"{data_dir}/{table}.parquet")
    return parquet_path.exists() or _is_published(spark, data_dir, table)


def _resolve_catalog_name(data_dir: str, table: str) -> str | None:
    if not data_dir.startswith(CATALOG_PREFIX):
        return None
    database = data_dir.removeprefix(CATALOG_PREFIX)
    return f"{database}.{table}" if database else table
