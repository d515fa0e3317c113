"""Tests for schema validation on read, atomic publishing and the shared scratch directory."""

from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from covermill.sources.published import ConcurrentWriteError, PublishedTable
from covermill.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    create_empty_df,
)
from covermill.sources.scratch import materialize, get_shared_root
from covermill.sources.tables import read_table
from covermill.streaming.claim_dedup import run_stream_claim_dedup
from covermill.streaming.claim_totals import run_stream_claim_metrics
from tests.builders import claim, append_parquet_file, line, sorted_rows


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    lines_df = create_empty_df(spark, SCHEMAS["claim_lines"])
    invalid_df = lines_df.drop("empi_id").withColumn("paid_amount", F.lit("1.5"))
    with pytest.raises(SchemaError, match="empi_id is missing; paid_amount is string"):
        conform_to_schema(invalid_df, "claim_lines")


def test_conform_casts_compatible_numeric_types_and_allows_missing_ingestion_columns(
    spark,
):
    lines_df = create_empty_df(spark, SCHEMAS["claim_lines"]).drop("loaded_at")
    types = {"empi_id": "int", "line_number": "bigint", "paid_amount": "decimal(9,1)"}
    input_df = lines_df.withColumns(
        {name: F.lit(1).cast(dtype) for name, dtype in types.items()}
    )
    assert conform_to_schema(input_df, "claim_lines").dtypes == lines_df.dtypes
    with pytest.raises(SchemaError, match="line_number is double"):
        conform_to_schema(lines_df.withColumn("line_number", F.lit(1.5)), "claim_lines")


def test_conform_rounds_float_amounts_to_cents_and_preserves_string_ids(
    spark, warehouse
):
    lines_df = read_table(spark, warehouse(claim_lines=[line()]), "claim_lines")
    input_df = lines_df.withColumns(
        {"claim_id": F.lit("007-A"), "paid_amount": F.lit(0.1 + 0.2)}
    )
    conformed_df = conform_to_schema(input_df, "claim_lines")
    assert sorted_rows(conformed_df, "claim_id", "paid_amount") == [
        ("007-A", Decimal("0.30"))
    ]


def test_stream_rejects_file_missing_required_column(spark, warehouse, output_dir):
    data_dir = warehouse(claims=[claim(1, claim_status=None)])
    assert run_stream_claim_metrics(spark, data_dir, output_dir=output_dir).count() == 1
    file_path = append_parquet_file(data_dir, "claims", [claim(2, claim_status="D")])
    pq.write_table(pq.read_table(file_path).drop_columns("claim_status"), file_path)
    with pytest.raises(StreamingQueryException, match="lacks the column claim_status"):
        run_stream_claim_metrics(spark, data_dir, output_dir=output_dir)


def test_conform_interprets_timestamp_ntz_as_utc(spark, configure, warehouse):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    lines_df = read_table(spark, warehouse(claim_lines=[line()]), "claim_lines")
    ntz_df = lines_df.withColumn(
        "loaded_at", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00.000007'")
    )
    assert sorted_rows(
        conform_to_schema(ntz_df, "claim_lines").select(F.unix_micros("loaded_at"))
    ) == [(7,)]


def test_read_table_supports_catalog_tables(spark):
    states_df = spark.sql("SELECT 7L AS STATE_ID, 'ST' AS STATE_CODE")
    states_df.createGlobalTempView("jurisdictions")
    states_df.limit(0).createTempView("jurisdictions")
    assert sorted_rows(read_table(spark, "catalog:global_temp", "jurisdictions")) == [
        (7, "ST")
    ]
    assert sorted_rows(read_table(spark, "catalog:", "jurisdictions")) == []


def test_stream_reads_from_catalog_table(spark, warehouse):
    data_dir = warehouse(claims=[claim(), claim()])
    spark.sql(f"CREATE DATABASE landing LOCATION '{data_dir}'")
    spark.catalog.createTable("landing.claims", f"{data_dir}/claims.parquet")
    assert sorted_rows(
        run_stream_claim_dedup(spark, "catalog:landing"), "claim_id"
    ) == [(1,)]


def test_self_overwrite_preserves_existing_reader_snapshot(spark, output_dir):
    table = PublishedTable(spark, output_dir).publish(spark.range(3))
    snapshot_df = table.read()
    table.publish(table.read().where("id > 1"))
    assert sorted_rows(PublishedTable(spark, output_dir).read()) == [(2,)]
    assert snapshot_df.count() == 3


def test_failed_write_preserves_previous_version(spark, output_dir):
    table = PublishedTable(spark, output_dir).publish(spark.range(1))
    failing_col = F.when(
        F.col("id") == 99, F.raise_error("the disk is full")
    ).otherwise(F.col("id"))
    with pytest.raises(PySparkException):
        table.publish(spark.range(100).select(failing_col.alias("id")))
    assert sorted_rows(PublishedTable(spark, output_dir).read()) == [(0,)]


def test_concurrent_write_fails_without_losing_first_commit(spark, output_dir):
    first_writer = PublishedTable(spark, output_dir)
    second_writer = PublishedTable(spark, output_dir)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5, 6))
    assert sorted_rows(PublishedTable(spark, output_dir).read()) == [(0,)]


def test_unpublished_table_returns_initial_rows_or_raises(spark, output_dir):
    assert sorted_rows(
        PublishedTable(spark, output_dir, initial=spark.range(1)).read()
    ) == [(0,)]
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, output_dir).read()


def test_partitioned_table_preserves_special_values_and_overwrites_one_partition(
    spark, output_dir
):
    partition_values = [None, "", "007", "a/b %20=[x]{y}*"]
    df = spark.tvf.posexplode(F.lit(partition_values))
    table = PublishedTable(spark, output_dir).publish_split(df, "col")
    assert sorted_rows(table.read()) == list(enumerate(partition_values))

    table.publish_part(
        table.read([partition_values[3]]).withColumn("pos", F.lit(9)),
        partition_values[3],
    )
    assert sorted_rows(table.read(), "pos") == [(0,), (1,), (2,), (9,)]
    table.publish_part(table.read([""]).withColumn("pos", F.lit(8)), "")
    assert sorted_rows(table.read(), "pos") == [(0,), (2,), (8,), (9,)]
    with pytest.raises(ValueError, match="columns"):
        table.publish_part(spark.range(1), "007")


def test_view_is_refreshed_on_publish_and_on_open(spark, output_dir):
    table = PublishedTable(spark, f"{output_dir}/a `b`", view="followed")
    df = spark.tvf.posexplode(F.lit([None, "x/y"]))
    for published_df in (df.limit(0), df):
        table.publish_split(published_df, "col")
        assert sorted_rows(
            spark.newSession().sql("SELECT * FROM followed")
        ) == sorted_rows(published_df)
    PublishedTable(spark, table.path).publish(df.limit(1))
    PublishedTable(spark, table.path, view="followed")
    assert spark.table("followed").count() == 1


def test_read_table_supports_published_tables(spark, output_dir):
    states_df = spark.sql("SELECT 7L AS state_id, 'ST' AS state_code")
    PublishedTable(spark, f"{output_dir}/jurisdictions").publish(states_df)
    assert sorted_rows(read_table(spark, output_dir, "jurisdictions")) == [(7, "ST")]


def test_unused_folders_excludes_folders_referenced_by_retained_versions(
    spark, output_dir
):
    table = PublishedTable(spark, output_dir).publish(spark.range(1))
    first_file = table.read().inputFiles()[0]
    table.publish(spark.range(2)).append(spark.range(3))
    assert table.unused_folders(keep_versions=3) == []
    [unused_dir] = table.unused_folders(keep_versions=2)
    assert unused_dir in first_file


def test_materialize_writes_under_shared_root(spark):
    shared_root = get_shared_root(spark).removeprefix("file:")
    assert all(shared_root in path for path in materialize(spark.range(3)).inputFiles())


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
