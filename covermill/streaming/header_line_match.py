"""Incremental join of claim headers to the lines loaded within one day of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import CLAIM_KEY, FEED_KEY, is_not_denied
from covermill.functions.dates import MICROS_PER_DAY, utc_date
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.operators.expansion import expanding_join
from covermill.sources.published import output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import stream_table
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import (
    LOAD_DAY_COLUMN,
    append_batch,
    read_prior_rows_in_window,
)

PAIRS_TABLE = "header_line_pairs"


def deliveries(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Union non-denied headers and lines (batch or streaming) with non-null keys and load times."""
    headers = claims.where(is_not_denied()).select(
        *CLAIM_KEY, "loaded_at", F.lit(True).alias("is_header")
    )
    lines = claim_lines.where(is_not_denied("service_status")).select(
        *CLAIM_KEY,
        "loaded_at",
        F.lit(False).alias("is_header"),
        "line_number",
        "paid_amount",
    )
    return union_by_name(headers, lines).where(all_not_null(*CLAIM_KEY, "loaded_at"))


def collapse_duplicate_headers(delivered: DataFrame) -> DataFrame:
    """Collapse duplicate headers into one row with a ``copies`` count, to avoid join fan-out."""
    grouped_headers = delivered.where("is_header").groupBy(delivered.columns)
    collapsed_df = union_by_name(
        grouped_headers.agg(F.count("*").alias("copies")),
        delivered.where(~F.col("is_header")),
    )
    return collapsed_df.withColumn(LOAD_DAY_COLUMN, F.unix_date(utc_date("loaded_at")))


def join_new_pairs(new_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Join collapsed headers to lines, returning the pairs in which at least one side is new.

    The join key includes a two-day time bucket, and each header can match two buckets. So even a
    claim that is resent for years is compared only with rows loaded around the same time.
    """

    def time_bucket(offset_days: int = 0) -> Column:
        return F.shiftright(F.col(LOAD_DAY_COLUMN) + offset_days, 1)

    # Prior lines join only to new headers, so two prior rows are never paired.
    combined_df = union_by_name(
        new_df.withColumn("is_new", F.lit(True)),
        prior_df.withColumn("is_new", F.lit(False)),
    )
    line_is_new_flags = F.lit([True])
    # Replicate new headers only if there are prior lines to join them to.
    if not prior_df.where(~F.col("is_header")).isEmpty():
        line_is_new_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
            line_is_new_flags
        )
    headers = (
        combined_df.where("is_header")
        .withColumn("period", F.explode(F.array(time_bucket(-1), time_bucket(1))))
        .select(
            *CLAIM_KEY,
            "period",
            F.explode(line_is_new_flags).alias("is_new"),
            *[F.col(name).alias(f"header_{name}") for name in ("loaded_at", "copies")],
        )
    )
    lines = combined_df.where(~F.col("is_header")).withColumn("period", time_bucket())
    load_gap_micros = F.abs(
        F.unix_micros("loaded_at") - F.unix_micros("header_loaded_at")
    )
    return (
        expanding_join(lines, headers, on=[*CLAIM_KEY, "period", "is_new"], how="inner")
        .where(load_gap_micros <= MICROS_PER_DAY)
        .select(
            *CLAIM_KEY,
            "header_loaded_at",
            F.col("loaded_at").alias("line_loaded_at"),
            "line_number",
            "paid_amount",
            "header_copies",
        )
    )


def aggregate_daily_pair_totals(pairs: DataFrame) -> DataFrame:
    """Count pairs and sum line paid amounts per feed and header load date (UTC)."""
    copies = F.col("header_copies")
    return pairs.groupBy(
        *FEED_KEY, utc_date("header_loaded_at").alias("load_date")
    ).agg(
        F.sum(copies).alias("pair_count"),
        sum_or_zero(F.col("paid_amount") * copies).cast("double").alias("line_paid"),
    )


def run_stream_header_line_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Store the header and line pairs as both feeds arrive, and return their daily totals.

    Either side may arrive arbitrarily late, so a stream-stream join would keep both feeds in its
    state forever. They are stored in a Parquet table instead, and each batch reads only a few days.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    stream = deliveries(
        *[stream_table(spark, data_dir, t) for t in ("claims", "claim_lines")]
    )
    empty_df = collapse_duplicate_headers(create_empty_df(spark, stream.schema))
    deliveries_table = output_table(
        spark, output_dir, "header_line_deliveries", initial=empty_df
    )
    pairs_table = output_table(
        spark, output_dir, PAIRS_TABLE, initial=join_new_pairs(empty_df, empty_df)
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_batch(
            deliveries_table,
            collapse_duplicate_headers(batch_df).sortWithinPartitions(LOAD_DAY_COLUMN),
            batch_name,
        )
        new_df = deliveries_table.read([batch_name])
        prior_df = read_prior_rows_in_window(
            deliveries_table, new_df, batch_name, margin_days=1
        )
        append_batch(pairs_table, join_new_pairs(new_df, prior_df), batch_name)

    process_stream(stream, process_batch, pairs_table, poll_seconds)
    return aggregate_daily_pair_totals(pairs_table.read())
