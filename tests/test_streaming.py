"""Tests that streaming jobs match the batch result regardless of arrival order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from covermill.jobs import all_jobs
from covermill.operators.expansion import expanding_join
from covermill.sources.published import PublishedTable, output_table
from covermill.specs import load_spec_sql
from covermill.streaming import header_line_match, sinks
from covermill.streaming.claim_dedup import run_stream_claim_dedup
from covermill.streaming.header_line_match import run_stream_header_line_match
from covermill.streaming.lookback_alerts import run_stream_rx_lookback_alerts
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import read_prior_rows_in_window
from tests.builders import SERVICE_DAY, claim, append_parquet_file, line, sorted_rows
from tests.compare import assert_matches_sql
from tests.messy import make_messy_tables

FEEDS = {
    "stream_claim_metrics": ["claims"],
    "stream_claim_dedup": ["claims"],
    "stream_member_month_counts": ["member_months"],
    "stream_header_line_match": ["claims", "claim_lines"],
    "stream_rx_lookback_alerts": ["claims"],
    "stream_received_date_backfill": ["legacy_records"],
}


def crash_after_storing(stream, store, *others):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""

    def store_and_crash(batch_df, batch_id):
        store(batch_df, batch_id)
        raise OSError("the power is off")

    process_stream(stream, store_and_crash, *others)


@pytest.mark.parametrize("name", FEEDS)
def test_out_of_order_stream_matches_sql_after_restart_and_crash(
    spark, warehouse, output_dir, monkeypatch, name
):
    job = all_jobs()[name]
    tables = make_messy_tables(seed=2)
    feed_batches = {
        feed: [tables[feed][start::3] for start in range(3)] for feed in FEEDS[name]
    }
    data_dir = warehouse(
        **{**tables, **{feed: batches[0] for feed, batches in feed_batches.items()}}
    )
    job(spark, data_dir, output_dir=output_dir)

    for feed, batches in feed_batches.items():
        append_parquet_file(data_dir, feed, batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patch.setattr(f"{job.__module__}.process_stream", crash_after_storing)
        job(spark, data_dir, output_dir=output_dir)

    for feed, batches in feed_batches.items():
        a_year_ago = time.time() - timedelta(days=365).total_seconds()
        os.utime(
            append_parquet_file(data_dir, feed, batches[2]), (a_year_ago, a_year_ago)
        )
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir), data_dir, load_spec_sql(name)
    )


def test_headers_are_not_replicated_for_empty_line_history(run, monkeypatch):
    header_counts = []

    def expanding_join_spy(lines, headers, **options):
        header_counts.append(headers.count())
        return expanding_join(lines, headers, **options)

    monkeypatch.setattr(header_line_match, "expanding_join", expanding_join_spy)
    totals_df = run(
        "stream_header_line_match",
        claims=[claim()],
        claim_lines=[line(1, 1), line(1, 2)],
    )
    assert sorted_rows(totals_df, "pair_count", "line_paid") == [(2, 100)]
    # One row for each of the two time buckets that the header's match window overlaps.
    assert sum(header_counts) == 2


def test_header_line_match_handles_duplicates_and_nulls_across_batches(
    spark, warehouse, output_dir
):
    headers = [claim(), claim(), claim(None), claim(loaded_at=None)]
    lines = [line(), line(), line(1, None, None), line(None), line(loaded_at=None)]
    data_dir = warehouse(claims=headers)
    assert run_stream_header_line_match(spark, data_dir, output_dir).isEmpty()
    for feed, rows, expected in [
        ("claim_lines", lines, (6, 200)),
        ("claims", headers, (12, 400)),
    ]:
        append_parquet_file(data_dir, feed, rows)
        totals_df = run_stream_header_line_match(spark, data_dir, output_dir)
        assert sorted_rows(totals_df, "pair_count", "line_paid") == [expected]


def test_late_arriving_visit_clears_only_alerts_within_following_year(
    spark, warehouse, output_dir
):
    day_offsets = (-1, 0, 200, 365, 366)
    fills = [
        claim(offset, SERVICE_DAY + timedelta(offset), form_type="Rx")
        for offset in day_offsets
    ]
    data_dir = warehouse(claims=fills)
    assert run_stream_rx_lookback_alerts(spark, data_dir, output_dir).count() == len(
        day_offsets
    )

    append_parquet_file(data_dir, "claims", [claim(), *fills])
    alerts_df = run_stream_rx_lookback_alerts(spark, data_dir, output_dir)
    assert sorted_rows(alerts_df, "claim_uid") == [("U-1",), ("U366",)]


def test_polling_stream_ingests_new_files_until_stopped(spark, warehouse, output_dir):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while output_table(spark, output_dir, "claim_versions").version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    data_dir = warehouse(claims=[claim(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_stream_claim_dedup, spark, data_dir, output_dir, 1)
        try:
            wait_for_version(1)
            append_parquet_file(data_dir, "claims", [claim(1), claim(2)])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted_rows(future.result(), "claim_id") == [(1,), (2,)]


def test_append_batch_caps_part_count_and_is_idempotent(spark, output_dir, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_PARTS", 8)
    table = PublishedTable(spark, output_dir)
    for batch_id in [*range(9), 8, 9, 9]:
        sinks.append_batch(
            table, spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}"
        )
    assert len(table.parts) == 8
    assert sorted_rows(PublishedTable(spark, output_dir).read()) == [
        (batch_id,) for batch_id in range(10)
    ]


def test_prior_rows_are_limited_to_load_day_window(spark, output_dir):
    table = PublishedTable(spark, output_dir)
    table.publish_part(spark.range(100).toDF("load_day"), "batch-0")
    df = spark.range(50, 51).toDF("load_day")
    prior_df = read_prior_rows_in_window(
        table.publish_part(df, "batch-1"), df, "batch-1", margin_days=1
    )
    assert sorted_rows(prior_df) == [(49,), (50,), (51,)]
