"""Tests that expanding joins match standard joins and avoid partition skew."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from covermill.operators import expansion
from covermill.operators.expansion import expanding_join
from covermill.plans.licensing.legacy_lookup import (
    run_license_legacy_lookup,
    run_received_date_candidates,
)
from covermill.plans.pharmacy.lookback import run_rx_lookback_gaps
from covermill.sources.scratch import cached
from covermill.sources.tables import read_tables
from covermill.streaming.header_line_match import (
    collapse_duplicate_headers,
    deliveries,
    join_new_pairs,
)
from tests import builders as make
from tests.compare import assert_same_rows

PARTITIONS = 24


@pytest.fixture
def assert_even(configure):
    configure("spark.sql.shuffle.partitions", str(PARTITIONS))

    def check(df, expected_count):
        sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(sizes) == expected_count
            and max(sizes) <= 3 * expected_count / PARTITIONS
        )

    return check


@pytest.mark.parametrize("how", ["left", "inner"])
def test_expanding_join_matches_standard_join(spark, no_broadcasts, how):
    def build_df(name, rows_per_key):
        keys = [key for key, count in rows_per_key.items() for _ in range(count)]
        return spark.createDataFrame(
            [(key, i // 2) for i, key in enumerate(keys)], ["key", name]
        )

    facts = build_df("a", {1: 3, 2: 900, 3: 1, 4: 2, None: 40})
    first_lookup = build_df("b", {1: 50, 2: 4, 3: 1, None: 40})
    second_lookup = build_df("c", {1: 60, 3: 2, 5: 9, None: 40})
    expected = facts.join(first_lookup, "key", how).join(second_lookup, "key", how)
    joined = expanding_join(facts, first_lookup, second_lookup, on=["key"], how=how)
    assert_same_rows(joined.toArrow(), expected.toArrow())


def test_task_count_scales_with_rows_despite_low_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    df = spark.range(1_400_000)
    joined = expanding_join(df, df.withColumn("b", F.lit(0)), on=["id"], how="inner")
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_400_000 and max(sizes) <= 500_000


def test_high_cardinality_keys_are_shuffled_before_counting(spark, monkeypatch):
    plans = []

    def record_plan_and_cache(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cached(df)

    monkeypatch.setattr(expansion, "cached", record_plan_and_cache)
    single_partition = spark.range(0, 1_200_000, 1, 1).select(
        F.greatest("id", F.lit(400_000)).alias("id")
    )
    expanding_join(single_partition, spark.range(10), on=["id"])
    count_inputs = re.findall(
        r"partial_count.*\n(?:.*Project .*\n)*\W*(\w+) (.*)", plans[-1]
    )
    assert [operator for operator, _ in count_inputs] == ["Filter", "Exchange"]
    assert re.fullmatch(r"\(xxhash64\(.*\) = -?\d+\)", dict(count_inputs)["Filter"])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_join_handles_hot_rare_and_null_keys(
    spark, no_broadcasts, assert_even, monkeypatch, how
):
    def build_df(name, rows_per_key, unique_keys):
        keys = [key for key, count in rows_per_key.items() for _ in range(count)] + [
            *unique_keys
        ]
        return spark.createDataFrame(
            [(key, i // 2) for i, key in enumerate(keys)], ["key", name]
        )

    monkeypatch.setattr(expansion, "_ROWS_PER_TASK", 500)
    facts = build_df("a", {1: 10_000, 2: 200, None: 40}, range(10, 3_000))
    lookup = build_df("b", {1: 4, 2: 200, None: 40}, range(2_000, 4_000))
    expected = facts.join(lookup, "key", how).toArrow()
    joined = expanding_join(facts, lookup, on=["key"], how=how)
    assert_same_rows(joined.toArrow(), expected)
    assert_even(joined, expected.num_rows)


@pytest.mark.parametrize(
    "job", [run_license_legacy_lookup, run_received_date_candidates]
)
def test_avoids_skew_for_hot_key_in_four_legacy_tables(
    spark, warehouse, assert_even, job
):
    tables = warehouse(
        jurisdictions=[make.STATE],
        license_classes=[make.license_class(1, "ADJ", "Adjust")],
        licenses=[make.license_row(1, 1, 1)],
        agents=[make.agent(1)],
        identity_aliases=[make.alias(1, "K")],
        legacy_records=[
            make.record(table, "K", f"{year}0101")
            for table in ("ay002", "el002", "pa002", "vc002")
            for year in range(1970, 1995)
        ],
    )
    assert_even(job(spark, tables), 25**4)


def test_avoids_skew_for_member_with_many_fills_and_visits(
    spark, warehouse, assert_even
):
    visits = [make.claim(n, make.SERVICE_DAY - timedelta(n)) for n in range(400)]
    fills = [make.claim(n, form_type="Rx") for n in range(500)]
    assert_even(
        run_rx_lookback_gaps(spark, warehouse(claims=visits + fills)), 400 * 500
    )


def test_avoids_skew_for_claim_with_many_headers_and_lines(
    spark, warehouse, assert_even
):
    headers = [
        make.claim(loaded_at=make.LOAD_TIME + timedelta(seconds=n))
        for n in range(2_000)
    ]
    tables = warehouse(
        claims=headers, claim_lines=[make.line(1, n % 3) for n in range(100)]
    )
    batch = collapse_duplicate_headers(
        deliveries(*read_tables(spark, tables, "claims", "claim_lines"))
    )
    assert_even(join_new_pairs(batch, batch.limit(0)), 2_000 * 100)
