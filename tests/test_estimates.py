"""Tests that validate sketch estimates and samples against exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from covermill.plans.costs.percentiles import QUANTILES, run_approx_paid_percentiles
from covermill.plans.enrollment.sketches import (
    approx_member_counts,
    build_monthly_member_sketches,
    run_approx_member_counts,
)
from covermill.plans.quality.audit_sample import (
    claim_audit_sample,
    run_claim_audit_sample,
)
from covermill.plans.quality.heavy_claimants import (
    approx_heavy_claimants,
    run_approx_heavy_claimants,
)
from covermill.sources.tables import read_table
from tests.builders import sorted_rows
from tests.compare import fetch


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_member_counts_are_within_tolerance_for_all_periods(spark, data_dir):
    exact_counts = fetch(
        data_dir,
        """
        SELECT population_id, claim_source_description, period, count(DISTINCT empi_id)
        FROM member_months, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all'])
            AS periods (period)
        WHERE COLUMNS(['population_id', 'claim_source_description', 'empi_id', 'month']) IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row[3]
        for row in sorted_rows(run_approx_member_counts(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.03
    )


def test_member_sketches_merge_overlapping_months_at_high_cardinality(spark):
    # Month m contains 100,000 consecutive member IDs starting at 10,000 * m.
    month = (F.col("id") / 100_000).cast("int")
    member_months = spark.range(1_200_000).select(
        F.lit("POP1").alias("population_id"),
        F.lit("SRC0").alias("claim_source_description"),
        (F.col("id") % 100_000 + month * 10_000).alias("empi_id"),
        F.make_date(F.lit(2000), month + 1, F.lit(1)).alias("month"),
    )
    counts = approx_member_counts(build_monthly_member_sketches(member_months))
    expected = {f"2000-{m:02d}": 100_000 for m in range(1, 13)} | {
        "2000": 210_000,
        "all": 210_000,
    }
    assert dict(sorted_rows(counts, "period", "approx_members")) == pytest.approx(
        expected, rel=0.03
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_group = {
        row[:2]: row[2]
        for row in fetch(
            data_dir,
            """
            SELECT population_id, source_description, list_sort(list(paid_amount::DOUBLE))
            FROM claim_lines
            WHERE paid_amount IS NOT NULL AND service_status IS DISTINCT FROM 'D'
            GROUP BY ALL
            """,
        )
    }
    for row in run_approx_paid_percentiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop(row[:2])
        assert row.line_rows == len(amounts)
        for name, quantile in QUANTILES.items():
            low_rank = bisect_left(amounts, row[name])
            high_rank = bisect_right(amounts, row[name])
            assert low_rank < high_rank
            assert low_rank <= (quantile + 0.001) * len(amounts) + 1
            assert high_rank >= (quantile - 0.001) * len(amounts) - 1
    assert not amounts_by_group


def assert_heavy_claimants(result, claim_lines):
    exact_counts = dict(
        claim_lines.where("empi_id IS NOT NULL").groupBy("empi_id").count().collect()
    )
    total = sum(exact_counts.values())
    estimates = dict(
        sorted_rows(
            result.where(F.col("total_lines") == total), "empi_id", "approx_lines"
        )
    )
    assert estimates.keys() >= {
        empi_id for empi_id, n in exact_counts.items() if n * 1000 >= total
    }
    for empi_id, estimate in estimates.items():
        assert (
            total / 2000
            <= exact_counts[empi_id]
            <= estimate
            <= exact_counts[empi_id] + total / 2000
        )


def test_heavy_claimants_have_no_false_negatives(spark, data_dir):
    result = run_approx_heavy_claimants(spark, data_dir)
    assert_heavy_claimants(result, read_table(spark, data_dir, "claim_lines"))


def test_finds_heavy_claimants_when_cardinality_exceeds_sketch_capacity(spark):
    # 100 members are exactly at the threshold; all others have three claim lines each.
    row_id = F.col("id")
    empi_id = F.when(row_id % 1000 < 100, -(row_id % 1000) - 1).otherwise(
        row_id % 100_000
    )
    claim_lines = spark.range(300_000, numPartitions=5).select(empi_id.alias("empi_id"))
    assert_heavy_claimants(
        approx_heavy_claimants(claim_lines, one_in=1000), claim_lines
    )


def strata_by_date(data_dir):
    rows = fetch(
        data_dir,
        """
        SELECT population_id, source_description, form_type, list(claim_uid ORDER BY day, claim_uid)
        FROM (
            SELECT population_id, source_description, form_type, claim_uid,
                   min(incurred_from_date) AS day
            FROM claims GROUP BY ALL
        )
        WHERE form_type IN ('I', 'P', 'Rx') AND COLUMNS(* EXCLUDE (day)) IS NOT NULL
        GROUP BY ALL
        """,
    )
    return {row[:3]: row[3] for row in rows}


def test_audit_sample_has_expected_size_per_stratum(spark, data_dir):
    sample = run_claim_audit_sample(spark, data_dir).collect()
    strata = strata_by_date(data_dir)
    assert {row[:3] for row in sample} == strata.keys()
    for stratum, claims in strata.items():
        sampled = [row for row in sample if row[:3] == stratum]
        assert sorted(row.draw_number for row in sampled) == [
            *range(1, min(25, len(claims)) + 1)
        ]
        assert len({row.claim_uid for row in sampled} & set(claims)) == len(sampled)
        assert {row.stratum_claims for row in sampled} == {len(claims)}


def test_audit_sample_is_not_biased_by_claim_date(spark, sample_dir):
    strata = strata_by_date(sample_dir)
    is_early = [
        claims.index(row.claim_uid) < len(claims) / 2
        for row in run_claim_audit_sample(spark, sample_dir).collect()
        if len(claims := strata[row[:3]]) >= 50
    ]
    assert len(is_early) >= 500 and 0.4 <= sum(is_early) / len(is_early) <= 0.6


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(spark, messy_dir):
    claims = read_table(spark, messy_dir, "claims")
    claims_with_duplicates = claims.union(claims.where("claim_id < 300")).repartition(5)
    sample = sorted_rows(claim_audit_sample(claims, size=25, seed=42))
    assert sample == sorted_rows(
        claim_audit_sample(claims_with_duplicates, size=25, seed=42)
    )
    assert sample != sorted_rows(claim_audit_sample(claims, size=25, seed=43))
