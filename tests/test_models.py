"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from covermill.operators.changes import update_where
from covermill.plans.models.anomalies import ANOMALY_FEATURES, run_claim_anomaly_scores
from covermill.plans.models.cost_forecast import (
    forecast_member_costs,
    run_member_cost_forecast,
)
from covermill.plans.models.denials import (
    DEMO_TRAINING_END,
    predict_claim_denials,
    run_claim_denial_model,
)
from covermill.plans.models.segments import (
    CLAIM_COUNTS,
    run_member_utilization_segments,
)
from covermill.sources.tables import read_tables
from covermill.specs import load_spec_sql
from tests.builders import SERVICE_DAY, claim, enrollment, line, sorted_rows
from tests.compare import assert_matches_sql, fetch

MONTHLY_COSTS = """
    SELECT empi_id, year, coalesce(paid, 0)::DOUBLE / months AS cost
    FROM (
        SELECT empi_id, year(month) AS year, count(DISTINCT month(month)) AS months
        FROM member_months GROUP BY ALL
    )
    LEFT JOIN (
        SELECT empi_id, year(incurred_from_date) AS year, sum(total_paid_charge) AS paid
        FROM claims WHERE claim_status IS DISTINCT FROM 'D' GROUP BY ALL
    ) USING (empi_id, year)
"""


def consecutive_year_costs_sql(year):
    return f"""
        SELECT empi_id, before.cost AS prior_cost, after.cost AS actual_cost
        FROM ({MONTHLY_COSTS}) AS before JOIN ({MONTHLY_COSTS}) AS after USING (empi_id)
        WHERE before.year = {year - 1} AND after.year = {year}
    """


def test_denial_model_meets_auc_threshold_and_beats_baseline_log_loss(
    spark, sample_dir
):
    predictions = run_claim_denial_model(spark, sample_dir).toPandas()
    denied = predictions.denied == 1
    probability = predictions.denial_probability
    roc_auc = (probability.rank()[denied].mean() - (denied.sum() + 1) / 2) / sum(
        ~denied
    )
    assert roc_auc >= 0.66

    def log_loss(p):
        return -np.log(np.where(denied, p, 1 - p)).mean()

    [(baseline_rate,)] = fetch(
        sample_dir,
        f"""SELECT avg((claim_status = 'D')::INT) FROM claims
            WHERE claim_status IN ('A', 'D') AND incurred_from_date < '{DEMO_TRAINING_END}'""",
    )
    assert log_loss(probability) < log_loss(baseline_rate)


def test_denial_model_scores_all_holdout_claims_without_label_leakage(spark, messy_dir):
    claims, member_months = read_tables(spark, messy_dir, "claims", "member_months")
    scored_df = predict_claim_denials(claims, member_months, DEMO_TRAINING_END)
    assert_matches_sql(
        scored_df.where(F.col("denial_probability").between(0, 1)).drop(
            "denial_probability"
        ),
        messy_dir,
        f"""SELECT claim_uid, incurred_from_date, (claim_status = 'D')::INT AS denied FROM claims
            WHERE claim_status IN ('A', 'D') AND incurred_from_date >= '{DEMO_TRAINING_END}'""",
    )
    relabeled_df = update_where(
        claims,
        (F.col("incurred_from_date") >= DEMO_TRAINING_END)
        & (F.col("claim_status") == "A"),
        {"claim_status": "D", "total_paid_charge": None, "paid_date": None},
    )
    rescored_df = predict_claim_denials(relabeled_df, member_months, DEMO_TRAINING_END)
    assert np.allclose(
        *[sorted_rows(df, "denial_probability") for df in (scored_df, rescored_df)]
    )


def test_denial_model_falls_back_to_smoothed_rate_without_training_denials(
    spark, warehouse
):
    data_dir = warehouse(claims=[claim(1), claim(2), claim(3, DEMO_TRAINING_END)])
    assert sorted_rows(run_claim_denial_model(spark, data_dir)) == [
        ("U3", DEMO_TRAINING_END, 0, 0.25)
    ]


def test_cost_forecast_ranks_members_and_beats_median_baseline(spark, sample_dir):
    forecast = run_member_cost_forecast(spark, sample_dir).toPandas()
    assert forecast.predicted_cost.rank().corr(forecast.actual_cost.rank()) >= 0.45

    def log_mae(predicted):
        return np.abs(
            np.log1p(predicted) - np.log1p(forecast.actual_cost.clip(lower=0))
        ).mean()

    prior_median = np.median(
        [cost for *_, cost in fetch(sample_dir, consecutive_year_costs_sql(1999))]
    )
    assert log_mae(forecast.predicted_cost) < log_mae(prior_median)


def test_cost_forecast_does_not_leak_target_year_claims(spark, messy_dir):
    claims, member_months = read_tables(spark, messy_dir, "claims", "member_months")
    forecast_df = forecast_member_costs(claims, member_months, 2000)
    valid_df = forecast_df.where(F.col("predicted_cost").between(0, 1e18)).drop(
        "predicted_cost"
    )
    assert_matches_sql(valid_df, messy_dir, consecutive_year_costs_sql(2000))

    history_only_df = forecast_member_costs(
        claims.where("incurred_from_date < '2000'"), member_months, 2000
    )
    assert np.allclose(
        *[
            sorted_rows(df, "empi_id", "predicted_cost")
            for df in (forecast_df, history_only_df)
        ]
    )


@pytest.mark.parametrize("years", [(1999, 2000), (1998, 1999, 2000)])
def test_cost_forecast_falls_back_to_prior_cost_with_at_most_one_training_member(
    spark, warehouse, years
):
    data_dir = warehouse(
        claims=[claim(1, date(1999, 5, 5), paid=80)],
        member_months=[enrollment(1, date(year, 1, 1)) for year in years],
    )
    assert sorted_rows(run_member_cost_forecast(spark, data_dir)) == [
        (1, 80, 0, pytest.approx(80))
    ]


def test_six_segments_explain_most_variance_and_are_ordered_by_utilization(
    spark, sample_dir
):
    members = run_member_utilization_segments(spark, sample_dir).toPandas()
    features = np.log1p(members[list(CLAIM_COUNTS)])
    segments = features.groupby(members.segment)
    within_cluster_sse = ((features - segments.transform("mean")) ** 2).to_numpy().sum()
    assert (
        within_cluster_sse
        <= 0.32 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert list(segments.mean().sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4, 5]
    assert members.groupby(list(CLAIM_COUNTS)).segment.nunique().max() == 1


def test_all_members_are_segmented_with_exact_claim_counts(spark, messy_dir):
    members_df = run_member_utilization_segments(spark, messy_dir)
    assert_matches_sql(
        members_df.where(F.col("segment").between(0, 5)).drop("segment"),
        messy_dir,
        """
        SELECT empi_id, count(*) FILTER (form_type = 'I') AS institutional_claims,
               count(*) FILTER (form_type = 'P') AS professional_claims,
               count(*) FILTER (form_type = 'Rx') AS pharmacy_claims
        FROM claims
        WHERE empi_id IS NOT NULL AND claim_status IS DISTINCT FROM 'D'
          AND form_type IN ('I', 'P', 'Rx')
        GROUP BY ALL
        """,
    )


def test_members_with_identical_utilization_form_one_segment(spark, warehouse):
    data_dir = warehouse(claims=[claim(empi_id=1), claim(empi_id=2)])
    members_df = run_member_utilization_segments(spark, data_dir)
    assert sorted_rows(members_df, "empi_id", "segment") == [(1, 0), (2, 0)]


def test_injected_anomalies_rank_first_with_expected_main_signal(spark, warehouse):
    typical_amounts = {n: 90 + n % 20 for n in range(200)}
    institutional_amounts = {n: 9000 + n for n in range(200, 260)}
    claims = [claim(n, paid=paid) for n, paid in typical_amounts.items()]
    claims += [
        claim(n, paid=paid, total_billed_charge=20_000, form_type="I")
        for n, paid in institutional_amounts.items()
    ]
    claims += [
        claim(-1, total_billed_charge=20_000),
        claim(-2, paid_date=SERVICE_DAY - timedelta(30)),
        claim(-3),
        claim(-4),
    ]
    lines = [
        line(n, paid=paid)
        for n, paid in (typical_amounts | institutional_amounts).items()
    ]
    lines += [line(-1, paid=100), line(-2, paid=100), line(-3, paid=5)]
    lines += [line(-4, line_number, paid=1) for line_number in range(100)]
    scores_df = run_claim_anomaly_scores(
        spark, warehouse(claims=claims * 2, claim_lines=lines)
    )
    assert dict(
        sorted_rows(scores_df.where("review_rank <= 4"), "claim_id", "main_signal")
    ) == {
        -1: "billed_amount",
        -2: "lag_days",
        -3: "line_gap",
        -4: "line_count",
    }


def test_anomaly_features_use_latest_claim_version(spark, messy_dir):
    scores_df = run_claim_anomaly_scores(spark, messy_dir)
    assert_matches_sql(
        scores_df.drop("anomaly_score", "main_signal", "review_rank"),
        messy_dir,
        f"""
        SELECT claim_id, empi_id, population_id, source_description, claim_uid, form_type,
               total_billed_charge::DOUBLE AS billed_amount,
               total_paid_charge::DOUBLE AS paid_amount,
               paid_amount / nullif(billed_amount, 0) AS paid_share,
               coalesce(lines, 0) AS line_count,
               (total_paid_charge - line_paid)
                   / nullif(greatest(abs(paid_amount), abs(line_paid)), 0) AS line_gap,
               (paid_date - incurred_from_date)::INT AS lag_days
        FROM (
            SELECT DISTINCT ON (claim_id, empi_id, population_id, source_description, claim_uid) *
            FROM claims
            ORDER BY loaded_at DESC, total_paid_charge DESC, claim_status DESC,
                     incurred_from_date DESC, form_type DESC, total_billed_charge DESC,
                     paid_date DESC
        )
        LEFT JOIN ({load_spec_sql("line_totals")})
            USING (claim_id, empi_id, population_id, source_description)
        WHERE claim_status IS DISTINCT FROM 'D'
        """,
    )


def test_anomaly_scores_and_ranks_match_brute_force(spark, messy_dir):
    ranked = (
        run_claim_anomaly_scores(spark, messy_dir).orderBy("review_rank").toPandas()
    )
    assert list(ranked.review_rank) == [*range(1, len(ranked) + 1)]
    assert ranked.anomaly_score.is_monotonic_decreasing

    for _, peer_group in ranked.groupby(
        ["source_description", "form_type"], dropna=False
    ):
        sum_squares = np.zeros(len(peer_group))
        for feature in ANOMALY_FEATURES:
            values = (
                peer_group[feature].abs()
                if feature.endswith("_amount")
                else peer_group[feature]
            )
            log_values = np.sign(values) * np.floor(np.log1p(values.abs()) * 100) / 100
            if log_values.notna().any():
                q1, median, q3 = np.nanpercentile(
                    log_values, [25, 50, 75], method="inverted_cdf"
                )
                sum_squares += (
                    (log_values - median) / max((q3 - q1) / 1.349, 0.15)
                ).fillna(0) ** 2
        assert np.allclose(peer_group.anomaly_score, np.sqrt(sum_squares))
