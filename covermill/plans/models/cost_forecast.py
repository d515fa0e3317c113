"""Forecast each member's monthly cost for the next year."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import KNOWN_FORMS, has_form_type, is_not_denied
from covermill.functions.dates import month_bitmask
from covermill.functions.numbers import ratio, sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_tables

_FORM_COUNTS = {form: f"claims_{form}" for form in KNOWN_FORMS}


def build_member_year_features(
    claims: DataFrame, member_months: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Compute monthly ``cost``, utilization and ``next_cost`` per member and enrollment year.

    A year is returned only if the member is also enrolled in the following year.
    """

    def select_in_year_range(df: DataFrame, date_col: str, *columns: str) -> DataFrame:
        in_scope = F.isnotnull("empi_id") & F.col(date_col).between(
            date(start_year, 1, 1), date(end_year, 12, 31)
        )
        return df.where(in_scope).select(
            "empi_id", F.year(date_col).alias("year"), date_col, *columns
        )

    non_denied_claims = claims.where(is_not_denied())
    period_claims = select_in_year_range(
        non_denied_claims, "incurred_from_date", "form_type", "total_paid_charge"
    )
    member_years = (
        union_by_name(period_claims, select_in_year_range(member_months, "month"))
        .groupBy("empi_id", "year")
        .agg(
            F.bit_count(month_bitmask("month")).alias("months"),
            F.bit_count(month_bitmask("incurred_from_date")).alias("months_in_care"),
            sum_or_zero("total_paid_charge").alias("paid"),
            *[
                F.count_if(has_form_type(form)).alias(name)
                for form, name in _FORM_COUNTS.items()
            ],
        )
        .where(F.col("months") > 0)
        .withColumn("cost", ratio("paid", "months"))
    )
    next_year_window = Window.partitionBy("empi_id").orderBy("year").rangeBetween(1, 1)
    with_next_cost = member_years.withColumn(
        "next_cost", F.max("cost").over(next_year_window)
    )
    return with_next_cost.where(F.isnotnull("next_cost"))


def _log_cost(cost_col: str) -> Column:
    return F.log1p(F.greatest(cost_col, F.lit(0.0)))


def _feature_columns() -> dict[str, Column]:
    annualized_features = {
        f"log_{name}": F.log1p(F.col(name) * 12 / F.col("months"))
        for name in (*_FORM_COUNTS.values(), "months_in_care")
    }
    return {
        "log_cost": _log_cost("cost"),
        "log_months": F.log("months"),
        **annualized_features,
    }


def forecast_member_costs(
    claims: DataFrame, member_months: DataFrame, year: int
) -> DataFrame:
    """Predict monthly cost in ``year`` for members enrolled in both that year and the prior year.

    A ridge regression is trained on features from ``year - 2`` and labels from ``year - 1``, which
    avoids leakage from the forecast year. Costs are log-transformed because they are right-skewed.
    The model therefore predicts a member's typical cost, and sums underestimate the total.
    """
    features = _feature_columns()
    labelled_df = materialize(
        build_member_year_features(claims, member_months, year - 2, year).withColumns(
            {**features, "label": _log_cost("next_cost")}
        )
    )
    training_df, scoring_df = (
        labelled_df.where(F.col("year") == year - lag) for lag in (2, 1)
    )
    max_label = training_df.agg(F.max("label")).first()[0]
    if max_label:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        regression = LinearRegression(solver="normal", regParam=0.05)
        scoring_df = (
            Pipeline(stages=[assembler, regression])
            .fit(training_df)
            .transform(scoring_df)
        )
        predicted_cost = F.expm1(
            F.least(F.greatest("prediction", F.lit(0.0)), F.lit(max_label))
        )
    else:
        # With no positive costs to train on, fall back to the prior year's cost.
        predicted_cost = F.greatest("cost", F.lit(0.0))
    return scoring_df.select(
        "empi_id",
        F.col("cost").alias("prior_cost"),
        F.col("next_cost").alias("actual_cost"),
        predicted_cost.alias("predicted_cost"),
    )


def run_member_cost_forecast(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Return each member's predicted monthly cost for a year, with the prior and actual costs."""
    return forecast_member_costs(
        *read_tables(spark, data_dir, "claims", "member_months"), year
    )
