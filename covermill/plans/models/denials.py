"""Predict claim denials from features available before adjudication."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import ACCEPTED, DENIED, FEED_KEY, PERSON_KEY
from covermill.functions.dates import month_bitmask
from covermill.operators.joins import lookup_join
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_tables

DEMO_TRAINING_END = date(2000, 7, 1)

_CATEGORICAL_FEATURES = [*FEED_KEY, "form_type"]
_NUMERIC_FEATURES = ["log_billed", "billed_unknown", "off_roster"]


def build_labelled_claims(claims: DataFrame, member_months: DataFrame) -> DataFrame:
    """Build features and the ``denied`` label for accepted or denied claims with a service date.

    Paid and allowed amounts depend on adjudication, so they are excluded to avoid target leakage.
    """
    billed = F.col("total_billed_charge")
    adjudicated_claims = claims.where(
        F.col("claim_status").isin(ACCEPTED, DENIED) & F.isnotnull("incurred_from_date")
    ).select(
        *PERSON_KEY,
        F.year("incurred_from_date").alias("year"),
        "claim_uid",
        "incurred_from_date",
        "form_type",
        (F.floor(F.log1p(F.abs(F.zeroifnull(billed))) * 10) / 10).alias("log_billed"),
        billed.isNull().alias("billed_unknown"),
        (F.col("claim_status") == DENIED).cast("int").alias("denied"),
    )
    enrollment_bitmasks = (
        normalize_roster(member_months)
        .groupBy(*PERSON_KEY, F.year("month").alias("year"))
        .agg(month_bitmask("month").alias("listed_months"))
    )
    enrolled_bit = F.getbit(
        F.zeroifnull("listed_months"), F.month("incurred_from_date")
    )
    joined = lookup_join(
        adjudicated_claims, enrollment_bitmasks, on=[*PERSON_KEY, "year"]
    )
    return joined.withColumn("off_roster", enrolled_bit == 0)


def build_denial_pipeline() -> Pipeline:
    """Build a logistic regression pipeline. Feature hashing handles null and unseen categories."""
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES,
                outputCol="categories",
                numFeatures=4096,
            ),
            VectorAssembler(
                inputCols=["categories", *_NUMERIC_FEATURES], outputCol="features"
            ),
            LogisticRegression(
                labelCol="denied", weightCol="count", regParam=0.002, tol=1e-5
            ),
        ]
    )


def predict_claim_denials(
    claims: DataFrame, member_months: DataFrame, split_date: date
) -> DataFrame:
    """Train on claims before ``split_date`` and predict denial probabilities from that date on.

    Claims with identical features and label are aggregated into one weighted row. Billed amounts
    are binned in steps of about 10%, so the training set barely grows with claim volume.
    """
    is_training = F.col("incurred_from_date") < split_date
    training_df = build_labelled_claims(claims.where(is_training), member_months)
    scoring_df = build_labelled_claims(claims.where(~is_training), member_months)
    weighted_df = materialize(
        training_df.groupBy(
            *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES, "denied"
        ).count()
    )
    class_counts = dict(weighted_df.groupBy("denied").sum("count").collect())
    if len(class_counts) == 2:
        scoring_df = build_denial_pipeline().fit(weighted_df).transform(scoring_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # The classifier needs both classes, so fall back to the Laplace-smoothed denial rate.
        probability = F.lit(
            (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        )
    return scoring_df.select(
        "claim_uid",
        "incurred_from_date",
        "denied",
        probability.alias("denial_probability"),
    )


def run_claim_denial_model(
    spark: SparkSession, data_dir: str, split_date: date = DEMO_TRAINING_END
) -> DataFrame:
    """Return the denial probability and actual outcome of each recent claim."""
    return predict_claim_denials(
        *read_tables(spark, data_dir, "claims", "member_months"), split_date
    )
