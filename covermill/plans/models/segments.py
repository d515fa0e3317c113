"""Cluster members into segments by utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    INSTITUTIONAL,
    KNOWN_FORMS,
    PHARMACY,
    PROFESSIONAL,
    has_form_type,
    is_not_denied,
)
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table

CLAIM_COUNTS = {
    "institutional_claims": INSTITUTIONAL,
    "professional_claims": PROFESSIONAL,
    "pharmacy_claims": PHARMACY,
}

# K-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
_NUM_KMEANS_RUNS = 2


def segment_members_by_utilization(claims: DataFrame, num_segments: int) -> DataFrame:
    """Count each member's claims by form type and assign a k-means segment from the log counts.

    Segments are numbered from lowest to highest utilization. Members with identical counts are
    aggregated into one weighted point, so training iterations do not scan member-level rows.
    """
    member_claim_counts = materialize(
        claims.where(
            F.isnotnull("empi_id") & is_not_denied() & has_form_type(*KNOWN_FORMS)
        )
        .groupBy("empi_id")
        .agg(
            *[
                F.count_if(has_form_type(form)).alias(name)
                for name, form in CLAIM_COUNTS.items()
            ]
        )
    )
    features = array_to_vector(F.array(*[F.log1p(name) for name in CLAIM_COUNTS]))
    weighted_points = materialize(
        member_claim_counts.groupBy(*CLAIM_COUNTS).count().orderBy(*CLAIM_COUNTS)
    )
    if weighted_points.isEmpty():
        return member_claim_counts.withColumn("segment", F.lit(0))

    training_df = weighted_points.withColumn("features", features)
    # The default solver fails when there are fewer distinct points than segments.
    models = [
        KMeans(
            k=num_segments, weightCol="count", seed=seed, tol=0.01, solver="row"
        ).fit(training_df)
        for seed in range(_NUM_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_utilization = [
        (center.sum(), cluster)
        for cluster, center in enumerate(best_model.clusterCenters())
    ]
    cluster_to_segment = F.lit(
        [sorted(cluster_utilization).index(entry) for entry in cluster_utilization]
    )
    return best_model.transform(
        member_claim_counts.withColumn("features", features)
    ).select(
        *member_claim_counts.columns,
        cluster_to_segment[F.col("prediction")].alias("segment"),
    )


def run_member_utilization_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6
) -> DataFrame:
    """Segment members by institutional, professional and pharmacy utilization."""
    return segment_members_by_utilization(
        read_table(spark, data_dir, "claims"), num_segments
    )
