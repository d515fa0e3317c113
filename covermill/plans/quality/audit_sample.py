"""Reproducible stratified sampling of claims for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, KNOWN_FORMS, has_form_type
from covermill.functions.nulls import all_not_null
from covermill.operators.ranking import top_n_per_group
from covermill.sources.tables import read_table

STRATUM_KEY = [*FEED_KEY, "form_type"]


def claim_audit_sample(claims: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` claims per population, source and form type, or all if there are fewer.

    Claims are deduplicated and ranked by a seeded hash, so each is equally likely to be selected
    and the sample does not depend on row order, partitioning or task retries.
    """
    candidates = (
        claims.where(has_form_type(*KNOWN_FORMS) & all_not_null(*FEED_KEY, "claim_uid"))
        .select(*STRATUM_KEY, "claim_uid")
        .distinct()
    )
    stratum_sizes = candidates.groupBy(*STRATUM_KEY).agg(
        F.count("*").alias("stratum_claims")
    )
    sample_hash = F.xxhash64(F.lit(seed), *STRATUM_KEY, "claim_uid")
    sampled_claims = top_n_per_group(
        candidates, STRATUM_KEY, [sample_hash, "claim_uid"], size, "draw_number"
    )
    return sampled_claims.join(stratum_sizes, STRATUM_KEY).select(
        *STRATUM_KEY, "draw_number", "claim_uid", "stratum_claims"
    )


def run_claim_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Draw an equal-sized audit sample from each population, source and form type."""
    return claim_audit_sample(read_table(spark, data_dir, "claims"), size, seed)
