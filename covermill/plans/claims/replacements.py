"""Resolve claim replacement chains to their original claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY
from covermill.functions.nulls import all_not_null
from covermill.operators.graphs import find_roots
from covermill.sources.tables import read_table


def claim_replacement_chains(claims: DataFrame) -> DataFrame:
    """Return the root claim and chain depth for each replacement claim.

    Replacements are resolved within a feed. If a claim's versions reference different parents, the
    lowest claim ID is used. The outcome is ``broken`` if the chain references a missing claim, and
    ``cycle`` if it contains a cycle.
    """
    nodes = (
        claims.where(all_not_null(*FEED_KEY, "claim_id"))
        .groupBy(*FEED_KEY, F.col("claim_id").alias("node"))
        .agg(F.min("replaces_claim_id").alias("parent"))
    )
    return find_roots(nodes, FEED_KEY).select(
        *FEED_KEY,
        F.col("node").alias("claim_id"),
        "outcome",
        F.col("root").alias("root_claim_id"),
        F.col("depth").cast("int"),
    )


def run_claim_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every corrected claim back to its original."""
    return claim_replacement_chains(read_table(spark, data_dir, "claims"))
