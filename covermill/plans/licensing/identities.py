"""Entity resolution for agent records that refer to the same licensee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.nulls import all_not_null
from covermill.operators.changes import union_by_name
from covermill.operators.graphs import connected_components
from covermill.operators.joins import lookup_join
from covermill.plans.licensing.numbers import BACKFILL_STATUSES, ENTITY
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table, read_tables


def build_identity_edges(agents: DataFrame, identity_aliases: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between agents sharing a national producer number, entity or alias.

    Agents that share an identifier link only to the one with the lowest id, which yields the same
    connected components as linking all pairs. An entity's aliases map to its lowest agent id.
    """
    min_agent_ids = agents.groupBy(ENTITY).agg(F.min("agent_id").alias("agent_id"))
    aliases = identity_aliases.where(all_not_null(ENTITY, "scn")).select(ENTITY, "scn")
    identifier_sources = {
        "npn": agents,
        ENTITY: agents,
        "scn": lookup_join(aliases, min_agent_ids, on=[ENTITY], how="inner"),
    }
    identifiers = union_by_name(
        *[
            df.where(F.isnotnull(column)).select(
                F.lit(column).alias("kind"),
                F.col(column).cast("string").alias("identifier"),
                F.col("agent_id").alias("b"),
            )
            for column, df in identifier_sources.items()
        ]
    ).transform(materialize)
    shared_ids = (
        identifiers.groupBy("kind", "identifier")
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .where(F.col("a") < F.col("last"))
    )
    return lookup_join(
        identifiers, shared_ids, on=["kind", "identifier"], how="inner"
    ).select("a", "b")


def licensee_identity_clusters(
    agents: DataFrame, identity_aliases: DataFrame
) -> DataFrame:
    """Return each agent's cluster id (the lowest agent id in its component) and cluster size."""
    edges = build_identity_edges(agents, identity_aliases)
    components = materialize(connected_components(edges).toDF("agent_id", "component"))
    clusters = components.groupBy("component").agg(
        F.min("agent_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_members = lookup_join(components, clusters, on=["component"])
    return agents.join(cluster_members, "agent_id", "left").select(
        "agent_id",
        F.coalesce("cluster_id", "agent_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def duplicate_licenses(licenses: DataFrame, clusters: DataFrame) -> DataFrame:
    """Find classes that a licensee holds in one jurisdiction under multiple agent records.

    Only licenses with a status in ``BACKFILL_STATUSES`` are considered.
    """
    eligible_licenses = licenses.where(
        F.col("license_status_code").isin(*BACKFILL_STATUSES)
        & all_not_null("jurisdiction_id", "license_class_id")
    )
    per_agent = eligible_licenses.groupBy(
        "agent_id", "jurisdiction_id", "license_class_id"
    ).agg(
        F.count("*").alias("licenses"),
        F.min("license_id").alias("first"),
        F.max("license_id").alias("last"),
    )
    return (
        per_agent.join(clusters.where(F.col("cluster_size") > 1), "agent_id")
        .groupBy("cluster_id", "jurisdiction_id", "license_class_id")
        .agg(
            F.sum("licenses").alias("license_count"),
            F.count("*").alias("agent_count"),
            F.min("first").alias("first_license_id"),
            F.max("last").alias("last_license_id"),
        )
        .where(F.col("agent_count") > 1)
    )


def run_licensee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agent records by licensee, matching transitively on shared identifiers."""
    return licensee_identity_clusters(
        *read_tables(spark, data_dir, "agents", "identity_aliases")
    )


def run_duplicate_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that would become duplicates if a licensee's agent records were merged."""
    licenses = read_table(spark, data_dir, "licenses")
    return duplicate_licenses(licenses, run_licensee_identity_clusters(spark, data_dir))
