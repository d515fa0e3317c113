"""Detection of inconsistent payer name spellings in the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.sources.tables import read_table


def payer_name_variants(member_months: DataFrame) -> DataFrame:
    """Find payer names that differ from the canonical spelling only in case or whitespace.

    The payer table matches names exactly, so each variant lowers its payer's member count and
    inflates that payer's PMPM. The canonical spelling is the one with the most roster rows.
    """
    normalized_name = F.upper(F.trim(F.regexp_replace("payer", r"\s+", " ")))
    spellings = (
        member_months.where(F.isnotnull("payer_name"))
        .groupBy(F.col("payer_name").alias("payer"))
        .agg(
            F.count("*").alias("roster_rows"),
            F.count_distinct("empi_id").alias("members"),
        )
        .withColumn("cleaned", normalized_name)
    )
    most_frequent = F.min_by("payer", F.struct(-F.col("roster_rows"), "payer"))
    canonical_names = spellings.groupBy("cleaned").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        spellings.join(canonical_names, "cleaned")
        .where(F.col("payer") != F.col("usual_spelling"))
        .select("payer", "usual_spelling", "roster_rows", "members")
    )


def run_payer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spellings that split one payer into several rows of the payer table."""
    return payer_name_variants(read_table(spark, data_dir, "member_months"))
