"""Metrics tables shared by multiple populations and partitioned by population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.claim_codes import in_population
from covermill.sources.published import NULL_PARTITION, PublishedTable


def publish_population(
    table: PublishedTable, df: DataFrame, population_id: str | None, **metadata: object
) -> PublishedTable:
    """Overwrite one population's rows (all populations if None) in a single table version.

    Partitions of other populations that were published by their own run are left untouched, and
    their rows in ``df`` are dropped. Rows of any remaining population, which the claim metrics
    report as unenrolled, are kept until the next run.
    """
    if population_id is None:
        return table.publish_split(
            df, "population_id", [*table.parts, NULL_PARTITION], **metadata
        )
    other_populations = [
        partition
        for partition in table.parts
        if partition not in (population_id, NULL_PARTITION)
    ]
    rows_to_publish = df.where(
        ~F.col("population_id").isin(other_populations).eqNullSafe(True)
    )
    partition_col = F.when(in_population(population_id), F.col("population_id"))
    return table.publish_split(
        rows_to_publish, partition_col, [population_id, NULL_PARTITION], **metadata
    )


def get_population_metadata(table: PublishedTable, population_id: str | None) -> dict:
    """Return the metadata recorded by the last run that published the population."""
    return table.note(NULL_PARTITION if population_id is None else population_id)


def read_population_rows(table: PublishedTable, population_id: str | None) -> DataFrame:
    """Read the population's published rows, scanning only its partition."""
    return table.read(None if population_id is None else [population_id])
