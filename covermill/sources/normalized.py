"""Build denormalized input tables from a normalized warehouse schema.

Each function takes a callable that reads a table by name. Foreign-key-to-primary-key joins run
directly on the file scans, so adaptive query execution can apply its skew join optimization.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.license_codes import LEGACY_DATE_COLUMNS

Reader = Callable[[str], DataFrame]


def _assemble_utilization(read: Reader) -> DataFrame:
    admissions = read("admissions").withColumn("kind", F.lit("admission"))
    encounters = read("encounters").withColumn("kind", F.lit("encounter"))
    return admissions.unionByName(encounters, allowMissingColumns=True)


def _assemble_legacy_records(read: Reader) -> DataFrame:
    tables = [
        read(table_name).select(
            F.lit(table_name).alias("legacy_table"),
            "pridno",
            F.col(date_col).alias("recddt"),
        )
        for table_name, date_col in LEGACY_DATE_COLUMNS.items()
    ]
    return reduce(DataFrame.union, tables)


def _assemble_agents(read: Reader) -> DataFrame:
    individuals = read("individual").select("individual_id", "global_entity_id")
    organizations = read("organization").select("organization_id", "oin")
    agents_with_entity_id = read("agent").join(individuals, "individual_id", "left")
    return agents_with_entity_id.join(organizations, "organization_id", "left")


def _assemble_licenses(read: Reader) -> DataFrame:
    statuses = read("license_status").select("license_status_id", "license_status_code")
    return read("license").join(statuses, "license_status_id", "left")


ASSEMBLERS: dict[str, Callable[[Reader], DataFrame]] = {
    "utilization": _assemble_utilization,
    "legacy_records": _assemble_legacy_records,
    "agents": _assemble_agents,
    "licenses": _assemble_licenses,
}
