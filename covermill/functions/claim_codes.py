"""Keys, form types, statuses and benefit codes for claims and enrollment data.

Codes are matched exactly, including case: ``RX`` and ``p`` are unknown form types, and ``d`` is not
a denial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed is the data from one source for one population.
FEED_KEY = ["population_id", "source_description"]
FEED_MONTH_KEY = [*FEED_KEY, "month_date_id"]

# The most selective column comes first: Spark sorts fastest when the leading key has few ties.
PERSON_KEY = ["empi_id", *FEED_KEY]
PERSON_MONTH_KEY = ["empi_id", "month_date_id", *FEED_KEY]
CLAIM_KEY = ["claim_id", *PERSON_KEY]

# Claim form types.
INSTITUTIONAL = "I"
PROFESSIONAL = "P"
PHARMACY = "Rx"
KNOWN_FORMS = [INSTITUTIONAL, PROFESSIONAL, PHARMACY]

# Claim and service line statuses.
ACCEPTED = "A"
DENIED = "D"
REVERSED = "R"

# Benefit groups: the coverage types a claim can require.
MED = "med"
RX = "rx"

# Case-insensitive patterns for the free-text benefit type. A benefit such as "Pharm Only" covers
# pharmacy claims but does not count toward pharmacy membership.
MEDICAL_BENEFIT = "%medical%"
PHARMACY_CLAIM_BENEFIT = "%pharm%"
PHARMACY_MEMBER_BENEFIT = "%pharmacy%"


def is_not_denied(status_col: str = "claim_status") -> Column:
    """Check that the status is not a denial. A null status counts as not denied."""
    return F.col(status_col).isNull() | (F.col(status_col) != DENIED)


def has_form_type(*form_types: str) -> Column:
    return F.col("form_type").isin(*form_types)


def benefit_group() -> Column:
    """Map a claim's form type to its benefit group, or null for unknown form types."""
    return F.when(has_form_type(INSTITUTIONAL, PROFESSIONAL), MED).when(
        has_form_type(PHARMACY), RX
    )


def has_benefit_type(pattern: str) -> Column:
    return F.col("benefit_type").ilike(pattern)


def covers_benefit_group(group: str) -> Column:
    """Check whether an enrollment row's benefit type covers claims in the benefit group."""
    return has_benefit_type({MED: MEDICAL_BENEFIT, RX: PHARMACY_CLAIM_BENEFIT}[group])


def benefit_group_column(group: Column, suffix: str) -> Column:
    """Select ``med_SUFFIX`` or ``rx_SUFFIX`` based on ``group``, or null for any other group."""
    return F.when(group == MED, F.col(f"{MED}_{suffix}")).when(
        group == RX, F.col(f"{RX}_{suffix}")
    )


def in_population(population_id: str | None) -> Column:
    """Check whether a row belongs to the population. None matches any non-null population."""
    population = F.col("population_id")
    return (
        population.isNotNull() if population_id is None else population == population_id
    )


def in_feeds(population_id: str | None, sources: Sequence[str]) -> Column:
    """Check whether a row belongs to the population and comes from one of the sources."""
    return in_population(population_id) & F.col("source_description").isin(*sources)
