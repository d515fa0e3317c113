"""Codes of the legacy licensing system and their mappings to target values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName, as_column
from covermill.functions.text import empty_to_null, recode

# Domain for license types in the legacy code table.
LICENSE_TYPE_DOMAIN = "LIC_TYPE_CD"

# Maps each legacy license type code to its target license class.
CODE_TO_CLASS = {
    "BANR": "BB",
    "AJ": "ADJ",
    "BA": "BB",
    "AJDHS": "ADJ",
    "RPRDCR": "PRO",
    "NPRDCR": "PRO",
    "RPAJ": "PAD",
    "NPAJ": "PAD",
    "TRPRDCR": "TMP",
    "RSL": "SLB",
    "NSL": "SLB",
    "LSEB": "LSB",
    "LSEP": "LSP",
    "MGA": "MGA",
}

# Exact-match replacements for legacy descriptions; these take precedence over the cleanup rules.
DESCRIPTION_OVERRIDES = {"Ind Adjust - Designate": "Adjust"}

# The legacy tables: agents, agencies, surplus-lines brokers, adjusters and viatical brokers.
AGENT_TABLE = "ag002"
AGENCY_TABLE = "ay002"
SURPLUS_LINES_TABLE = "el002"
ADJUSTER_TABLE = "pa002"
VIATICAL_TABLE = "vc002"
LEGACY_TABLES = (
    AGENT_TABLE,
    AGENCY_TABLE,
    SURPLUS_LINES_TABLE,
    ADJUSTER_TABLE,
    VIATICAL_TABLE,
)

# Maps each legacy table to its received-date column.
LEGACY_DATE_COLUMNS = {table: f"{table[:2]}recddt" for table in LEGACY_TABLES}

# Maps class descriptions to the legacy table that stores their licenses' received dates.
ADJUSTER_CLASS = "Adjust"
CLASS_TO_TABLE = {
    "Prod": AGENT_TABLE,
    "S Lines": SURPLUS_LINES_TABLE,
    ADJUSTER_CLASS: ADJUSTER_TABLE,
}

# Sentinel for an unknown date in the legacy tables.
ZERO_DATE = "00000000"


def map_license_class(legacy_code: ColumnOrName) -> Column:
    """Trim a legacy code and map it to its license class, or null if it is unmapped."""
    return recode(F.trim(legacy_code), CODE_TO_CLASS)


def extract_class_description(legacy_description: ColumnOrName) -> Column:
    """Strip the first word and the "Individual" qualifier from a legacy description.

    ``Resident Producer Individual`` becomes ``Producer``. Returns null if the result is empty.
    """
    text = F.trim(legacy_description)
    after_first_word = F.trim(F.regexp_replace(text, r"^\S*", ""))
    cleaned = F.replace(after_first_word, F.lit(" Individual"))
    return F.coalesce(recode(text, DESCRIPTION_OVERRIDES), empty_to_null(cleaned))


def is_date_populated(legacy_date: ColumnOrName) -> Column:
    """Check that a legacy date is neither empty nor ``ZERO_DATE``. It may still be malformed."""
    return ~as_column(legacy_date).isin("", ZERO_DATE)
