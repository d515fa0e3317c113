"""Array expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal in one JVM call, avoiding the call per element that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
