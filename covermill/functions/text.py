"""String normalization. Only spaces are trimmed, and only ASCII a-z change case."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII a-z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, returning null if it is unmapped."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, text)
