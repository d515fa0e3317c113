"""Reference SQL queries that define each job's expected output under the demo settings.

Each ``NAME.sql`` is stored next to its job's code. The queries are written for DuckDB and favor
clarity over speed; the tests compare job output against them. A ``${other}`` placeholder expands to
the contents of ``other.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a job has a SQL spec. SQL cannot express models, sketches or samples."""
    return name in _SPEC_FILES


def load_spec_sql(name: str) -> str:
    """Return a job's fully expanded query, which reads views named after the input tables."""
    template = Template(_SPEC_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: load_spec_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )
