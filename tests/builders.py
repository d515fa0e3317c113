"""Builders for synthetic input rows with defaults, so tests override only the relevant columns."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from covermill.sources.schemas import SCHEMAS

STATE_ID = 7
STATE = {"state_id": STATE_ID, "state_code": "ST"}
SERVICE_DAY = date(2000, 3, 15)
LOAD_TIME = datetime(2000, 4, 1, 12, tzinfo=UTC)

_PERSON = {"population_id": "POP1", "source_description": "SRC0", "empi_id": 1}


def to_month_date_id(day: date) -> int:
    return day.year * 10000 + day.month * 100 + 1


def claim(
    claim_id: int | None = 1, day: date = SERVICE_DAY, paid=100, **overrides
) -> dict:
    return {
        **_PERSON,
        "claim_id": claim_id,
        "claim_uid": f"U{claim_id}",
        "form_type": "P",
        "claim_status": "A",
        "incurred_from_date": day,
        "incurred_from_month": day.replace(day=1),
        "incurred_from_month_id": to_month_date_id(day),
        "paid_date": day,
        "total_paid_charge": paid,
        "total_billed_charge": 200,
        "adjudicated_payer_allowed_amount": 150,
        "loaded_at": LOAD_TIME,
        **overrides,
    }


def line(
    claim_id: int | None = 1, line_number: int | None = 1, paid=50, **overrides
) -> dict:
    return {
        **_PERSON,
        "claim_id": claim_id,
        "line_number": line_number,
        "service_status": "A",
        "paid_amount": paid,
        "billed_amount": 100,
        "service_allowed_amount": 75,
        "loaded_at": LOAD_TIME,
        **overrides,
    }


def enrollment(empi_id: int | None = 1, day: date = SERVICE_DAY, **overrides) -> dict:
    return {
        "empi_id": empi_id,
        "population_id": "POP1",
        "enrollment_source_description": "FEED_A",
        "claim_source_description": "SRC0",
        "payer_name": "First Payer",
        "plan_name": "Basic",
        "benefit_type": "Major Medical",
        "month": day.replace(day=1),
        "month_date_id": to_month_date_id(day),
        "cms_exclusion_ind": 0,
        **overrides,
    }


def enrollment_change_row(
    change_id: int, action: str | None, empi_id: int | None = 1, **overrides
) -> dict:
    row = enrollment(empi_id, **{"loaded_at": LOAD_TIME, **overrides})
    return {"change_id": change_id, "action": action, **row}


def utilization_row(kind: str, **overrides) -> dict:
    return {
        "kind": kind,
        "population_id": "POP1",
        "source_description": "SRC0",
        "month_date_id": to_month_date_id(SERVICE_DAY),
        "member_enrolled_ind": 1,
        **overrides,
    }


def legacy_code(
    code: str | None, description: str | None = "Resident Agent", **overrides
) -> dict:
    return {
        "cddmn_name": "LIC_TYPE_CD",
        "ddval_cd": code,
        "long_dscr": description,
        "beg_dte": date(1990, 1, 1),
        **overrides,
    }


def license_class(
    class_id: int, code: str | None, description: str | None, **overrides
) -> dict:
    return {
        "license_class_id": class_id,
        "jurisdiction_id": STATE_ID,
        "license_class": code,
        "license_class_desc": description,
        "user_last_modified": "someone",
        **overrides,
    }


def license_row(
    license_id: int, agent_id: int | None, class_id: int | None, **overrides
) -> dict:
    return {
        "license_id": license_id,
        "agent_id": agent_id,
        "license_status_code": "Y",
        "license_class_id": class_id,
        "jurisdiction_id": STATE_ID,
        "user_last_modified": "someone",
        **overrides,
    }


def agent(agent_id: int, **overrides) -> dict:
    return {"agent_id": agent_id, "global_entity_id": agent_id, **overrides}


def alias(entity_id: int | None, scn: str | None) -> dict:
    return {"global_entity_id": entity_id, "scn": scn}


def record(legacy_table: str, id_number: str | None, received_date: str | None) -> dict:
    return {"legacy_table": legacy_table, "pridno": id_number, "recddt": received_date}


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> Path:
    """Append one Parquet file to a table. Columns missing from a row are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    assert all(name in schema.names for row in rows for name in row)
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    path = Path(data_dir, f"{table_name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.stem}")
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), temp_path)
    return temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir``. Tables that are not provided are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
