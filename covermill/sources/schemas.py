"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


class SchemaError(ValueError):
    """An input table is missing a required column or has a column of the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. The limit lets the optimizer prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


_ROSTER_COLUMNS = {
    "empi_id": LONG,
    "population_id": TEXT,
    "enrollment_source_description": TEXT,
    "claim_source_description": TEXT,
    "payer_name": TEXT,
    "plan_name": TEXT,
    "benefit_type": TEXT,
    "month": DATE,
    "month_date_id": INT,
    "cms_exclusion_ind": INT,
}

SCHEMAS = {
    "claims": build_schema(
        claim_id=LONG,
        claim_uid=TEXT,
        population_id=TEXT,
        source_description=TEXT,
        empi_id=LONG,
        form_type=TEXT,
        claim_status=TEXT,
        incurred_from_date=DATE,
        incurred_from_month=DATE,
        incurred_from_month_id=INT,
        paid_date=DATE,
        total_paid_charge=MONEY,
        total_billed_charge=MONEY,
        adjudicated_payer_allowed_amount=MONEY,
        replaces_claim_id=LONG,
        loaded_at=TIMESTAMP,
        remark=TEXT,
    ),
    "claim_lines": build_schema(
        claim_id=LONG,
        line_number=INT,
        population_id=TEXT,
        source_description=TEXT,
        empi_id=LONG,
        service_status=TEXT,
        paid_amount=MONEY,
        billed_amount=MONEY,
        service_allowed_amount=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "member_months": build_schema(**_ROSTER_COLUMNS),
    "enrollment_changes": build_schema(
        change_id=LONG, action=TEXT, **_ROSTER_COLUMNS, loaded_at=TIMESTAMP
    ),
    "member_info": build_schema(
        empi_id=LONG,
        cms_member_info_type=TEXT,
        effective_period_start_dt_id=INT,
    ),
    "utilization": build_schema(
        kind=TEXT,
        population_id=TEXT,
        source_description=TEXT,
        month_date_id=INT,
        member_enrolled_ind=INT,
        acute_count=LONG,
        acute_days_total=LONG,
        acute_days_avg=DecimalType(9, 2),
        ed_admit_to_ip_count=LONG,
        accountable_provider_visit_count=LONG,
        non_specialist_visit_count=LONG,
        specialist_visit_count=LONG,
    ),
    "jurisdictions": build_schema(state_id=LONG, state_code=TEXT),
    "license_classes": build_schema(
        license_class_id=LONG,
        jurisdiction_id=LONG,
        license_class=TEXT,
        license_class_desc=TEXT,
        user_created=TEXT,
        date_created=TIMESTAMP,
        user_last_modified=TEXT,
        date_last_modified=TIMESTAMP,
        entity_type_ind=TEXT,
        isdrlprequired=TEXT,
        effective_date=DATE,
        termination_date=DATE,
        appt_allowed=TEXT,
        pdb_code=TEXT,
        appt_level=TEXT,
        be_loa_rel_type_id=LONG,
        branch_office_ind=TEXT,
        dhs_ind=TEXT,
        iscerequired=TEXT,
        fedexchflag=TEXT,
        targets_by_loa=TEXT,
        residency_ind=TEXT,
        ind_loa_rel_type_id=LONG,
        report_gen_flag=TEXT,
        naic_class=TEXT,
        process_type=TEXT,
        loa_level_expire_ind=TEXT,
        overwrite_order=LONG,
        display_mailing_address_ext=TEXT,
        display_bus_address_ext=TEXT,
        exam_level_ind=TEXT,
        targets_by_loa_group_code=TEXT,
        version_ol=LONG,
        allow_filings=TEXT,
        isactive=TEXT,
    ),
    "legacy_codes": build_schema(
        cddmn_name=TEXT,
        ddval_cd=TEXT,
        long_dscr=TEXT,
        beg_dte=DATE,
        end_dte=DATE,
    ),
    "licenses": build_schema(
        license_id=LONG,
        agent_id=LONG,
        license_status_code=TEXT,
        license_class_id=LONG,
        jurisdiction_id=LONG,
        received_date=DATE,
        user_last_modified=TEXT,
        date_last_modified=TIMESTAMP,
        process_type=TEXT,
    ),
    "agents": build_schema(
        agent_id=LONG,
        npn=TEXT,
        individual_id=LONG,
        global_entity_id=LONG,
        organization_id=LONG,
        oin=TEXT,
    ),
    "identity_aliases": build_schema(global_entity_id=LONG, scn=TEXT),
    "legacy_records": build_schema(legacy_table=TEXT, pridno=TEXT, recddt=TEXT),
}

# Ingestion metadata that not every warehouse stores. The monthly reports do not require it.
OPTIONAL_COLUMNS = frozenset({"replaces_claim_id", "loaded_at", "remark"})

# IDs that are only used in comparisons, so a warehouse may store them as strings.
ID_COLUMNS = frozenset({"claim_id", "replaces_claim_id", "empi_id"})


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and cast compatible types to match it.

    Warehouses differ in integer width and in whether timestamps have a time zone; those without
    one are treated as UTC. Amounts of any numeric type are rounded to cents. String claim and
    person IDs stay strings, and extra columns pass through unchanged.

    Raises:
        SchemaError: If any columns are missing or mistyped. The message lists all of them.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in SCHEMAS[table]:
        name, expected_type = field.name, field.dataType
        if name not in actual_types:
            if name not in OPTIONAL_COLUMNS:
                errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type and not (
            name in ID_COLUMNS and actual_types[name] == TEXT
        ):
            casts[name] = _safe_cast(F.col(name), actual_types[name], expected_type)
            if casts[name] is None:
                errors.append(
                    f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
                )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _safe_cast(
    column: Column, actual_type: DataType, expected_type: DataType
) -> Column | None:
    """Cast to the expected type, or return None if that would require parsing or truncating."""
    match actual_type, expected_type:
        case IntegralType(), IntegralType():
            return column.cast(expected_type)
        case NumericType(), DecimalType():
            return column.cast(expected_type)
        case TimestampNTZType(), TimestampType():
            return F.concat(column.cast(TEXT), F.lit("Z")).cast(expected_type)
    return None
