"""Tests for loading extract files and upserting claim versions."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from covermill.operators.changes import union_by_name
from covermill.plans.intake.file_load import run_claims_file_load
from covermill.plans.intake.latest_versions import (
    current_claims,
    merge_claim_batch,
    run_claims_latest_upsert,
)
from covermill.sources.delimited import write_extract
from covermill.sources.published import output_table
from covermill.sources.schemas import SCHEMAS
from covermill.sources.tables import read_table
from tests.builders import claim, append_parquet_file, sorted_rows
from tests.compare import assert_same_rows

HEADER = ",".join(SCHEMAS["claims"].names)


def test_file_load_is_lossless_and_idempotent(spark, messy_dir, tmp_path, output_dir):
    claims = read_table(spark, messy_dir, "claims")
    write_extract(claims.repartition(3), f"{tmp_path}/monday")
    for _ in range(2):
        run_claims_file_load(spark, str(tmp_path), output_dir)
    table_names = ("loaded_claims", "quarantined_claims")
    stored = union_by_name(
        *[output_table(spark, output_dir, name).read() for name in table_names]
    )
    assert_same_rows(stored.select(claims.columns).toArrow(), claims.toArrow())


def test_first_matching_validation_rule_takes_precedence(
    spark, warehouse, tmp_path, output_dir
):
    rows_by_day = {
        "monday": [claim(remark="é😀"), claim(empi_id=None, form_type="X")],
        "tuesday": [
            claim(remark=""),
            claim(form_type="RX", incurred_from_month_id=None),
            claim(incurred_from_month_id=20000315),
            claim(incurred_from_date=None),
        ],
    }
    for day, rows in rows_by_day.items():
        write_extract(
            read_table(spark, warehouse(claims=rows), "claims"), f"{tmp_path}/{day}"
        )
        totals = run_claims_file_load(spark, str(tmp_path), output_dir)
    assert sorted_rows(totals.drop("source_description")) == [
        ("accepted", 2, 200, 2, 2),
        ("bad_month", 2, 200, 0, 0),
        ("missing_key", 1, 100, 0, 0),
        ("unknown_form", 1, 100, 0, 0),
    ]


def test_malformed_record_is_quarantined_with_raw_text(spark, tmp_path, output_dir):
    # Both records are synthetic: one is truncated and the other has a non-numeric amount.
    records = ["1,U1,POP1", "2,U2,POP1,SRC0,1,P,A,2000-03-15,,20000301,,lots,,,,,"]
    Path(tmp_path, "extract.csv").write_text("\n".join([HEADER, *records, ""]))
    run_claims_file_load(spark, str(tmp_path), output_dir)
    quarantine = output_table(spark, output_dir, "quarantined_claims").read()
    actual = sorted_rows(quarantine, "verdict", "unreadable_record")
    assert actual == [("unreadable", text) for text in records]


def test_load_fails_on_header_mismatch(spark, tmp_path, output_dir):
    swapped_header = HEADER.replace("claim_id,claim_uid", "claim_uid,claim_id")
    Path(tmp_path, "extract.csv").write_text(f"{swapped_header}\n1,2\n")
    with pytest.raises(StreamingQueryException):
        run_claims_file_load(spark, str(tmp_path), output_dir)
    assert output_table(spark, output_dir, "loaded_claims").version == 0


def test_upsert_is_independent_of_batching_order_and_replays(
    spark, messy_dir, tmp_path
):
    claims = read_table(spark, messy_dir, "claims")
    merge_claim_batch(claims, f"{tmp_path}/at_once")
    for batch_id in (2, 0, 1, 2):
        batch = claims.where(F.pmod(F.hash(*claims.columns), 3) == batch_id)
        merge_claim_batch(batch, f"{tmp_path}/in_thirds")

    for open_table in (
        current_claims,
        partial(output_table, name="unidentified_claims"),
    ):
        single_batch = open_table(spark, f"{tmp_path}/at_once").read()
        multi_batch = open_table(spark, f"{tmp_path}/in_thirds").read()
        assert_same_rows(multi_batch.toArrow(), single_batch.toArrow())
        assert not multi_batch.isEmpty() and multi_batch.exceptAll(claims).isEmpty()


def test_quarantine_retains_each_batch_from_same_location_once(
    spark, warehouse, output_dir
):
    data_dir = warehouse()
    first_file = append_parquet_file(data_dir, "claims", [claim(1, claim_uid=None)] * 2)
    run_claims_latest_upsert(spark, data_dir, output_dir)
    first_file.unlink()
    for claim_id in (2, 3):
        append_parquet_file(data_dir, "claims", [claim(claim_id, claim_uid=None)])
        run_claims_latest_upsert(spark, data_dir, output_dir)
    quarantine = output_table(spark, output_dir, "unidentified_claims").read()
    assert sorted_rows(quarantine, "claim_id") == [(1,), (1,), (2,), (3,)]
