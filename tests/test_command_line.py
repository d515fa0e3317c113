"""Tests for settings and the command-line interface."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from covermill import cli
from covermill.jobs import all_jobs
from covermill.settings import (
    DEMO_MIGRATION,
    DEMO_REPORT,
    MigrationSettings,
    ReportSettings,
    SettingsError,
    read_settings,
)
from tests.builders import claim, sorted_rows

ROOT = Path(__file__).parent.parent
EXAMPLE = ROOT / "settings.example.toml"


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "bad",
    [
        {"population_id": ""},
        {"sources": ()},
        {"sources": "SRC0"},
        {"excluded_plans": ("PLAN_X", None)},
        {"begin": date(2001, 1, 1)},
        {"begin": date(1999, 2, 2)},
        {"end": "2000-11-01"},
        {"as_of": datetime(2001, 1, 1)},
    ],
)
def test_invalid_setting_raises_error_with_field_name(bad):
    with pytest.raises(SettingsError, match=next(iter(bad))):
        replace(DEMO_REPORT, **bad)


def test_example_file_matches_demo_settings():
    assert read_settings(EXAMPLE, ReportSettings) == DEMO_REPORT
    assert read_settings(EXAMPLE, MigrationSettings) == DEMO_MIGRATION


def test_job_reads_settings_file_and_writes_result(spark, main, warehouse, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(EXAMPLE.read_text().replace("POP1", "POP2"))
    data_dir = warehouse(claims=[claim(1), claim(2, population_id="POP2")])
    main(
        "trailing_claims",
        data_dir,
        "--settings",
        settings_path,
        "--result",
        tmp_path / "result",
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "claim_uid") == [
        ("U2",)
    ]


def test_job_parameters_are_exposed_as_cli_options(main, warehouse, capsys):
    data_dir = warehouse(
        claims=[claim(paid=5, empi_id=111), claim(paid=9, empi_id=222)]
    )
    main("high_cost_members", data_dir, "--size", 1)
    stdout = capsys.readouterr().out
    assert "222" in stdout and "111" not in stdout


def test_misspelled_setting_causes_usage_error(main, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        EXAMPLE.read_text().replace("excluded_plans", "excluded_plan")
    )
    with pytest.raises(SystemExit):
        main("claim_metrics", tmp_path, "--settings", settings_path)
    assert "excluded_plan" in capsys.readouterr().err


def test_migration_requires_settings(main, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main("license_class_migration", tmp_path)
    assert "required: --settings" in capsys.readouterr().err


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (ROOT / "README.md").read_text()
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
