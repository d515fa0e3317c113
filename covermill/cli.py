"""Command-line interface: ``python -m covermill JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import get_type_hints

from covermill.jobs import Job, all_jobs
from covermill.session import build_session
from covermill.settings import (
    MigrationSettings,
    ReportSettings,
    SettingsError,
    read_settings,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _settings_file(kind: type, path: str) -> ReportSettings | MigrationSettings:
    try:
        return read_settings(path, kind)
    except (OSError, SettingsError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _required_option(
    converter: Callable[[str], object], metavar: str
) -> dict[str, object]:
    return {"type": converter, "metavar": metavar, "required": True}


# argparse configuration by parameter type. Settings and dates are required because the function
# defaults belong to the demo client, and a production run must not silently fall back to them.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N", "help": "default: %(default)s"},
    int | None: {"type": int, "metavar": "N"},
    str: {"metavar": "NAME", "help": "default: %(default)s"},
    str | None: {},
    date: _required_option(date.fromisoformat, "YYYY-MM-DD"),
    datetime: _required_option(_instant, "TIME"),
    ReportSettings: _required_option(partial(_settings_file, ReportSettings), "FILE"),
    MigrationSettings: _required_option(
        partial(_settings_file, MigrationSettings), "FILE"
    ),
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covermill", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="folder of the input tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result to this new folder, not the screen",
    )
    _spark, _data_dir, *params = inspect.signature(job).parameters.values()
    for param in params:
        if (param_type := get_type_hints(job)[param.name]) in _OPTION_TYPES:
            flag = f"--{param.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=param.default, **_OPTION_TYPES[param_type]
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``jobs``, which defaults to :func:`covermill.jobs.all_jobs`."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, result_dir = (
        options.pop(name) for name in ("job", "data_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("covermill").setLevel(logging.INFO)
    result = job(build_session(f"covermill {job.__name__}"), data_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)
