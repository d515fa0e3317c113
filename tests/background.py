"""Run a parametrized test's jobs concurrently, since one small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_for_each_name(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for each ``name`` parameter in a test class. For use in class fixtures."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)
