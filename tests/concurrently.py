"""Run parametrized test cases concurrently, since jobs on small data mostly spend time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check(**parameters)`` for each selected test that uses the requesting fixture.

    Yields futures keyed by test node ID, so that each test can wait for its own result.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            item.nodeid: pool.submit(check, **item.callspec.params) for item in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
