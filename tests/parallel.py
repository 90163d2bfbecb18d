"""Run parametrized test cases concurrently, since a single query on tiny tables can't keep two cores busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def side_by_side(request: pytest.FixtureRequest, work: Callable) -> Iterator[Callable]:
    """Submit `work` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    Yields a function that takes the same parameters, waits for that case, and returns its result or raises its error.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(work, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
