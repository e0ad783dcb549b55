"""Run parametrized test cases concurrently, because a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_concurrent_cases(
    request: pytest.FixtureRequest, task_factory: Callable[..., Callable]
) -> Iterator[dict[tuple, Future]]:
    """Submit the callable returned by `task_factory(**params)` for each selected test that uses the calling fixture.

    Intended as a fixture body. Yields a dict of futures keyed by each case's parameter values, ordered by parameter name.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        tuple(params[name] for name in sorted(params)): pool.submit(
            task_factory(**params)
        )
        for params in cases
    }
    pool.shutdown(cancel_futures=True)
