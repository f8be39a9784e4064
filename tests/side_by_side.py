"""Run parametrised test cases concurrently, since queries on tiny tables spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit `run_case` with the parameters of each selected test that uses the calling fixture, and yield the futures."""
    selected_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(run_case, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)
