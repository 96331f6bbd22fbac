"""Start parametrised tests' Spark jobs early in background threads. Small jobs mostly wait, so they overlap well."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target


def run_in_background(request, spark, param_name, func):
    """Module fixture helper: yield a dict of `func(value)` futures, keyed by the `param_name` values of its tests."""
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    values = [
        test.callspec.params[param_name]
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        value: pool.submit(inheritable_thread_target(spark)(func), value)
        for value in dict.fromkeys(values)
    }
    pool.shutdown(cancel_futures=True)


def concurrently(test):
    """Run a module's decorated tests concurrently. They may use `spark`, `plant`, `landing` and `workspace`."""

    @pytest.mark.parametrize("body", [test], ids=["concurrently"])
    def wait_for_result(body, running_bodies):
        running_bodies[body].result()

    return wait_for_result
