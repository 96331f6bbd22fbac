"""Test data, comparison helpers and brute-force reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
