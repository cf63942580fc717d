"""Shared test helpers and synthetic test data."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
