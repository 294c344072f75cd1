"""Where the example tables are: the folder holding sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    """The folder from TEST_DATA_DIR; tests that need it skip when it is unset."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
