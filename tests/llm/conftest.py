"""The folder of sample tables that tests of whole tables read."""

import os

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
