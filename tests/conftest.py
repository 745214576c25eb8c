import os

import pytest

from pricelake.session import checkpoint_dir, local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("pricelake-tests", cores=4, partitions=8)
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()
