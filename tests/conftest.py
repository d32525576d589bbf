import tempfile

import pytest

from rankprep.runtime import build_session
from tests.oracle import tables_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankprep-test-"))
    yield session


@pytest.fixture(scope="session")
def odd_tables():
    return tables_dir("odd")


@pytest.fixture(scope="session")
def small_tables():
    return tables_dir("sf0.001")
