import os
import tempfile

import pytest

from surgeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="surgeline-tests", shuffle_partitions=8, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="surgeline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest scale of the input tables."""
    return os.path.join(data_root, "sf0.001")


def rows(df, *cols):
    """Collected rows as sorted tuples (arrays as tuples)."""
    out = []
    for r in df.select(*(cols or df.columns)).collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)
