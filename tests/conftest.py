import os
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(scale: str) -> str:
    """A data folder below TEST_DATA_DIR ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    from evlink.session import build_session
    s = build_session("local[4]", "evlink-tests", shuffle_partitions=8,
                      extra={"spark.ui.enabled": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="evlink-tests-"))
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="evlink-test-")
