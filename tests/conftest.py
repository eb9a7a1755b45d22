import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from linetally.session import local_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(8, app_name="linetally-tests", checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
