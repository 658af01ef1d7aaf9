import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from metrotrends.session import build_session, ensure_checkpoint_dir


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="mt-ck-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="mt-run-", dir="/tmp")
