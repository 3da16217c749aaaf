import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from rowtide.session import build_session

    os.environ.setdefault("PYTHONPATH", ROOT)
    ckpt = tempfile.mkdtemp(prefix="rowtide-test-ckpt-")
    s = build_session("local[4]", app_name="rowtide-tests", shuffle_partitions=4,
                      **{"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="run-")
