import os
import tempfile

import pytest

from gridspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="gridspark-tests")
    session.conf.set("spark.gridspark.namespace", os.path.basename(tempfile.mkdtemp(prefix="tests-")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
