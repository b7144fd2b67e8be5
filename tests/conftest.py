import os
import tempfile

import pytest

from courtline.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="courtline-tests-")
    session = build_session("local[4]", "courtline-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": scratch,
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
