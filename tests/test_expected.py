import pytest

from courtline.plans import expected
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(expected.expected_lineup_job(spark, root), root, expected.EXPECTED_LINEUP_SQL)
