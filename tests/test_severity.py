import pytest

from sevpanel.plans import queries, reference_sql
from tests.conftest import compare_with_sql, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_monthly_index_matches_sql(spark, sf):
    folder = sf_dir(sf)
    n = compare_with_sql(queries.monthly_severity_index(spark, folder),
                         reference_sql.MONTHLY_SEVERITY_INDEX, folder)
    assert n > 0
