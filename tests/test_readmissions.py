import pytest

from tests.conftest import table_dirs
from tests.oracle import assert_same
from wardbook import jobs
from wardbook.plans import readmissions as r

CASES = [
    (jobs.readmission_flags, r.READMISSION_LIST_SQL, None),
    (jobs.readmission_rate, r.READMISSION_RATE_SQL, None),
    (jobs.readmission_by_department, r.READMISSION_BY_DEPARTMENT_SQL, None),
    (jobs.monthly_readmission_rate, r.MONTHLY_READMISSION_RATE_SQL, 0),
    (jobs.readmission_by_payer, r.READMISSION_BY_PAYER_SQL, None),
    (jobs.readmission_by_age_band, r.READMISSION_BY_AGE_BAND_SQL, 0),
    (jobs.provider_readmission_rate, r.PROVIDER_READMISSION_RATE_SQL, 0),
]


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql, ordered):
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered)
