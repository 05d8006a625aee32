"""Stays, revenue and diagnoses on rows whose results were worked out by hand.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.model_rows import tables
from wardbook import jobs

D = dt.date
DEPARTMENTS = [(1, "Ward", "Inpatient", 1), (2, "Ward", "Inpatient", 2), (3, "Lab", "Diagnostic", 1)]
#: Patient, department, admitted, discharged.  Stay 1 comes twice; stay 5 is in an unknown department.
STAYS = {
    1: (1, 1, D(2024, 1, 5), D(2024, 1, 8)),
    2: (1, 2, D(2024, 1, 20), D(2024, 1, 21)),
    3: (2, 3, D(2024, 3, 1), D(2024, 3, 1)),
    4: (2, 1, D(2024, 3, 10), None),
    5: (3, 9, D(2024, 2, 1), D(2024, 2, 11)),
}
#: Stay 1 has two claims, so its two rows make four pairs; claim 8 has no stay; stay 2 lacks the patient's payment.
CLAIMS = [(1, "100", "60", "20"), (1, "50", "50", "0"), (2, "30", "10", None), (3, "0.05", "0", "0"), (5, "20", "5", "5"), (8, "999", "0", "0")]
DIAGNOSES = [("Flu", True), ("Flu", True), ("Flu", None), ("Cold", True), ("Cold", False), (None, True)]

EXPECTED = {
    jobs.los_by_department: [("Ward", 4, 2.33, 3), ("Lab", 1, 0, 0)],
    jobs.los_percentiles: [("Ward", 4, 3, 3), ("Lab", 1, 0, 0)],
    jobs.los_percentiles_lower: [("Ward", 4, 3, 3), ("Lab", 1, 0, 0)],
    jobs.admissions_growth: [(D(2024, 1, 1), 3, None, None, None), (D(2024, 2, 1), 1, 3, -2, -66.7), (D(2024, 3, 1), 2, 1, 1, 100)],
    jobs.revenue_by_payer: [("Acme", 5, 330, 260, 78.8), (None, 1, 20, 10, 50), ("Best", 1, 0.05, 0, 0)],
    jobs.payer_collection_summary: [("Acme", 5, 330, 78.8), (None, 1, 20, 50), ("Best", 1, 0, 0)],
    jobs.revenue_by_department: [("Ward", 5, 330, 66), ("Lab", 1, 0.05, 0.05)],
    jobs.top_revenue_departments: [("Ward", 5, 330), ("Lab", 1, 0)],
    jobs.monthly_revenue: [(D(2024, 1, 1), 330), (D(2024, 2, 1), 20), (D(2024, 3, 1), 0.05)],
    jobs.cumulative_revenue: [(D(2024, 1, 1), 330, 330), (D(2024, 2, 1), 20, 350), (D(2024, 3, 1), 0.05, 350.05)],
    jobs.payer_monthly_collections: [
        ("Acme", D(2024, 1, 1), 5, 330, 260, 78.8), ("Best", D(2024, 3, 1), 1, 0.05, 0, 0), (None, D(2024, 2, 1), 1, 20, 10, 50),
    ],
    jobs.diagnosis_pareto: [("Flu", 2, 50, 50), ("Cold", 1, 25, 75), (None, 1, 25, 100)],
}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    stays = [(i, p, 1, d, a, e, "Urgent", "Home") for i, (p, d, a, e) in STAYS.items()]
    rows = tables(
        spark,
        departments=DEPARTMENTS,
        patients=[(i, "A", "B", "F", D(1980, 1, 1), "Troy", "NY", payer, D(2020, 1, 1)) for i, payer in ((1, "Acme"), (2, "Best"), (3, None))],
        encounters=[*stays, stays[0]],
        billing=[(i, *(m and Decimal(m) for m in money), "Paid") for i, *money in CLAIMS],
        diagnoses=[(i, 1, "A00.0", name, primary) for i, (name, primary) in enumerate(DIAGNOSES)],
    )
    for t in ("departments", "patients", "encounters", "billing", "diagnoses"):
        rows[t].coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _plain(value):
    return float(value) if isinstance(value, (int, Decimal)) else value


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_results_worked_out_by_hand(spark, tables_dir, job):
    found = [tuple(map(_plain, r)) for r in job(spark, tables_dir).collect()]
    assert found == [tuple(map(_plain, r)) for r in EXPECTED[job]]
