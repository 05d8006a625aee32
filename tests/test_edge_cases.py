"""Hand-computed cases for the definitions the analyses rely on.

Every patient, provider, department and claim below is made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from tests.model_rows import tables
from wardbook.plans import readmissions, workload

D = dt.date


def _enc(eid, pid, dept, admit, discharge, provider=1):
    return (eid, pid, provider, dept, admit, discharge, "Emergency", "Home")


def test_readmission_gap_bounds(spark):
    # Gaps of -2, 0, 30 and 31 days to the next admission.
    rows = [
        _enc(1, 10, 1, D(2024, 1, 1), D(2024, 1, 5)), _enc(2, 10, 1, D(2024, 1, 3), D(2024, 1, 3)),
        _enc(3, 11, 1, D(2024, 1, 1), D(2024, 1, 2)), _enc(4, 11, 1, D(2024, 1, 2), D(2024, 1, 2)),
        _enc(5, 12, 1, D(2024, 1, 1), D(2024, 1, 1)), _enc(6, 12, 1, D(2024, 1, 31), D(2024, 2, 1)),
        _enc(7, 13, 1, D(2024, 1, 1), D(2024, 1, 1)), _enc(8, 13, 1, D(2024, 2, 1), D(2024, 2, 1)),
        _enc(9, 14, 1, D(2024, 3, 1), None),
    ]
    t = tables(spark, encounters=rows)
    flags = {r.encounter_id: (r.days_to_next_admit, r.is_readmission_index)
             for r in readmissions.readmission_list(t["encounters"], n=None).collect()}
    assert flags == {1: (-2, True), 3: (0, True), 5: (30, True), 7: (31, False)}
    rate = readmissions.readmission_rate(t["encounters"]).first()
    assert (rate.index_discharges, rate.readmissions_30d, rate.readmission_rate_pct) == (9, 3, 33.33)


def test_readmission_belongs_to_earlier_department_and_floor(spark):
    depts = [(1, "A", "Inpatient", 1), (2, "B", "Inpatient", 2)]
    rows = [_enc(1, 1, 1, D(2024, 1, 1), D(2024, 1, 2)), _enc(2, 1, 2, D(2024, 1, 10), D(2024, 1, 11))]
    rows += [_enc(100 + i, 100 + i, 1, D(2024, 5, 1), D(2024, 5, 1)) for i in range(48)]
    rows += [_enc(200 + i, 200 + i, 2, D(2024, 5, 1), D(2024, 5, 1)) for i in range(48)]
    t = tables(spark, encounters=rows, departments=depts)
    out = readmissions.readmission_by_department(t["encounters"], t["departments"], min_discharges=49).collect()
    assert [(r.department_name, r.index_discharges, r.readmissions_30d) for r in out] == [("A", 49, 1), ("B", 49, 0)]
    out = readmissions.readmission_by_department(t["encounters"], t["departments"], min_discharges=50).collect()
    assert out == []


def test_workload_ranks_and_namesakes(spark):
    depts = [(1, "A", "Inpatient", 1), (2, "Idle", "Diagnostic", 2), (3, "Empty", "Outpatient", None)]
    # Made-up provider names: two namesakes in one department.
    provs = [
        (1, "Ann", "Lee", "A", 1, None), (2, "Ann", "Lee", "A", 1, None), (3, "Bo", "Kim", "A", 1, None),
        (4, "Cy", "Ng", "Idle", 2, None), (5, "Di", "Ho", "Idle", 2, None),
    ]
    rows = [_enc(i, i, 1, D(2024, 1, 1), D(2024, 1, 1 + i % 3), provider=p)
            for i, p in enumerate([1, 1, 2, 2, 3, 3, 3], start=1)]
    t = tables(spark, encounters=rows, departments=depts, providers=provs)
    board = workload.provider_leaderboard(t["providers"], t["encounters"]).collect()
    assert [(r.provider_id, r.encounters, r.workload_rank) for r in board] == [
        (3, 3, 1), (1, 2, 2), (2, 2, 2), (4, 0, 4), (5, 0, 4)]
    assert board[-1].avg_los_days is None
    top = {(r.department_name, r.provider_name): r.encounters for r in workload.top_provider_per_department(
        t["providers"], t["departments"], t["encounters"]).collect()}
    assert top == {("A", "Ann Lee"): 4, ("Idle", "Cy Ng"): 0, ("Idle", "Di Ho"): 0}
    through = {r.department_name: r.encounters for r in workload.department_throughput(
        t["departments"], t["encounters"]).collect()}
    assert through == {"A": 7, "Idle": 0, "Empty": 0}
    per = {r.department_name: (r.providers, r.encounters) for r in workload.encounters_per_provider(
        t["departments"], t["providers"], t["encounters"]).collect()}
    assert per == {"A": (3, 7), "Idle": (2, 0)}


def test_every_analysis_runs_on_empty_tables(spark):
    from wardbook.plans.reports import ANALYSES, DEMO_REPORTS

    t = tables(spark)
    one_row = {"gender_split", "readmission_rate", "financial_summary"}
    for name, analysis in {**ANALYSES, **DEMO_REPORTS}.items():
        rows = analysis(t).collect()
        assert len(rows) == (1 if name in one_row else 0), name
