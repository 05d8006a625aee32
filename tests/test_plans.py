"""Physical-plan properties: no Python evaluation, no single-task step over entity rows."""

import pytest

from wardbook import jobs

JOBS = [
    "gender_split", "age_bands", "insurance_mix", "top_locations", "monthly_admissions", "los_by_department",
    "los_by_admission_type", "stay_type_mix", "admissions_growth", "los_percentiles", "los_percentiles_lower",
    "readmission_flags", "readmission_rate", "readmission_by_department", "monthly_readmission_rate",
    "readmission_by_payer", "provider_leaderboard", "busiest_providers", "top_provider_per_department",
    "department_throughput", "encounters_per_provider", "financial_summary", "revenue_by_payer",
    "revenue_by_department", "outstanding_by_status", "monthly_revenue", "cumulative_revenue", "spend_quartiles",
    "diagnosis_pareto", "top_primary_diagnoses", "department_scorecard", "audit_not_null", "audit_primary_keys",
    "audit_foreign_keys", "audit_checks", "readmission_by_age_band", "provider_readmission_rate",
    "payer_monthly_collections",
]

# Plans whose inputs are per patient or per encounter row must never gather them in one task.
NO_SINGLE_PARTITION = [
    "readmission_rate", "readmission_by_department", "monthly_readmission_rate", "readmission_by_payer",
    "revenue_by_payer", "department_scorecard", "audit_primary_keys", "audit_foreign_keys",
    "readmission_by_age_band", "provider_readmission_rate", "payer_monthly_collections",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", NO_SINGLE_PARTITION)
def test_single_partition_only_after_partial_aggregation(spark, sf_small, name):
    # A global total gathers one partial result per task, never the rows themselves.
    lines = _plan(getattr(jobs, name)(spark, sf_small)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], "\n".join(lines[i : i + 3])


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.readmission_rate(spark, sf_small))
    assert "admission_type" not in plan and "discharge_disposition" not in plan


def test_layout_read_prunes_months(spark, sf_small, tmp_path):
    plan = _plan(jobs.write_layout(spark, sf_small, str(tmp_path)))
    assert "PartitionFilters" in plan and "admit_month" in plan


def test_patient_window_sees_only_distinct_days(spark, sf_small):
    # The only shuffle keyed by patient alone carries deduplicated (patient, day) pairs, never fact rows.
    lines = _plan(jobs.readmission_rate(spark, sf_small)).splitlines()
    patient_only = [i for i, line in enumerate(lines)
                    if "Exchange hashpartitioning(patient_id" in line and "admit_date" not in line]
    assert patient_only
    for i in patient_only:
        below = lines[i + 1]
        assert "HashAggregate" in below and "functions=[]" in below, below
