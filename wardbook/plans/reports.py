"""Report jobs: run a family of analyses and store each result as its own table.

Each result is written to ``<location>/<analysis name>`` (replacing an earlier
result there) and counted from storage, so the output of a report job is what
a reader of the stored tables will see.  A failing analysis fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans import demographics, readmissions, revenue, segments, stays, workload
from wardbook.sources.csv import load_csv_raw
from wardbook.sources.store import store_table, table_path
from wardbook.sources.tables import conform

Tables = Mapping[str, DataFrame]

# Independent result tables written at the same time.
CONCURRENT_JOBS = 4


def _pick(t: Tables, shared: str, raw: str) -> DataFrame:
    # A shared intermediate computed once per run, else the raw table.
    return t[shared] if shared in t else t[raw]


def _flags(t: Tables) -> DataFrame:
    return _pick(t, "encounter_flags", "encounters")


def _claims(t: Tables) -> DataFrame:
    return _pick(t, "claims", "billing")

# The analyses by name, each a function of the model tables.
ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "gender_split": lambda t: demographics.gender_split(t["patients"]),
    "age_bands": lambda t: demographics.age_bands(t["patients"]),
    "insurance_mix": lambda t: demographics.insurance_mix(t["patients"]),
    "top_locations": lambda t: demographics.top_locations(t["patients"]),
    "monthly_admissions": lambda t: stays.monthly_admissions(t["encounters"]),
    "los_by_department": lambda t: stays.los_by_department(t["encounters"], t["departments"]),
    "los_by_admission_type": lambda t: stays.los_by_admission_type(t["encounters"]),
    "stay_type_mix": lambda t: stays.stay_type_mix(t["encounters"]),
    "readmission_flags": lambda t: readmissions.readmission_list(_flags(t)),
    "readmission_rate": lambda t: readmissions.readmission_rate(_flags(t)),
    "readmission_by_department": lambda t: readmissions.readmission_by_department(_flags(t), t["departments"]),
    "provider_leaderboard": lambda t: workload.provider_leaderboard(t["providers"], t["encounters"]),
    "top_provider_per_department": lambda t: workload.top_provider_per_department(
        t["providers"], t["departments"], t["encounters"]
    ),
    "department_throughput": lambda t: workload.department_throughput(t["departments"], t["encounters"]),
    "encounters_per_provider": lambda t: workload.encounters_per_provider(
        t["departments"], t["providers"], t["encounters"]
    ),
    "financial_summary": lambda t: revenue.financial_summary(t["billing"]),
    "revenue_by_payer": lambda t: revenue.revenue_by_payer(_claims(t), t["encounters"], t["patients"]),
    "revenue_by_department": lambda t: revenue.revenue_by_department(_claims(t), t["encounters"], t["departments"]),
    "outstanding_by_status": lambda t: revenue.outstanding_by_status(t["billing"]),
    "monthly_revenue": lambda t: revenue.monthly_revenue(_claims(t), t["encounters"]),
    "admissions_growth": lambda t: stays.admissions_growth(t["encounters"]),
    "cumulative_revenue": lambda t: revenue.cumulative_revenue(_claims(t), t["encounters"]),
    "los_percentiles": lambda t: stays.los_percentiles(t["encounters"], t["departments"]),
    "spend_quartiles": lambda t: segments.spend_quartiles(_claims(t), t["encounters"]),
    "diagnosis_pareto": lambda t: segments.diagnosis_pareto(t["diagnoses"]),
}

FAMILIES: dict[str, tuple[str, ...]] = {
    "demographics": ("gender_split", "age_bands", "insurance_mix", "top_locations"),
    "admissions_los": ("monthly_admissions", "los_by_department", "los_by_admission_type", "stay_type_mix"),
    "readmissions": ("readmission_flags", "readmission_rate", "readmission_by_department"),
    "provider_performance": (
        "provider_leaderboard", "top_provider_per_department", "department_throughput", "encounters_per_provider",
    ),
    "revenue_billing": (
        "financial_summary", "revenue_by_payer", "revenue_by_department", "outstanding_by_status", "monthly_revenue",
    ),
    "cohorts_windows": ("admissions_growth", "cumulative_revenue", "los_percentiles", "spend_quartiles", "diagnosis_pareto"),
}

# The tables that each family reads.
FAMILY_TABLES: dict[str, tuple[str, ...]] = {
    "demographics": ("patients",),
    "admissions_los": ("encounters", "departments"),
    "readmissions": ("encounters", "departments"),
    "provider_performance": ("providers", "departments", "encounters"),
    "revenue_billing": ("billing", "encounters", "patients", "departments"),
    "cohorts_windows": ("encounters", "billing", "departments", "diagnoses"),
}

# The short reports of the zero-setup demo, computed on CSV exports read as text.
DEMO_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "gender_split": lambda t: demographics.gender_split(t["patients"]),
    "age_bands_elapsed": lambda t: demographics.age_bands_elapsed(t["patients"]),
    "insurance_mix": lambda t: demographics.insurance_mix(t["patients"]),
    "los_by_department": lambda t: stays.los_by_department(t["encounters"], t["departments"], with_max=False),
    "readmission_rate": lambda t: readmissions.readmission_rate(_flags(t)),
    "readmission_by_department": lambda t: readmissions.readmission_by_department(
        _flags(t), t["departments"]
    ).drop("readmissions_30d"),
    "busiest_providers": lambda t: workload.busiest_providers(t["providers"], t["encounters"]),
    "financial_summary": lambda t: revenue.financial_summary(t["billing"]),
    "payer_collection_summary": lambda t: revenue.payer_collection_summary(_claims(t), t["encounters"], t["patients"]),
    "top_revenue_departments": lambda t: revenue.top_revenue_departments(_claims(t), t["encounters"], t["departments"]),
    "top_primary_diagnoses": lambda t: segments.top_primary_diagnoses(t["diagnoses"]),
    "los_percentiles_lower": lambda t: stays.los_percentiles_lower(t["encounters"], t["departments"]),
}

DEMO_TABLES = ("departments", "providers", "patients", "encounters", "diagnoses", "billing")


_FLAG_USERS = {"readmission_flags", "readmission_rate", "readmission_by_department"}
_CLAIM_USERS = {
    "revenue_by_payer", "revenue_by_department", "monthly_revenue", "cumulative_revenue", "spend_quartiles",
    "payer_collection_summary", "top_revenue_departments",
}


def with_shared_inputs(tables: Tables, location: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Add intermediates that two or more of ``names`` need, computed once and stored.

    The readmission flags need a shuffle of every encounter row, and the
    per-encounter claim sums one of every claim; storing them cuts each
    analysis's lineage to a read of a compact table.
    """
    out = dict(tables)
    if len(_FLAG_USERS & set(names)) > 1:
        flags = readmissions.flag_encounters(tables["encounters"])
        out["encounter_flags"] = readmissions.FlaggedEncounters(
            store_table(flags, f"{location}/_shared", "encounter_flags")
        )
    if len(_CLAIM_USERS & set(names)) > 1:
        claims = revenue.claims_per_encounter(tables["billing"])
        out["claims"] = revenue.ClaimSums(store_table(claims, f"{location}/_shared", "claims"))
    return out


def store_reports(
    tables: Tables, location: str, names: Sequence[str], analyses: Mapping[str, Callable[[Tables], DataFrame]] = ANALYSES
) -> DataFrame:
    """Compute and store each named analysis; return ``(report, rows)`` counted from storage."""
    spark: SparkSession = next(iter(tables.values())).sparkSession
    tables = with_shared_inputs(tables, location, names)
    # The analyses are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while small result tables are written.  Any failure is re-raised.
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = [pool.submit(lambda n: store_table(analyses[n](tables), location, n), name) for name in names]
        for future in futures:
            future.result()
    parts = [
        spark.read.parquet(table_path(location, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("_order"), F.lit(name).alias("report"), "rows"
        )
        for i, name in enumerate(names)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("_order").drop("_order")


def family_report(tables: Tables, location: str, family: str) -> DataFrame:
    """Store the analyses of one family (see ``FAMILIES``)."""
    return store_reports(tables, location, FAMILIES[family])


def run_all_analyses(tables: Tables, location: str) -> DataFrame:
    """Store all 25 analyses in one run."""
    return store_reports(tables, location, list(ANALYSES))


def demo_report(spark: SparkSession, csv_root: str, location: str) -> DataFrame:
    """Read CSV exports ``<csv_root>/<table>`` as text, cast them back to the model
    types, and store the twelve short reports."""
    tables = {t: conform(load_csv_raw(spark, table_path(csv_root, t)), t) for t in DEMO_TABLES}
    return store_reports(tables, location, list(DEMO_REPORTS), DEMO_REPORTS)
