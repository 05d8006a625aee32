"""Entry points: every analysis and job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder with one ``<table>.parquet`` dataset per model
table.  Jobs that store results write under a fresh run folder in the
session's ``spark.checkpoint.dir`` (a shared folder on a cluster) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.plans import (
    care,
    demographics,
    facts,
    labels,
    loading,
    quality,
    readmissions,
    reports,
    revenue,
    risk,
    segments,
    stays,
    workload,
)
from wardbook.session import run_location
from wardbook.sources import csv, storage
from wardbook.sources.store import store_table
from wardbook.sources.tables import read_model, read_table
from wardbook.streaming import monthly as streams


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- readmissions -----------------------------------------------------------


def readmission_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 encounter rows with the shortest gap to the patient's next admission."""
    return readmissions.readmission_list(_t(spark, tables_dir, "encounters"))


def readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall 30-day readmission rate over all encounter rows."""
    return readmissions.readmission_rate(_t(spark, tables_dir, "encounters"))


def readmission_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per discharging department (at least 50 discharges)."""
    return readmissions.readmission_by_department(
        _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments")
    )


def monthly_readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per month of the index admission."""
    return readmissions.monthly_readmission_rate(_t(spark, tables_dir, "encounters"))


def readmission_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per age band of the patient."""
    return readmissions.readmission_by_age_band(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "patients"))


def provider_readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per attending provider (at least 50 discharges)."""
    return readmissions.provider_readmission_rate(
        _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "providers")
    )


def readmission_by_admission_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per admission type of the earlier stay."""
    return readmissions.readmission_by_admission_type(_t(spark, tables_dir, "encounters"))


def disposition_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate and mean stay per discharge disposition."""
    return readmissions.disposition_outcomes(_t(spark, tables_dir, "encounters"))


def readmission_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day readmission rate per payer of the patient."""
    return readmissions.readmission_by_payer(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "patients"))


# --- demographics -----------------------------------------------------------


def gender_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient rows with female and male headcounts and the female share."""
    return demographics.gender_split(_t(spark, tables_dir, "patients"))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per age band (completed years on 2024-12-31) with shares."""
    return demographics.age_bands(_t(spark, tables_dir, "patients"))


def age_bands_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age bands measured as elapsed days over 365.25, short labels."""
    return demographics.age_bands_elapsed(_t(spark, tables_dir, "patients"))


def insurance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per payer with shares, largest first."""
    return demographics.insurance_mix(_t(spark, tables_dir, "patients"))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (state, city) pairs with most patients."""
    return demographics.top_locations(_t(spark, tables_dir, "patients"))


# --- admissions and length of stay --------------------------------------------


def monthly_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per admit month, oldest first."""
    return stays.monthly_admissions(_t(spark, tables_dir, "encounters"))


def los_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters, mean and longest stay per department."""
    return stays.los_by_department(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"))


def los_by_admission_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters and mean stay per admission type."""
    return stays.los_by_admission_type(_t(spark, tables_dir, "encounters"))


def stay_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of same-day against longer stays."""
    return stays.stay_type_mix(_t(spark, tables_dir, "encounters"))


def admissions_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in admissions."""
    return stays.admissions_growth(_t(spark, tables_dir, "encounters"))


def los_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated median and p90 stay per department."""
    return stays.los_percentiles(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"))


def los_percentiles_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and lower-index p90 stay per department."""
    return stays.los_percentiles_lower(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"))


# --- provider and department workload -----------------------------------------


def provider_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen busiest providers with mean stay and workload rank."""
    return workload.provider_leaderboard(_t(spark, tables_dir, "providers"), _t(spark, tables_dir, "encounters"))


def busiest_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest providers by name and specialty."""
    return workload.busiest_providers(_t(spark, tables_dir, "providers"), _t(spark, tables_dir, "encounters"))


def top_provider_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest provider names of each home department, ties kept."""
    return workload.top_provider_per_department(
        _t(spark, tables_dir, "providers"), _t(spark, tables_dir, "departments"), _t(spark, tables_dir, "encounters")
    )


def department_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters and share for every department, idle ones as zero."""
    return workload.department_throughput(_t(spark, tables_dir, "departments"), _t(spark, tables_dir, "encounters"))


def procedure_volume_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures per treating department and month."""
    return workload.procedure_volume_by_department(
        _t(spark, tables_dir, "procedures"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments")
    )


def encounters_per_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per provider for each staffed home department."""
    return workload.encounters_per_provider(
        _t(spark, tables_dir, "departments"), _t(spark, tables_dir, "providers"), _t(spark, tables_dir, "encounters")
    )


# --- revenue and collections ----------------------------------------------------


def financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total billed, collected, outstanding and the collection rate."""
    return revenue.financial_summary(_t(spark, tables_dir, "billing"))


def revenue_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, billed, collected and collection rate per payer."""
    return revenue.revenue_by_payer(
        _t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "patients")
    )


def payer_collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by payer in whole currency units."""
    return revenue.payer_collection_summary(
        _t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "patients")
    )


def revenue_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed revenue and mean charge per treating department."""
    return revenue.revenue_by_department(
        _t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments")
    )


def top_revenue_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five departments with most billed revenue, whole units."""
    return revenue.top_revenue_departments(
        _t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments")
    )


def payer_monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed, collected and collection rate per payer and admit month."""
    return revenue.payer_monthly_collections(
        _t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "patients")
    )


def outstanding_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid balance and share of claims per payment status."""
    return revenue.outstanding_by_status(_t(spark, tables_dir, "billing"))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed charges per admit month."""
    return revenue.monthly_revenue(_t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"))


def cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of monthly billed charges."""
    return revenue.cumulative_revenue(_t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"))


# --- segments and diagnoses --------------------------------------------------------


def spend_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four equal-count spend groups of billed patients, profiled."""
    return segments.spend_quartiles(_t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"))


def patient_spend(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Per-patient lifetime charges and spend quartile, stored as a table and read back."""
    location = location or run_location(spark, "patient_spend")
    table = segments.patient_spend(_t(spark, tables_dir, "billing"), _t(spark, tables_dir, "encounters"))
    # One folder per quartile: segment work reads a quartile without the others.
    stored = store_table(table, location, "patient_spend", partition_by=["spend_quartile"])
    return stored.select(*table.columns)


def diagnosis_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary diagnoses by frequency with share and running share."""
    return segments.diagnosis_pareto(_t(spark, tables_dir, "diagnoses"))


def top_primary_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight most frequent primary diagnoses."""
    return segments.top_primary_diagnoses(_t(spark, tables_dir, "diagnoses"))


# --- wide facts ------------------------------------------------------------------------


def encounter_facts(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The per-encounter fact table, stored and read back."""
    location = location or run_location(spark, "encounter_facts")
    table = facts.encounter_facts(
        _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"), _t(spark, tables_dir, "billing")
    )
    # One folder per admit month, so month-bounded reporting prunes the rest.
    by_month = table.withColumn("admit_month", F.date_format("admit_date", "yyyy-MM"))
    stored = store_table(by_month, location, "encounter_facts", partition_by=["admit_month"])
    return stored.select(*table.columns)


def department_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean stay, readmission rate and billed revenue per department."""
    return facts.department_scorecard(
        _t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"), _t(spark, tables_dir, "billing")
    )


# --- care over time -------------------------------------------------------------------


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays of a patient that follow one another within 30 days, joined into episodes with their charges."""
    return care.care_episodes(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "billing"))


def bed_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beds in use per department and night over 2023 and 2024."""
    return care.bed_occupancy(_t(spark, tables_dir, "encounters"), _t(spark, tables_dir, "departments"))


def prescribing_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medications prescribed for each primary diagnosis, with the share of its encounters."""
    return care.prescribing_by_diagnosis(_t(spark, tables_dir, "diagnoses"), _t(spark, tables_dir, "prescriptions"))


def readmission_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a return within 30 days for each discharge of July to December 2024, learned from earlier ones."""
    return risk.readmission_risk(_t(spark, tables_dir, "encounters"))


# --- integrity ------------------------------------------------------------------------


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the eight model tables."""
    return quality.audit_not_null(read_model(spark, tables_dir))


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values held by two or more rows."""
    return quality.audit_primary_keys(read_model(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference values without a parent row."""
    return quality.audit_foreign_keys(read_model(spark, tables_dir))


def audit_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each check rule."""
    return quality.audit_checks(read_model(spark, tables_dir))


def validated_load(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Validate and store the model; returns the stored quarantine (table_name, key, reason)."""
    location = location or run_location(spark, "validated_load")
    _, quarantine = loading.store_validated(read_model(spark, tables_dir), location)
    return quarantine


def quarantine_summary(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Accepted and rejected rows per table and reason after the validated load."""
    location = location or run_location(spark, "quarantine_summary")
    accepted, quarantine = loading.store_validated(read_model(spark, tables_dir), location)
    return quality.quarantine_summary(accepted, quarantine)


def validated_readmission_by_department(
    spark: SparkSession, tables_dir: str, location: str | None = None
) -> DataFrame:
    """30-day readmission rate per department on the accepted rows only."""
    location = location or run_location(spark, "validated_readmission")
    needed = ("departments", "providers", "patients", "encounters")
    accepted, _ = loading.store_validated(read_model(spark, tables_dir, needed), location)
    return readmissions.readmission_by_department(accepted["encounters"], accepted["departments"])


def standard_labels(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the tables with one spelling per label; returns every spelling found with its label."""
    location = location or run_location(spark, "standard_labels")
    return labels.store_standard_labels(read_model(spark, tables_dir, labels.LABEL_COLUMNS), location)


# --- storage ----------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count census of the eight model tables."""
    return storage.table_row_counts(read_model(spark, tables_dir))


def rebuild_tables(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the eight tables with declared schemas, replacing earlier ones; census read back."""
    location = location or run_location(spark, "rebuild_tables")
    return storage.rebuild_tables(read_model(spark, tables_dir), location)


def write_layout(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the fact tables for their access paths; returns January 2024 admissions read back."""
    location = location or run_location(spark, "write_layout")
    storage.write_layout(read_model(spark, tables_dir), location)
    return storage.encounters_admitted_between(spark, location, dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def export_csv(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Export billing as a headed CSV folder (replacing earlier output) and read it back typed."""
    location = location or run_location(spark, "export_csv")
    return csv.export_csv(_t(spark, tables_dir, "billing"), f"{location}/billing", "billing")


# --- reports ------------------------------------------------------------------------------


def _family(spark: SparkSession, tables_dir: str, family: str, location: str | None) -> DataFrame:
    location = location or run_location(spark, f"{family}_report")
    return reports.family_report(read_model(spark, tables_dir, reports.FAMILY_TABLES[family]), location, family)


def demographics_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the four demographics analyses."""
    return _family(spark, tables_dir, "demographics", location)


def admissions_los_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the four admissions and length-of-stay analyses."""
    return _family(spark, tables_dir, "admissions_los", location)


def readmissions_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the three readmission analyses."""
    return _family(spark, tables_dir, "readmissions", location)


def provider_performance_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the four workload analyses."""
    return _family(spark, tables_dir, "provider_performance", location)


def revenue_billing_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the five revenue analyses."""
    return _family(spark, tables_dir, "revenue_billing", location)


def cohorts_windows_report(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the five trend, distribution and segment analyses."""
    return _family(spark, tables_dir, "cohorts_windows", location)


def run_all_analyses(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store all 25 analyses in one run and report their row counts."""
    location = location or run_location(spark, "run_all_analyses")
    return reports.run_all_analyses(read_model(spark, tables_dir), location)


# --- streams ------------------------------------------------------------------------------


def _stream_source(tables_dir: str, table: str) -> str:
    # A stream reads folders; as a pattern, the path finds a table kept as one file as well.
    return f"{tables_dir.rstrip('/')}/{{{table}.parquet}}"


def admissions_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Monthly admissions fed by the encounters files as a stream; the final result."""
    location = location or run_location(spark, "admissions_stream")
    query = streams.monthly_admissions_stream(spark, _stream_source(tables_dir, "encounters"), location)
    query.awaitTermination()
    return streams.stream_result(spark, location, ["month", "admissions"])


def revenue_stream(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Monthly billed revenue fed by the billing files as a stream; the final result."""
    location = location or run_location(spark, "revenue_stream")
    query = streams.monthly_revenue_stream(
        spark, _stream_source(tables_dir, "billing"), _t(spark, tables_dir, "encounters"), location
    )
    query.awaitTermination()
    return streams.stream_result(spark, location, ["month", "billed_revenue"])
