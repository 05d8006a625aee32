"""Thirty-day readmissions.

A row is a readmission when the same patient's next admission (rows ordered by
admit date, encounter id, discharge date) starts at most 30 days after this
row's discharge.  There is no lower bound, so overlapping stays count.  Every
encounter row is an index discharge, including last visits.  Flags are always
computed over the whole encounter table first; department, month or payer
attribution comes afterwards and belongs to the earlier row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.measures import completed_years, los_days, month_start, pct, person_name, ratio
from wardbook.functions.sqltext import FLAGS_CTE, exact_ratio
from wardbook.operators.sequence import READMISSION_DAYS, readmission_flags
from wardbook.plans.common import by_department_name
from wardbook.plans.demographics import AGE_BAND_LABELS, AS_OF, BAND_EDGES, age_band

FLAG_COLUMNS = ["encounter_id", "patient_id", "department_id", "admit_date", "discharge_date"]
FLAGGED_COLUMNS = FLAG_COLUMNS + ["next_admit_date", "days_to_next_admit", "readmitted"]


@dataclass(frozen=True)
class FlaggedEncounters:
    """Stored result of :func:`flag_encounters`, with the window it was made for."""

    rows: DataFrame
    days: int = READMISSION_DAYS


def flag_encounters(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Every encounter row with its next admission, gap and readmission flag.

    Store this once and pass it as ``FlaggedEncounters`` in place of ``encounters`` to the functions
    below to run the per-patient ordering once for several analyses.
    """
    return readmission_flags(encounters.select(*FLAG_COLUMNS), days).select(*FLAGGED_COLUMNS)


def _flags(encounters: DataFrame | FlaggedEncounters, days: int) -> DataFrame:
    if isinstance(encounters, FlaggedEncounters):
        if encounters.days != days:
            raise ValueError(f"flags for {encounters.days} days cannot serve an analysis of {days} days")
        return encounters.rows
    return flag_encounters(encounters, days)


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("index_discharges"),
        F.count_if(F.col("readmitted")).alias("readmissions_30d"),
    )


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("readmission_rate_pct", pct("readmissions_30d", "index_discharges", 2).cast("double"))


def readmission_list(encounters: DataFrame, days: int = READMISSION_DAYS, n: int | None = 20) -> DataFrame:
    """Encounter rows that have a next admission, with the gap and the flag;
    the ``n`` smallest gaps (nulls last, then encounter id and next admit date),
    or all of them when ``n`` is None."""
    flags = _flags(encounters, days)
    out = flags.where(F.col("next_admit_date").isNotNull()).select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "next_admit_date",
        F.col("days_to_next_admit").cast("int").alias("days_to_next_admit"),
        (F.col("days_to_next_admit") <= F.lit(days)).alias("is_readmission_index"),
    )
    ordered = out.orderBy(F.col("days_to_next_admit").asc_nulls_last(), "encounter_id", "next_admit_date")
    return ordered.limit(n) if n is not None else ordered


def readmission_rate(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """One row: all encounter rows, readmissions among them and the rate (2 places)."""
    flags = _flags(encounters, days)
    return _with_rate(_counts(flags))


def readmission_by_department(
    encounters: DataFrame, departments: DataFrame, days: int = READMISSION_DAYS, min_discharges: int = 50
) -> DataFrame:
    """Rate per discharging department name with at least ``min_discharges`` rows, worst first."""
    flags = _flags(encounters, days)
    named = by_department_name(_counts(flags, "department_id"), departments, ["index_discharges", "readmissions_30d"])
    out = _with_rate(named.where(F.col("index_discharges") >= min_discharges))
    return out.select("department_name", "index_discharges", "readmissions_30d", "readmission_rate_pct").orderBy(
        F.col("readmission_rate_pct").desc_nulls_last(), "department_name"
    )


def monthly_readmission_rate(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Rate per calendar month of the index admission, oldest first."""
    flags = _flags(encounters, days).withColumn("month", month_start("admit_date"))
    return _with_rate(_counts(flags, "month")).orderBy("month")


def readmission_by_age_band(encounters: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Rate per age band of the patient (completed years on the as-of date, as in
    ``age_bands``).  Each matching patients row counts, as for payers."""
    flags = _flags(encounters, days)
    per_patient = _counts(flags, "patient_id")
    banded = patients.select(
        "patient_id", age_band(completed_years("birth_date", AS_OF), BAND_EDGES, AGE_BAND_LABELS).alias("age_band")
    )
    out = per_patient.join(banded, "patient_id").groupBy("age_band").agg(
        F.sum("index_discharges").alias("index_discharges"), F.sum("readmissions_30d").alias("readmissions_30d")
    )
    return _with_rate(out).orderBy("age_band")


def provider_readmission_rate(
    encounters: DataFrame, providers: DataFrame, days: int = READMISSION_DAYS, min_discharges: int = 50
) -> DataFrame:
    """Rate per attending provider with at least ``min_discharges`` encounter rows, worst first.

    The readmission belongs to the provider of the earlier stay; encounters
    without a known provider count nowhere."""
    flags = readmission_flags(encounters.select(*FLAG_COLUMNS, "provider_id"), days)
    per_provider = _counts(flags.where(F.col("provider_id").isNotNull()), "provider_id")
    named = per_provider.join(
        providers.select("provider_id", person_name().alias("provider_name"), "specialty"), "provider_id"
    ).where(F.col("index_discharges") >= min_discharges)
    return _with_rate(named).select(
        "provider_id", "provider_name", "specialty", "index_discharges", "readmissions_30d", "readmission_rate_pct"
    ).orderBy(F.col("readmission_rate_pct").desc_nulls_last(), "provider_id")


def readmission_by_admission_type(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Rate per admission type of the earlier stay, exactly as spelled, worst first."""
    flags = readmission_flags(encounters.select(*FLAG_COLUMNS, "admission_type"), days, ("admission_type",))
    return _with_rate(_counts(flags, "admission_type")).orderBy(
        F.col("readmission_rate_pct").desc_nulls_last(), F.col("admission_type").asc_nulls_last()
    )


def disposition_outcomes(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Rate and mean stay in days (2 places, ended stays only) per discharge disposition, worst rate first."""
    column = "discharge_disposition"
    flags = readmission_flags(encounters.select(*FLAG_COLUMNS, column), days, (column,))
    stay = los_days()
    stays = flags.groupBy(column).agg(
        F.count(F.lit(1)).alias("index_discharges"),
        F.count_if(F.col("readmitted")).alias("readmissions_30d"),
        F.sum(stay).alias("_days"),
        F.count(stay).alias("_stays"),
    )
    mean = ratio(F.col("_days"), F.col("_stays"), 2).cast("double")
    return _with_rate(stays).withColumn("avg_los_days", mean).drop("_days", "_stays").orderBy(
        F.col("readmission_rate_pct").desc_nulls_last(), F.col(column).asc_nulls_last()
    )


def readmission_by_payer(encounters: DataFrame, patients: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Rate per payer of the patient.  A re-registered patient id matches every
    one of its patient rows, and each match counts."""
    flags = _flags(encounters, days)
    per_patient = _counts(flags, "patient_id")  # one row per patient: hot patients are pre-combined
    matched = per_patient.join(patients.select("patient_id", "insurance_provider"), "patient_id")
    out = matched.groupBy("insurance_provider").agg(
        F.sum("index_discharges").alias("index_discharges"), F.sum("readmissions_30d").alias("readmissions_30d")
    )
    return _with_rate(out).orderBy(F.col("readmission_rate_pct").desc_nulls_last(), F.col("insurance_provider").asc_nulls_last())


# DuckDB statements of the same analyses over tables registered under their names.
READMISSION_LIST_SQL = f"""
WITH {FLAGS_CTE}
SELECT encounter_id, patient_id, discharge_date, next_admit_date,
       CAST(date_diff('day', discharge_date, next_admit_date) AS INTEGER) AS days_to_next_admit,
       date_diff('day', discharge_date, next_admit_date) <= 30 AS is_readmission_index
FROM flags WHERE next_admit_date IS NOT NULL
ORDER BY days_to_next_admit NULLS LAST, encounter_id, next_admit_date
LIMIT 20
"""

READMISSION_RATE_SQL = f"""
WITH {FLAGS_CTE}
SELECT count(*) AS index_discharges, count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags
"""

READMISSION_BY_DEPARTMENT_SQL = f"""
WITH {FLAGS_CTE}
SELECT d.department_name, count(*) AS index_discharges,
       count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags f JOIN departments d ON d.department_id = f.department_id
GROUP BY d.department_name HAVING count(*) >= 50
ORDER BY readmission_rate_pct DESC
"""

MONTHLY_READMISSION_RATE_SQL = f"""
WITH {FLAGS_CTE}
SELECT CAST(date_trunc('month', admit_date) AS DATE) AS month, count(*) AS index_discharges,
       count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags GROUP BY 1 ORDER BY 1
"""

READMISSION_BY_PAYER_SQL = f"""
WITH {FLAGS_CTE}
SELECT p.insurance_provider, count(*) AS index_discharges,
       count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags f JOIN patients p ON p.patient_id = f.patient_id
GROUP BY p.insurance_provider ORDER BY readmission_rate_pct DESC
"""

READMISSION_BY_AGE_BAND_SQL = f"""
WITH {FLAGS_CTE}
SELECT CASE WHEN 2024 - year(p.birth_date) < 18 THEN '0-17  (Pediatric)'
            WHEN 2024 - year(p.birth_date) < 35 THEN '18-34 (Young adult)'
            WHEN 2024 - year(p.birth_date) < 50 THEN '35-49 (Adult)'
            WHEN 2024 - year(p.birth_date) < 65 THEN '50-64 (Older adult)' ELSE '65+   (Senior)' END AS age_band,
       count(*) AS index_discharges, count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags f JOIN patients p ON p.patient_id = f.patient_id
GROUP BY 1 ORDER BY 1
"""

PROVIDER_READMISSION_RATE_SQL = f"""
WITH {FLAGS_CTE}
SELECT v.provider_id, v.first_name || ' ' || v.last_name AS provider_name, v.specialty,
       count(*) AS index_discharges, count(*) FILTER (WHERE readmitted) AS readmissions_30d,
       {exact_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct
FROM flags f JOIN providers v ON v.provider_id = f.provider_id
GROUP BY v.provider_id, v.first_name, v.last_name, v.specialty HAVING count(*) >= 50
ORDER BY readmission_rate_pct DESC, v.provider_id
"""
