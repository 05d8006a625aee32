"""Care over time: episodes of linked stays, beds in use, and what is prescribed for a diagnosis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.measures import pct
from wardbook.functions.sqltext import exact_ratio
from wardbook.operators.sequence import READMISSION_DAYS

FIRST_NIGHT = dt.date(2023, 1, 1)
LAST_NIGHT = dt.date(2024, 12, 31)


def care_episodes(encounters: DataFrame, billing: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Stays of one patient that start at most ``days`` days after an earlier one ended, joined into episodes.

    A stay without a discharge, or with one before its admission, ends on its admit date.  Stays are first reduced to
    one row per patient and admit date, so the ordering of a patient never holds more rows than the calendar has days.
    An encounter's claims count once in each episode that holds its id.
    """
    ends = F.greatest("admit_date", "discharge_date")  # skips a null discharge
    by_day = encounters.groupBy("patient_id", "admit_date").agg(F.max(ends).alias("_end"))
    patient = Window.partitionBy("patient_id").orderBy("admit_date")
    so_far = F.max("_end").over(patient.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(so_far.isNull() | (F.datediff("admit_date", so_far) > days), F.col("admit_date"))
    marked = by_day.withColumn("_start", starts)
    day_episode = marked.withColumn("episode_start", F.max("_start").over(patient)).drop("_start")

    spans = day_episode.groupBy("patient_id", "episode_start").agg(F.max("_end").alias("episode_end"))
    rows = encounters.select("patient_id", "admit_date", "encounter_id", "department_id").join(
        day_episode.drop("_end"), ["patient_id", "admit_date"]
    )
    key = ["patient_id", "episode_start"]
    departments = rows.groupBy(*key).agg(F.count_distinct("department_id").alias("departments"))
    claims = billing.groupBy("encounter_id").agg(F.sum("total_charge").alias("_charge"))
    stays = rows.select(*key, "encounter_id").distinct().join(claims, "encounter_id", "left")
    totals = stays.groupBy(*key).agg(
        F.count("encounter_id").alias("stays"), F.sum("_charge").cast("decimal(22,2)").alias("billed")
    )
    return spans.join(totals, key).join(departments, key).select(
        *key, "episode_end", "stays", "departments", "billed"
    )


def bed_occupancy(
    encounters: DataFrame, departments: DataFrame, first: dt.date = FIRST_NIGHT, last: dt.date = LAST_NIGHT
) -> DataFrame:
    """Beds in use per department name and night from ``first`` to ``last``, nights without stays included.

    An encounter takes a bed from its admit date up to the night before its discharge, once however many rows repeat
    it.  Stays without a discharge are counted apart, as ``open_stays``.  Each stay becomes an arrival and a departure,
    which are added up per day before they are summed along the calendar, so long stays cost no more than short ones.
    """
    names = departments.select("department_id", "department_name")
    stays = encounters.join(names, "department_id").select(
        "department_name", "encounter_id", "admit_date", "discharge_date"
    ).distinct()
    # Rows of one encounter may overlap: each adds only the nights after those of the rows before it.
    encounter = Window.partitionBy("department_name", "encounter_id").orderBy("admit_date", "discharge_date")
    covered = F.max("discharge_date").over(encounter.rowsBetween(Window.unboundedPreceding, -1))
    ended = stays.where("discharge_date > admit_date").withColumn(
        "_from", F.greatest("admit_date", covered, F.lit(first))
    ).where("discharge_date > _from")
    still_open = stays.where("discharge_date IS NULL").groupBy("department_name", "encounter_id").agg(
        F.greatest(F.min("admit_date"), F.lit(first)).alias("day")
    )
    changes = (
        ended.select("department_name", F.col("_from").alias("day"), F.lit(1).alias("_beds"), F.lit(0).alias("_open"))
        .unionByName(ended.select("department_name", F.col("discharge_date").alias("day"), F.lit(-1).alias("_beds"),
                                  F.lit(0).alias("_open")))
        .unionByName(still_open.select("department_name", "day", F.lit(0).alias("_beds"), F.lit(1).alias("_open")))
    )
    per_day = changes.groupBy("department_name", "day").agg(F.sum("_beds").alias("_beds"), F.sum("_open").alias("_open"))
    nights = names.select("department_name").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    calendar = Window.partitionBy("department_name").orderBy("day")
    return nights.join(per_day, ["department_name", "day"], "left").select(
        "day",
        "department_name",
        F.coalesce(F.sum("_beds").over(calendar), F.lit(0)).alias("occupied_beds"),
        F.coalesce(F.sum("_open").over(calendar), F.lit(0)).alias("open_stays"),
    ).orderBy("day", "department_name")


def prescribing_by_diagnosis(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Encounters per primary diagnosis and medication, and their share of the diagnosis's encounters.

    Repeated rows count once; an encounter with several primary diagnoses counts for each.
    """
    primary = diagnoses.where("is_primary").select("encounter_id", "icd10_code").distinct()
    given = prescriptions.where("medication_name IS NOT NULL").select("encounter_id", "medication_name").distinct()
    both = primary.join(given, "encounter_id").groupBy("icd10_code", "medication_name").agg(
        F.count(F.lit(1)).alias("encounters")
    )
    diagnosed = primary.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("diagnosis_encounters"))
    share = pct("encounters", "diagnosis_encounters", 1).cast("double")
    return both.join(diagnosed, "icd10_code").select(
        "icd10_code", "medication_name", "encounters", "diagnosis_encounters", share.alias("pct_of_diagnosis")
    ).orderBy("icd10_code", F.desc("encounters"), "medication_name")


# DuckDB statements of the same results over tables registered under their names.
BED_OCCUPANCY_SQL = f"""
WITH nights AS (
  SELECT CAST(d AS DATE) AS day, department_name
  FROM generate_series(DATE '{FIRST_NIGHT}', DATE '{LAST_NIGHT}', INTERVAL 1 DAY) AS g(d),
       (SELECT DISTINCT department_name FROM departments)
), stays AS (
  SELECT DISTINCT department_name, encounter_id, admit_date, discharge_date
  FROM encounters JOIN departments USING (department_id)
)
SELECT day, n.department_name,
       count(DISTINCT encounter_id) FILTER (WHERE discharge_date > day) AS occupied_beds,
       count(DISTINCT encounter_id) FILTER (WHERE admit_date IS NOT NULL AND discharge_date IS NULL) AS open_stays
FROM nights AS n LEFT JOIN stays AS s
  ON s.department_name = n.department_name AND admit_date <= day AND (discharge_date > day OR discharge_date IS NULL)
GROUP BY ALL
"""

PRESCRIBING_BY_DIAGNOSIS_SQL = f"""
WITH coded AS (SELECT DISTINCT encounter_id, icd10_code FROM diagnoses WHERE is_primary),
sizes AS (SELECT icd10_code, count(*) AS diagnosis_encounters FROM coded GROUP BY 1),
pairs AS (
  SELECT icd10_code, medication_name, count(DISTINCT encounter_id) AS encounters
  FROM coded JOIN prescriptions USING (encounter_id) WHERE medication_name IS NOT NULL GROUP BY 1, 2
)
SELECT icd10_code, medication_name, encounters, diagnosis_encounters,
       {exact_ratio("encounters", "diagnosis_encounters", 1, 100)} AS pct_of_diagnosis
FROM pairs JOIN sizes USING (icd10_code)
"""
