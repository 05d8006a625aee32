"""Wide per-encounter facts and the per-department scorecard.

The fact table joins every encounter row with its department name, stay
length, next admission, readmission flag and billed money, so that reporting
tools read one table instead of re-deriving the window and the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.measures import los_days, pct, ratio
from wardbook.functions.sqltext import FLAGS_CTE, exact_ratio
from wardbook.operators.sequence import readmission_flags
from wardbook.plans.common import by_department_name
from wardbook.plans.revenue import MONEY_SUM, claims_per_encounter

FACT_COLUMNS = [
    "encounter_id", "patient_id", "department_name", "admit_date", "los_days",
    "next_admit_date", "readmitted", "claims", "billed", "collected",
]


def encounter_facts(encounters: DataFrame, departments: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per encounter row (copies included) with the derived facts."""
    flags = readmission_flags(
        encounters.select("encounter_id", "patient_id", "department_id", "admit_date", "discharge_date")
    )
    claims = claims_per_encounter(billing).select("encounter_id", "claims", "billed", "collected")
    out = (
        flags.join(departments.select("department_id", "department_name"), "department_id", "left")
        .join(claims, "encounter_id", "left")
        .select(
            "encounter_id",
            "patient_id",
            "department_name",
            "admit_date",
            los_days().cast("int").alias("los_days"),
            "next_admit_date",
            "readmitted",
            F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
            F.col("billed").cast(MONEY_SUM).alias("billed"),
            F.col("collected").cast(MONEY_SUM).alias("collected"),
        )
    )
    return out


def department_scorecard(encounters: DataFrame, departments: DataFrame, billing: DataFrame) -> DataFrame:
    """Per department name: volume, mean stay (2 places), readmission rate (2 places), billed total."""
    flags = readmission_flags(
        encounters.select("encounter_id", "patient_id", "department_id", "admit_date", "discharge_date")
    )
    billed = claims_per_encounter(billing).select("encounter_id", "billed")
    los = los_days()
    per_id = (
        flags.join(billed, "encounter_id", "left")
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.sum(los).alias("los_sum"),
            F.count(los).alias("los_n"),
            F.count_if("readmitted").alias("readmissions"),
            F.sum("billed").alias("total_billed"),
        )
    )
    named = by_department_name(per_id, departments, ["encounters", "los_sum", "los_n", "readmissions", "total_billed"])
    return named.select(
        "department_name",
        "encounters",
        ratio("los_sum", "los_n", 2).cast("double").alias("avg_los_days"),
        pct("readmissions", "encounters", 2).cast("double").alias("readmission_rate_pct"),
        F.col("total_billed").cast(MONEY_SUM).alias("total_billed"),
    ).orderBy("department_name")


# DuckDB statements of the same results.
ENCOUNTER_FACTS_SQL = f"""
WITH {FLAGS_CTE},
c AS (SELECT encounter_id, count(*) AS claims, sum(total_charge) AS billed,
             sum(insurance_paid + patient_paid) AS collected FROM billing GROUP BY encounter_id)
SELECT f.encounter_id, f.patient_id, d.department_name, f.admit_date,
       CAST(date_diff('day', f.admit_date, f.discharge_date) AS INTEGER) AS los_days,
       f.next_admit_date, f.readmitted, coalesce(c.claims, 0) AS claims,
       CAST(c.billed AS DECIMAL(22,2)) AS billed, CAST(c.collected AS DECIMAL(22,2)) AS collected
FROM flags f LEFT JOIN departments d ON d.department_id = f.department_id
LEFT JOIN c ON c.encounter_id = f.encounter_id
"""

DEPARTMENT_SCORECARD_SQL = f"""
WITH {FLAGS_CTE},
c AS (SELECT encounter_id, sum(total_charge) AS billed FROM billing GROUP BY encounter_id)
SELECT d.department_name, count(*) AS encounters,
       {exact_ratio("sum(date_diff('day', f.admit_date, f.discharge_date))",
                    "count(date_diff('day', f.admit_date, f.discharge_date))", 2)} AS avg_los_days,
       {exact_ratio("count(*) FILTER (WHERE f.readmitted)", "count(*)", 2, 100)} AS readmission_rate_pct,
       CAST(sum(c.billed) AS DECIMAL(22,2)) AS total_billed
FROM flags f JOIN departments d ON d.department_id = f.department_id
LEFT JOIN c ON c.encounter_id = f.encounter_id
GROUP BY d.department_name ORDER BY d.department_name
"""
