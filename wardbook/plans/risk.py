"""Forecast of 30-day readmissions from a patient's stays up to discharge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.plans.readmissions import flag_encounters

#: Days up to discharge whose admissions count as the patient's history.
HISTORY_DAYS = 365
#: Stays at the overall rate that each group of like discharges is mixed with.
PRIOR_STAYS = 20


def discharge_histories(encounters: DataFrame) -> DataFrame:
    """Every ended stay with ``readmitted`` and what its patient's history tells at discharge.

    ``recent_stays``: admissions in the ``HISTORY_DAYS`` days up to the discharge date, in steps that double.
    ``back_already``: the next stay began by the discharge date (stays may overlap).  Neither looks at a stay admitted
    after the discharge.
    """
    flags = flag_encounters(encounters).where("discharge_date IS NOT NULL")
    admitted = encounters.select("patient_id", F.col("admit_date").alias("_day"), F.lit(1).alias("_n"))
    asked = flags.select("patient_id", F.col("discharge_date").alias("_day"), F.lit(0).alias("_n"))
    days = admitted.unionByName(asked).groupBy("patient_id", "_day").agg(F.sum("_n").alias("_n"))
    past = Window.partitionBy("patient_id").orderBy(F.unix_date("_day")).rangeBetween(-HISTORY_DAYS, 0)
    counts = days.withColumn("_recent", F.sum("_n").over(past))
    found = flags.join(counts, (flags.patient_id == counts.patient_id) & (flags.discharge_date == counts["_day"]))
    return found.select(
        "encounter_id",
        flags.patient_id,
        "discharge_date",
        "readmitted",
        F.floor(F.log2(F.col("_recent") + 1)).alias("recent_stays"),
        F.coalesce(F.col("next_admit_date") <= F.col("discharge_date"), F.lit(False)).alias("back_already"),
    )


def readmission_risk(
    encounters: DataFrame,
    learn_before: dt.date = dt.date(2024, 6, 1),
    first: dt.date = dt.date(2024, 7, 1),
    last: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Chance of a readmission for every stay discharged from ``first`` to ``last``, beside what happened.

    The chance is the readmission rate of like discharges before ``learn_before``, drawn towards the overall rate where
    those are few.  Without any, it is one half.
    """
    seen = discharge_histories(encounters)
    like = ["recent_stays", "back_already"]
    past = seen.where(F.col("discharge_date") < F.lit(learn_before))
    overall = past.agg(F.coalesce(F.avg(F.col("readmitted").cast("int")), F.lit(0.5))).scalar()
    rates = past.groupBy(*like).agg(F.count_if("readmitted").alias("_returns"), F.count(F.lit(1)).alias("_stays"))
    scored = seen.where(F.col("discharge_date").between(F.lit(first), F.lit(last))).join(rates, like, "left")
    returns, stays = (F.coalesce(c, F.lit(0)) for c in ("_returns", "_stays"))
    return scored.withColumn("_overall", overall).select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "readmitted",
        ((returns + F.col("_overall") * PRIOR_STAYS) / (stays + PRIOR_STAYS)).alias("risk"),
    )
