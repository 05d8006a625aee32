"""Next admission of the same patient, computed without a per-patient hot task.

A patient's encounter rows are ordered by ``admit_date``, ``encounter_id``,
then ``discharge_date`` (nulls last); each row's next admission is the
``admit_date`` of the following row.  The plain window
``lead(admit_date) OVER (PARTITION BY patient_id ...)`` sends a patient's whole
history to one task, so a patient with a large share of all stays becomes a
straggler that adaptive execution cannot split.  Because ``admit_date`` leads
the order, the sequence splits at day boundaries:

1. Within one patient and admit day, every row but the last is followed by a
   row of the same day, so its next admission is that same date.  Finding the
   last row is a window over ``(patient_id, admit_date)``: one patient-day.
2. The last row of a day is followed by the first row of the patient's next
   admit day.  That comes from the distinct ``(patient_id, admit_date)`` pairs
   (deduplicated map-side), with a window per patient over its distinct admit
   days -- a group bounded by the calendar, not by the number of stays.
3. The day table is joined back on ``(patient_id, admit_date)``.  The fact rows
   are already hash-partitioned on those keys by step 1, so they are read and
   shuffled once; only the narrow day table moves again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_DAYS = 30


def next_admission(encounters: DataFrame, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``next_admit_date`` (null for the patient's last row) to every row.  Rows alike in patient, dates and
    encounter id are ordered by the columns ``ties``."""
    day = Window.partitionBy("patient_id", "admit_date").orderBy(
        F.col("encounter_id").asc_nulls_last(), F.col("discharge_date").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]
    )
    ranked = encounters.withColumn("_last_of_day", F.lead(F.lit(1)).over(day).isNull())
    patient_days = Window.partitionBy("patient_id").orderBy("admit_date")
    days = (
        encounters.select("patient_id", "admit_date")
        .distinct()
        .withColumn("_next_day", F.lead("admit_date").over(patient_days))
    )
    return (
        ranked.join(days, ["patient_id", "admit_date"], "left")
        .withColumn(
            "next_admit_date", F.when(F.col("_last_of_day"), F.col("_next_day")).otherwise(F.col("admit_date"))
        )
        .drop("_last_of_day", "_next_day")
    )


def readmission_flags(
    encounters: DataFrame, days: int = READMISSION_DAYS, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``next_admit_date``, ``days_to_next_admit`` and ``readmitted``.

    ``readmitted`` is true when a next admission exists, the discharge date is
    known and the next admission comes at most ``days`` days after discharge;
    there is no lower bound, so overlapping stays count.
    """
    with_next = next_admission(encounters, ties)
    gap = F.datediff("next_admit_date", "discharge_date")
    return with_next.withColumn("days_to_next_admit", gap).withColumn(
        "readmitted", F.coalesce(gap <= F.lit(days), F.lit(False))
    )
