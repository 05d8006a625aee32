"""Stay and readmission figures that later feeds bring up to date.

Layout of a state::

    <location>/stays/          stays per admit month, department and length: counts that add up
    <location>/readmissions/   readmissions per department
    <location>/rows/           the columns of this feed's encounters that a later admission may need
    <location>/earlier/        where the rows of earlier feeds lie

A feed changes the flags of its own patients only.  So their earlier rows are looked up, their
readmissions are counted without and with the feed, and the difference is added to the stored counts.
All other rows are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.measures import los_days, month_start
from wardbook.operators.quantiles import value_histogram
from wardbook.operators.sequence import READMISSION_DAYS, readmission_flags
from wardbook.plans.quality import BROADCAST_KEYS
from wardbook.plans.readmissions import FLAG_COLUMNS
from wardbook.plans.stays import percentiles_of_counts
from wardbook.sources.store import read_states, read_stored, store_states, store_table


def _stays(encounters: DataFrame) -> DataFrame:
    rows = encounters.select(month_start("admit_date").alias("month"), "department_id", los_days().alias("los"))
    return value_histogram(rows, ["month", "department_id"], "los")


def _readmissions(encounters: DataFrame, sign: int = 1) -> DataFrame:
    flagged = readmission_flags(encounters, READMISSION_DAYS, ties=("department_id",))
    return flagged.groupBy("department_id").agg((F.count_if("readmitted") * sign).alias("readmissions"))


def store_figures(encounters: DataFrame, location: str) -> None:
    """Compute the figures of a first feed and store them at ``location``."""
    rows = store_table(encounters.select(*FLAG_COLUMNS), location, "rows")
    store_table(_stays(rows), location, "stays")
    store_table(_readmissions(rows), location, "readmissions")
    store_states(encounters.sparkSession, location, [])


def add_encounters(feed: DataFrame, before: str, location: str) -> None:
    """Bring the figures stored at ``before`` up to date with a later feed; the new state goes to ``location``.

    The feed may hold admissions of any date, earlier than stored ones included.  ``before`` is only read, so the same
    call can be repeated, also after a stop, and ends the same.  It must stay in place, as later feeds read its rows.
    """
    if before.rstrip("/") == location.rstrip("/"):
        raise ValueError("the new figures need a location of their own")
    spark = feed.sparkSession
    states = read_states(spark, before)
    new = store_table(feed.select(*FLAG_COLUMNS), location, "rows")
    added = read_stored(spark, before, "stays").unionByName(_stays(new))
    store_table(added.groupBy("month", "department_id", "los").agg(F.sum("count").alias("count")), location, "stays")

    patients = new.select(F.col("patient_id").alias("returning")).distinct()
    if new.count() <= BROADCAST_KEYS:
        patients = F.broadcast(patients)
    # Rows without a patient form one group in the flags, so they are looked up like those of a patient.
    stored = spark.read.schema(new.schema).parquet(*[f"{s.rstrip('/')}/rows" for s in states])
    known = store_table(stored.join(patients, F.col("patient_id").eqNullSafe(F.col("returning")), "left_semi"), location, "returning")
    parts = read_stored(spark, before, "readmissions").unionByName(_readmissions(known, -1))
    parts = parts.unionByName(_readmissions(known.unionByName(new)))
    store_table(parts.groupBy("department_id").agg(F.sum("readmissions").alias("readmissions")), location, "readmissions")
    store_states(spark, location, states)


def department_figures(spark: SparkSession, location: str, departments: DataFrame) -> DataFrame:
    """Stays, their median and 90th percentile, and readmissions within 30 days per department name.

    ``readmissions_before`` is the count of the state that the last feed was added to (0 if the department had none,
    or if there was no later feed).
    """
    stays = read_stored(spark, location, "stays").groupBy("department_id", "los").agg(F.sum("count").alias("count"))
    names = departments.select("department_id", "department_name")

    def readmissions(state: str, column: str) -> DataFrame:
        counts = read_stored(spark, state, "readmissions").join(names, "department_id")
        return counts.groupBy("department_name").agg(F.sum("readmissions").alias(column))

    out = percentiles_of_counts(stays, departments).join(readmissions(location, "readmissions_30d"), "department_name", "left")
    earlier = read_states(spark, location)[1:2]
    if earlier:
        out = out.join(readmissions(earlier[0], "readmissions_before"), "department_name", "left")
    else:
        out = out.withColumn("readmissions_before", F.lit(0))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readmissions_30d", "readmissions_before")]
    return out.select("department_name", "encounters", "median_los", "p90_los", *counts).orderBy("department_name")
