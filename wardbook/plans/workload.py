"""Provider and department workload.

Encounters are first counted per provider id or department id (partial
aggregation combines a hot provider map-side); only those small per-key
results meet the provider and department tables.  Global ranks are taken on
the top ``n`` rows only: every provider with more encounters than a top-``n``
row is itself in the top ``n``, so its rank is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.measures import los_days, month_start, person_name, ratio
from wardbook.plans.common import with_share


def _per_provider(encounters: DataFrame) -> DataFrame:
    los = los_days()
    return (
        encounters.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(los).alias("los_sum"), F.count(los).alias("los_n"))
    )


def _provider_load(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every providers row with its encounter count (0 when idle) and LOS parts."""
    return (
        providers.join(_per_provider(encounters), "provider_id", "left")
        .withColumn("encounters", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
        .drop("n")
    )


def provider_leaderboard(providers: DataFrame, encounters: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest providers with mean LOS (2 places) and a gapped workload rank."""
    load = _provider_load(providers, encounters).select(
        "provider_id",
        person_name().alias("provider_name"),
        "specialty",
        "encounters",
        ratio("los_sum", "los_n", 2).cast("double").alias("avg_los_days"),
    )
    top = load.orderBy(F.desc("encounters"), "provider_id").limit(n)
    # Window over at most n rows.
    ranked = top.withColumn("workload_rank", F.rank().over(Window.orderBy(F.desc("encounters"))).cast("int"))
    return ranked.orderBy(F.desc("encounters"), "provider_id")


def busiest_providers(providers: DataFrame, encounters: DataFrame, n: int = 5) -> DataFrame:
    """Report variant: the ``n`` busiest providers by name and specialty."""
    load = _provider_load(providers, encounters)
    top = load.orderBy(F.desc("encounters"), "provider_id").limit(n)
    return top.select(person_name().alias("provider"), "specialty", "encounters", "provider_id").orderBy(
        F.desc("encounters"), "provider_id"
    ).drop("provider_id")


def top_provider_per_department(providers: DataFrame, departments: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every busiest provider name per home department name, ties kept.

    The per-department maximum comes from an aggregation and is joined back,
    so a department with a very large staff is never ranked in one task.
    """
    staff = providers.join(departments.select("department_id", "department_name"), "department_id")
    load = _provider_load(staff, encounters)
    by_name = load.groupBy("department_name", person_name().alias("provider_name")).agg(
        F.sum("encounters").alias("encounters")
    )
    best = by_name.groupBy("department_name").agg(F.max("encounters").alias("encounters"))
    return by_name.join(best, ["department_name", "encounters"], "left_semi").select(
        "department_name", "provider_name", "encounters"
    ).orderBy(F.desc("encounters"), "department_name", "provider_name")


def department_throughput(departments: DataFrame, encounters: DataFrame) -> DataFrame:
    """Encounters and share of all encounters for every (name, type), idle ones as 0."""
    per_id = encounters.groupBy("department_id").agg(F.count(F.lit(1)).alias("n"))
    joined = departments.join(per_id, "department_id", "left")
    grouped = joined.groupBy("department_name", "department_type").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("encounters")
    )
    return with_share(grouped, "encounters", "pct_of_all_encounters").orderBy(
        F.desc("encounters"), "department_name", F.col("department_type").asc_nulls_last()
    )


def procedure_volume_by_department(procedures: DataFrame, encounters: DataFrame, departments: DataFrame) -> DataFrame:
    """Procedure rows per treating department name and month of the procedure (null where it has no date)."""
    per_encounter = procedures.groupBy("encounter_id", month_start("procedure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("procedures")
    )
    # An encounter id that comes several times still counts its procedures once per department name.
    treated = (
        encounters.select("encounter_id", "department_id")
        .distinct()
        .join(departments.select("department_id", "department_name"), "department_id")
        .select("encounter_id", "department_name")
        .distinct()
    )
    volume = per_encounter.join(treated, "encounter_id").groupBy("department_name", "month")
    return volume.agg(F.sum("procedures").alias("procedures")).orderBy("department_name", F.col("month").asc_nulls_last())


def encounters_per_provider(departments: DataFrame, providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Encounters per provider (1 place) for each home department name with staff."""
    staff = departments.select("department_id", "department_name").join(
        providers.select("provider_id", "department_id"), "department_id"
    )
    load = _provider_load(staff, encounters)
    grouped = load.groupBy("department_name").agg(
        F.count_distinct("provider_id").alias("providers"), F.sum("encounters").alias("encounters")
    )
    return grouped.withColumn(
        "encounters_per_provider", ratio("encounters", "providers", 1).cast("double")
    ).orderBy(F.col("encounters_per_provider").desc_nulls_last(), "department_name")
