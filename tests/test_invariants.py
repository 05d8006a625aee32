"""Laws that hold on any input: totals reconcile and results do not depend on partitioning."""

from pyspark.sql import functions as F

from wardbook.plans import reports
from wardbook.sources.tables import read_model


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    base = read_model(spark, sf_small)
    shuffled = {name: df.repartition(7, F.rand(3)) for name, df in base.items()}
    for name in ("readmission_flags", "readmission_by_department", "provider_leaderboard", "spend_quartiles",
                 "diagnosis_pareto", "los_percentiles", "top_provider_per_department"):
        a = reports.ANALYSES[name](base)
        b = reports.ANALYSES[name](shuffled)
        assert a.collect() == b.collect(), name
