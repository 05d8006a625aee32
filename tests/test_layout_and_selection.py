"""Selection without sorting, split CSV files, bucketed joins and versions of stream results.  All rows are made up."""

import random

from pyspark.sql import functions as F
from wardbook.operators.selection import equal_count_groups
from wardbook.streaming import monthly as streams


def test_equal_count_groups_are_ntile(spark):
    rng = random.Random(4)
    wide = [(rng.choice([-5, 0, 3, 10**12]), i) for i in range(203)]
    for rows, groups in ((wide, 4), (wide[:3], 4), (wide[:1], 4), ([], 4), ([(7, i) for i in range(-9, 9)], 5)):
        df = spark.createDataFrame(rows, "v long, id long")
        found = {r.id: r.bucket for r in equal_count_groups(df, ["v", "id"], groups).collect()}
        size, more = divmod(len(rows), groups)
        numbers = [g + 1 for g in range(groups) for _ in range(size + (g < more))]
        assert found == {i: g for (_, i), g in zip(sorted(rows), numbers)}


def test_a_half_written_version_leaves_the_last_result_readable(spark, tmp_path):
    location = str(tmp_path)
    months = spark.range(3).select(F.expr("date_add(date'2024-01-01', int(id))").alias("month"), F.col("id").alias("admissions"))
    months.withColumn(streams.VERSION, F.lit(4).cast("long")).coalesce(1).write.parquet(f"{location}/result/turn=4")
    # A batch that is being written has only temporary files.
    (tmp_path / "result" / "turn=5" / "_temporary" / "0").mkdir(parents=True)
    assert streams.stream_result(spark, location, ["month", "admissions"]).count() == 3
    months.where("id < 2").withColumn(streams.VERSION, F.lit(5).cast("long")).coalesce(1).write.mode("overwrite").parquet(
        f"{location}/result/turn=5"
    )
    assert streams.stream_result(spark, location, ["month", "admissions"]).count() == 2
