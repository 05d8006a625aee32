"""Monthly admissions and revenue kept current while rows arrive.

Both roll-ups are streaming aggregations keyed by admit month.  Late,
back-filled rows for old months must still count, so no watermark is set: the
state keeps one row per month, which the calendar bounds.  Each micro-batch
publishes the complete result as a version of its own, in a single file that
appears whole or not at all, so a reader always finds the last complete one.
Replaying a batch after a failure writes the same version again.  Versions take
turns in a few folders, so old ones don't pile up.  The checkpoint records which
files were read and the aggregation state, so a restarted query neither loses
nor re-counts a row.

Layout under a stream location::

    <location>/checkpoint/   offsets, commits and state
    <location>/result/       the latest versions of the complete result (Parquet)
    <location>/lookup/       revenue only: encounter id -> admit month and row count, in buckets by id
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.measures import month_start
from wardbook.plans.revenue import MONEY_SUM
from wardbook.schema import SCHEMAS
from wardbook.sources.store import store_bucketed, table_path


VERSION = "_version"
#: Versions of the result that stay readable.  A read may last as many batches.
KEPT_VERSIONS = 16


def _source(spark: SparkSession, table: str, source: str, files_per_batch: int | None):
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _publish(aggregated: DataFrame, location: str, every: str | None) -> StreamingQuery:
    result = table_path(location, "result")

    def write_complete(batch: DataFrame, epoch_id: int) -> None:
        version = batch.withColumn(VERSION, F.lit(epoch_id).cast("long")).coalesce(1)
        version.write.mode("overwrite").parquet(f"{result}/turn={epoch_id % KEPT_VERSIONS}")

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", table_path(location, "checkpoint"))
        .foreachBatch(write_complete)
    )
    # Either take in what is there and stop, or keep running, one batch per interval.
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def monthly_admissions_stream(
    spark: SparkSession,
    source: str,
    location: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start counting encounter rows per admit month from the Parquet files in ``source``.

    ``source`` is a folder, or a pattern such as ``/data/{encounters.parquet}`` that also matches a table kept as one file.
    By default it processes what is available and stops; start it again later
    to take in new files.  With ``every`` (for example ``"1 minute"``) it keeps
    running and looks for new files at that interval.  The result is at
    ``<location>/result``.
    """
    rows = _source(spark, "encounters", source, files_per_batch)
    counts = rows.groupBy(month_start("admit_date").alias("month")).agg(F.count(F.lit(1)).alias("admissions"))
    return _publish(counts, location, every)


def monthly_revenue_stream(
    spark: SparkSession,
    source: str,
    encounters: DataFrame,
    location: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start summing arriving claims (Parquet files in ``source``) per admit month.

    Every claim matches every encounter row with its id.  The encounter table
    is reduced once to ``(encounter_id, month, rows)`` and stored in buckets by
    encounter id, so each micro-batch shuffles its own claims to a compact
    lookup that stays where it is; the row count multiplies the charge as the
    pairs would.  ``every``
    keeps the query running as in ``monthly_admissions_stream``.
    """
    lookup = encounters.groupBy("encounter_id", month_start("admit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    lookup = store_bucketed(lookup, location, "lookup", "encounter_id")
    claims = _source(spark, "billing", source, files_per_batch).select("encounter_id", "total_charge")
    pairs = claims.join(lookup, "encounter_id")
    sums = pairs.groupBy("month").agg(
        F.sum(F.col("total_charge") * F.col("rows")).cast(MONEY_SUM).alias("billed_revenue")
    )
    return _publish(sums, location, every)


def stream_result(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """The last complete result of a stream location, oldest month first."""
    versions = spark.read.parquet(table_path(location, "result"))
    latest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == latest).select(*columns).orderBy("month")
