"""Small plan helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.measures import pct


def grand_total(df: DataFrame, column: str) -> Column:
    """Sum of ``column`` over all rows of ``df`` as a scalar subquery.

    Spark runs the subquery once and uses its value as a constant, so a share
    of the total needs neither a single-partition window nor a join.
    """
    return df.agg(F.sum(column)).scalar()


def with_share(df: DataFrame, count_col: str, name: str, places: int = 1) -> DataFrame:
    """Add ``name``: 100 x ``count_col`` / its sum over all rows, as a double."""
    # The total is attached once as a column so the subquery appears once in the plan.
    with_total = df.withColumn("_grand_total", grand_total(df, count_col))
    return with_total.withColumn(name, pct(F.col(count_col), F.col("_grand_total"), places).cast("double")).drop(
        "_grand_total"
    )


def by_department_name(per_id: DataFrame, departments: DataFrame, sums: list[str], maxes: list[str] = ()) -> DataFrame:
    """Merge per-``department_id`` partial results into one row per department name.

    ``per_id`` is already aggregated by ``department_id`` (at most one row per
    id), so the join with ``departments`` is small on both sides whatever the
    size of the fact table.  Ids sharing a name are added up.
    """
    named = per_id.join(departments.select("department_id", "department_name"), "department_id")
    return named.groupBy("department_name").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxes]
    )
