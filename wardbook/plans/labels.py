"""One spelling per label.

Values of a column that differ only in case, white space or hyphens are one label.  It is spelled as most of its rows
spell it, white space aside; among equals the first by code points wins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.sources.store import store_table

LABEL_COLUMNS: dict[str, tuple[str, ...]] = {
    "providers": ("specialty",),
    "patients": ("gender", "city", "state", "insurance_provider"),
    "encounters": ("admission_type", "discharge_disposition"),
    "diagnoses": ("diagnosis_description",),
    "procedures": ("procedure_name",),
    "prescriptions": ("medication_name", "route"),
    "billing": ("payment_status",),
}


def _spaced(value: Column, gaps: str) -> Column:
    """``value`` with each run of ``gaps`` (a regular expression class) as one space, and none at the ends."""
    return F.trim(F.regexp_replace(value, f"{gaps}+", " "))


def label_spellings(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``column_name``, ``value``, ``label`` and ``rows`` for every distinct non-null value of ``columns``."""
    values = df.unpivot([], list(columns), "column_name", "value").where("value IS NOT NULL")
    values = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    spelled = values.select(
        "*",
        _spaced(F.lower("value"), r"[\p{IsWhite_Space}-]").alias("_group"),
        _spaced(F.col("value"), r"\p{IsWhite_Space}").alias("_spelling"),
    )
    group = ["column_name", "_group"]
    spellings = spelled.groupBy(*group, "_spelling").agg(F.sum("rows").alias("_n"))
    labels = spellings.groupBy(*group).agg(F.min(F.struct(-F.col("_n"), "_spelling"))["_spelling"].alias("label"))
    return spelled.join(labels, group).select("column_name", "value", "label", "rows")


def store_standard_labels(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Store every table that has label columns with labels in place of values, under ``<location>/tables``.

    Returns the stored spellings with their ``table_name``.  Nulls, other columns and row counts stay as they are.
    """
    found = []
    for table, columns in LABEL_COLUMNS.items():
        spellings = store_table(label_spellings(tables[table], columns), f"{location}/spellings", table)
        changed = spellings.where("value != label")
        cleaned = tables[table]
        for name in columns:
            new = changed.where(F.col("column_name") == name).select(F.col("value").alias(name), F.col("label").alias("_label"))
            cleaned = cleaned.join(new, name, "left").withColumn(name, F.coalesce("_label", name)).drop("_label")
        store_table(cleaned.select(*tables[table].columns), f"{location}/tables", table)
        found.append(spellings.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found).orderBy("table_name", "column_name", "value")
