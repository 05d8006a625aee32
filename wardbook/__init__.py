"""Hospital operations analytics on Spark.

The package reads the eight-table hospital model (departments, providers,
patients, encounters, diagnoses, procedures, prescriptions, billing) and
answers operational questions about it -- demographics, admissions and
length of stay, 30-day readmissions, provider workload, revenue and
collections, spend segments and diagnosis frequency -- as lazy Spark
DataFrames.  Loading, validation and storage jobs live beside the analyses.

Layout:

* ``functions``  -- column-level measures (exact decimal rounding, length of
  stay, age, month).
* ``operators``  -- reusable distributed building blocks (next admission per
  patient, global positions and running totals, exact percentiles).
* ``plans``      -- the analyses and jobs, each a ``DataFrame -> DataFrame``
  function over the model tables.
* ``sources``    -- reading and writing the model: Parquet tables, CSV
  exports, stored layouts.
* ``streaming``  -- incremental versions of the monthly roll-ups.
* ``jobs``       -- entry points that take ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
