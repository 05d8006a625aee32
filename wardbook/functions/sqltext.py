"""Text fragments for the DuckDB SQL that states what some analyses return.

The SQL is an independent statement of each analysis, used by the tests; it
is not used to run anything on Spark.  DuckDB divides decimals in floating
point, so exact ratios are written in integer arithmetic here.
"""

from __future__ import annotations


def exact_ratio(num: str, den: str, places: int, factor: int = 1) -> str:
    """``factor * num / den`` for integer expressions, rounded half away from zero
    to ``places`` and returned as DOUBLE; NULL when ``den`` is 0 or NULL."""
    s = factor * 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) / {10**places} END)"
    )


def cents(expr: str) -> str:
    """A ``decimal(_,2)`` money expression as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


# The readmission flag of every encounter row: next admission of the same
# patient in (admit_date, encounter_id, discharge_date nulls last) order.
FLAGS_CTE = """flags AS (
  SELECT *, coalesce(date_diff('day', discharge_date, next_admit_date) <= 30, false) AS readmitted
  FROM (SELECT *, lead(admit_date) OVER (PARTITION BY patient_id
               ORDER BY admit_date, encounter_id, discharge_date NULLS LAST) AS next_admit_date
        FROM encounters) AS e
)"""
