"""Column-level measures shared by the analyses."""

from wardbook.functions.measures import (
    completed_years,
    elapsed_years,
    los_days,
    month_start,
    pct,
    person_name,
    ratio,
    round_whole,
)

__all__ = [
    "completed_years",
    "elapsed_years",
    "los_days",
    "month_start",
    "pct",
    "person_name",
    "ratio",
    "round_whole",
]
