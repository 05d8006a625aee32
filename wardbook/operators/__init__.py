"""Distributed building blocks that the analyses compose.

* ``next_admission`` -- each encounter's next admission of the same patient,
  split so that no patient's whole history lands in one task.
* ``readmission_flags`` -- the 30-day readmission flag on top of it.
* ``global_positions`` -- exact row positions and running totals in a total
  order, without a single-partition window.
* ``equal_count_buckets`` -- exact NTILE built on ``global_positions``.
* ``equal_count_groups`` -- the same for whole numbers, by selection instead of sorting.
* ``exact_percentiles`` -- interpolated and lower-index percentiles per group
  from a value histogram.
"""

from wardbook.operators.ordering import equal_count_buckets, global_positions
from wardbook.operators.quantiles import exact_percentiles
from wardbook.operators.selection import equal_count_groups
from wardbook.operators.sequence import next_admission, readmission_flags

__all__ = [
    "equal_count_buckets",
    "equal_count_groups",
    "exact_percentiles",
    "global_positions",
    "next_admission",
    "readmission_flags",
]
