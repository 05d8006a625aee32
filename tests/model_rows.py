"""Small model tables built from literal rows, every other table empty.

The rows passed in by the tests are made up for the tests.
"""

from __future__ import annotations

from wardbook.schema import MODEL_TABLES, SCHEMAS


def tables(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in MODEL_TABLES}
