"""Compare a Spark result with DuckDB running an independent SQL statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from wardbook.schema import MODEL_TABLES


def duckdb_rows(tables_dir: str, sql: str, tables=MODEL_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered_by: int | None = None) -> list[tuple]:
    """Spark rows equal the DuckDB rows as a multiset (names too).

    With ``ordered_by`` (a column index), also check that Spark's row order
    follows the DuckDB order on that column.
    """
    names, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalise([tuple(r) for r in got_rows])
    exp = normalise(expected)
    missing = Counter(exp) - Counter(got)
    extra = Counter(got) - Counter(exp)
    assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
    if ordered_by is not None:
        assert [r[ordered_by] for r in got] == [r[ordered_by] for r in exp]
    return got
