"""Operators against brute-force versions on small rows built here (all made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from wardbook.functions.measures import completed_years, elapsed_years, ratio
from wardbook.operators.ordering import equal_count_buckets, global_positions
from wardbook.operators.quantiles import exact_percentiles, value_histogram
from wardbook.operators.sequence import next_admission


def _half_away(fr: Fraction, places: int) -> Decimal:
    scaled = fr * 10**places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    signed = whole if scaled >= 0 else -whole
    return Decimal(signed).scaleb(-places)


def test_ratio_rounds_exactly_once(spark):
    rng = random.Random(7)
    pairs = [(317, 2000), (483, 2000), (539, 2000), (593, 2000), (1, 8), (-1, 8), (5, -8), (0, 3), (7, 0)]
    # A quotient just below a rounding boundary: 15.8499999... must round to 15.8.
    pairs.append((158499999, 1000000000))
    pairs += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio("n", "d", 1, 100).alias("p"), ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        if row.d == 0:
            assert row.p is None and row.r is None
            continue
        assert row.p == _half_away(Fraction(100 * row.n, row.d), 1), row
        assert row.r == _half_away(Fraction(row.n, row.d), 2), row


def test_ratio_on_money(spark):
    # 9,999 charges of 0.01 and 10,000 of 0.00: the mean is 0.0049995 and rounds to 0.00.
    df = spark.createDataFrame([(Decimal("99.99"), 19999)], "s decimal(22,2), n long")
    assert df.select(ratio("s", "n", 2).alias("m")).first().m == Decimal("0.00")
    df = spark.createDataFrame([(Decimal("110.00"), Decimal("100.00"))], "c decimal(22,2), b decimal(22,2)")
    assert df.select(ratio("c", "b", 1, 100).alias("p")).first().p == Decimal("110.0")


def test_ages(spark):
    rows = [(dt.date(2006, 12, 31),), (dt.date(2007, 1, 1),), (dt.date(2004, 2, 29),), (dt.date(2030, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "b date")
    out = df.select(
        completed_years("b", dt.date(2024, 12, 31)).alias("a"),
        completed_years("b", dt.date(2023, 2, 28)).alias("feb"),
        elapsed_years("b", dt.date(2024, 12, 31)).alias("e"),
    ).collect()
    assert [r.a for r in out] == [18, 17, 20, -6, None]
    assert out[2].feb == 18  # a 29 February birth completes its year on 1 March
    late = spark.createDataFrame([(dt.date(2001, 3, 1),)], "b date")
    r = late.select(completed_years("b", dt.date(2019, 3, 1)).alias("a"), elapsed_years("b", dt.date(2019, 3, 1)).alias("e")).first()
    assert (r.a, r.e) == (18, 17)


def _brute_next(rows):
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[1], []).append(r)
    out = []
    for seq in by_patient.values():
        seq.sort(key=lambda r: (r[2], r[0], (r[3] is None, r[3] or dt.date.min)))
        for i, r in enumerate(seq):
            out.append(r + (seq[i + 1][2] if i + 1 < len(seq) else None,))
    return sorted(out, key=repr)


def test_next_admission_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.date(2023, 1, 1)
    rows = []
    for i in range(400):
        patient = rng.choice([1, 1, 1, 2, 3, 4, 5])  # patient 1 is hot
        admit = base + dt.timedelta(days=rng.randint(0, 40))
        discharge = None if rng.random() < 0.1 else admit + dt.timedelta(days=rng.randint(-1, 5))
        rows.append((rng.randint(1, 60), patient, admit, discharge))
    rows += rows[:30]  # exact copies
    df = spark.createDataFrame(rows, "encounter_id long, patient_id long, admit_date date, discharge_date date")
    got = sorted((tuple(r) for r in next_admission(df).select(*df.columns, "next_admit_date").collect()), key=repr)
    assert got == _brute_next(rows)


def test_equal_count_buckets_is_ntile(spark):
    for n in (1, 2, 3, 5, 6, 7, 13, 40):
        for k in (1, 3, 4, 7):
            rows = [(i, Decimal(random.Random(n * k + i).randint(0, 5))) for i in range(n)]
            df = spark.createDataFrame(rows, "id long, v decimal(22,2)")
            got = {r.id: r.b for r in equal_count_buckets(df, [F.col("v"), F.col("id")], k, "b").collect()}
            order = sorted(rows, key=lambda r: (r[1], r[0]))
            q, rem = divmod(n, k)
            expected, pos = {}, 0
            for b in range(1, k + 1):
                size = q + (1 if b <= rem else 0)
                for r in order[pos:pos + size]:
                    expected[r[0]] = b
                pos += size
            assert got == expected, (n, k)


def test_global_positions_running_sums(spark):
    rows = [(i, random.Random(i).randint(1, 9)) for i in range(57)]
    df = spark.createDataFrame(rows, "id long, w long")
    out = global_positions(df, [F.col("w").desc(), F.col("id")], running={"cum": F.col("w")}, ranges=5).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, expected = 0, {}
    for pos, (i, w) in enumerate(order):
        running += w
        expected[i] = (pos, running, sum(x[1] for x in rows), len(rows))
    assert {r.id: (r.position, r.cum, r.cum_total, r.row_count) for r in out} == expected


def test_percentiles_from_histogram(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 10), ("b", 4), ("b", None)], "g string, v int")
    hist = value_histogram(df, ["g"], "v")
    out = {r.g: (r.med, r.p90, r.low) for r in exact_percentiles(
        hist, ["g"], "v", interpolated={"med": 0.5, "p90": 0.9}, lower={"low": 0.9}).collect()}
    assert out["a"] == (2.5, 7.9, 3.0)
    assert out["b"] == (4.0, 4.0, 4.0)
