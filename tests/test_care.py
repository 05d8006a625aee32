"""Episodes, beds, prescribing, readmission forecasts and label spellings.

All patients, stays, claims and labels built here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import table_dirs
from tests.model_rows import tables
from tests.oracle import assert_same
from wardbook import jobs
from wardbook.plans import care, labels, risk
from wardbook.sources.tables import read_table

D = dt.date


def _stay(eid, pid, admit, discharge, dept=1):
    return (eid, pid, 1, dept, admit, discharge, "Emergency", "Home")


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("job,sql", [
    (jobs.bed_occupancy, care.BED_OCCUPANCY_SQL),
    (jobs.prescribing_by_diagnosis, care.PRESCRIBING_BY_DIAGNOSIS_SQL),
], ids=["bed_occupancy", "prescribing_by_diagnosis"])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_episodes_link_through_overlaps_and_split_after_thirty_days(spark):
    rows = [
        _stay(1, 1, D(2024, 1, 1), D(2024, 3, 1)),  # long: the stays below link to it, not to each other
        _stay(2, 1, D(2024, 1, 5), D(2024, 1, 6), dept=2), _stay(2, 1, D(2024, 1, 5), D(2024, 1, 6), dept=2),
        _stay(3, 1, D(2024, 3, 31), None),  # 30 days after the long stay
        _stay(4, 1, D(2024, 5, 1), D(2024, 4, 1)),  # 31 days later; ends on its admit date
    ]
    claims = [(1, Decimal("10.00"), Decimal(0), Decimal(0), "Paid"), (2, Decimal("1.50"), Decimal(0), Decimal(0), "Paid"),
              (2, Decimal("1.50"), Decimal(0), Decimal(0), "Paid")]
    t = tables(spark, encounters=rows, billing=claims)
    out = care.care_episodes(t["encounters"], t["billing"]).orderBy("episode_start").collect()
    assert [tuple(r) for r in out] == [
        (1, D(2024, 1, 1), D(2024, 3, 31), 3, 2, Decimal("13.00")),
        (1, D(2024, 5, 1), D(2024, 5, 1), 1, 1, None),
    ]


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_episodes_match_a_walk_over_each_patient(spark, tables_dir):
    encounters = read_table(spark, tables_dir, "encounters")
    expected = set()
    stays = {}
    for r in encounters.collect():
        stays.setdefault(r.patient_id, []).append((r.admit_date, max(r.discharge_date or r.admit_date, r.admit_date), r.encounter_id))
    for patient, rows in stays.items():
        start = end = ids = None
        for admit, until, eid in sorted(rows):
            if start is None or (admit - end).days > 30:
                if start:
                    expected.add((patient, start, end, len(ids)))
                start, end, ids = admit, until, set()
            end = max(end, until)
            ids.add(eid)
        expected.add((patient, start, end, len(ids)))
    found = jobs.care_episodes(spark, tables_dir).select("patient_id", "episode_start", "episode_end", "stays").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_risk_beats_the_overall_rate(spark, sf_mid):
    encounters = read_table(spark, sf_mid, "encounters")
    past = risk.discharge_histories(encounters).where("discharge_date < '2024-06-01'")
    rate = past.selectExpr("avg(int(readmitted))").first()[0]
    rows = jobs.readmission_risk(spark, sf_mid).collect()
    assert len(rows) == encounters.where("discharge_date between '2024-07-01' and '2024-12-01'").count()
    assert all(0 <= r.risk <= 1 for r in rows)
    error = sum((r.risk - r.readmitted) ** 2 for r in rows)
    assert error <= 0.8 * sum((rate - r.readmitted) ** 2 for r in rows)


def test_risk_ignores_stays_after_discharge(spark):
    rows = [_stay(i, i, D(2024, 1, 1), D(2024, 1, 2)) for i in range(2, 9)] + [_stay(1, 1, D(2024, 8, 1), D(2024, 8, 3))]
    later = [_stay(100, 1, D(2024, 8, 4), D(2024, 12, 20))]
    alone, followed = (
        risk.readmission_risk(tables(spark, encounters=r)["encounters"]).where("encounter_id = 1").first()
        for r in (rows, rows + later)
    )
    assert (alone.readmitted, followed.readmitted) == (False, True) and alone.risk == followed.risk
    only = risk.readmission_risk(tables(spark, encounters=rows[-1:])["encounters"]).first()
    assert only.risk == 0.5


def test_labels_take_the_commonest_spelling(spark):
    df = spark.createDataFrame(
        [("Self-Pay",), ("Self-Pay ",), ("SELF  PAY",), ("self pay",), ("b",), ("B",), (None,), (" \t",)], "payer string"
    )
    found = {r.value: (r.label, r.rows) for r in labels.label_spellings(df, ("payer",)).collect()}
    assert found == {
        "Self-Pay": ("Self-Pay", 1), "Self-Pay ": ("Self-Pay", 1), "SELF  PAY": ("Self-Pay", 1),
        "self pay": ("Self-Pay", 1), "b": ("B", 1), "B": ("B", 1), " \t": ("", 1),
    }


def test_stored_labels_are_settled(spark, sf_small, tmp_path):
    found = jobs.standard_labels(spark, sf_small, str(tmp_path / "a"))
    assert found.where("value != label").count() > 0
    cleaned = {t: spark.read.parquet(str(tmp_path / "a" / "tables" / t)) for t in labels.LABEL_COLUMNS}
    for t, df in cleaned.items():
        assert df.count() == read_table(spark, sf_small, t).count()
    again = labels.store_standard_labels(cleaned, str(tmp_path / "b"))
    assert again.where("value != label").count() == 0
