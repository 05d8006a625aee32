import os
import shutil
import tempfile
from wardbook import jobs
from wardbook.plans import reports
from wardbook.sources.tables import read_table


def test_run_all_stores_every_analysis(spark, sf_small):
    location = tempfile.mkdtemp(prefix="all-")
    out = {r.report: r.rows for r in jobs.run_all_analyses(spark, sf_small, location).collect()}
    assert list(out) == list(reports.ANALYSES)
    for name, rows in out.items():
        assert spark.read.parquet(f"{location}/{name}").count() == rows
    assert out["gender_split"] == 1 and out["readmission_rate"] == 1 and out["readmission_flags"] == 20


def _split_files(spark, sf_dir, table, folder, parts):
    # The table's rows cut into ``parts`` files: back-filled old months come last.
    df = read_table(spark, sf_dir, table)
    key = "admit_date" if table == "encounters" else "encounter_id"
    ranked = df.repartitionByRange(parts, key)
    ranked.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_run_all_results_equal_direct_analyses(spark, sf_small):
    from wardbook.sources.tables import read_model

    location = tempfile.mkdtemp(prefix="all-eq-")
    jobs.run_all_analyses(spark, sf_small, location).collect()
    tables = read_model(spark, sf_small)
    for name, analysis in reports.ANALYSES.items():
        stored = spark.read.parquet(f"{location}/{name}")
        direct = analysis(tables)
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0, name
