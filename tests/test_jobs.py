import os

import pytest

from meterflow.__main__ import run
from meterflow.plans import jobs
from meterflow.sources.results import read_result_csv
from meterflow.sources.store import read_store


def test_command_line_job_writes_every_output_and_reruns_cleanly(spark, small, scratch):
    out = f"{scratch}/processed"
    args = ["--trips-parquet", f"{small}/trips.parquet", "--trips-csv", f"{scratch}/none.csv",
            "--payment-types", f"{small}/payment_types.parquet", "--out", out]
    stored = run(spark, args)
    assert run(spark, args) == stored
    assert read_store(spark, f"{out}/{jobs.STORE}").count() == stored
    for name, (folder, schema) in jobs.REPORT_RESULTS.items():
        assert read_result_csv(spark, f"{out}/{folder}", schema).count() > 0, name
    for folder in ("results_cluster_profiles", "results_kmeans_sweep", "results_ml_summary",
                   "results_feature_importance", "results_cleaning_report"):
        assert os.path.isdir(f"{out}/{folder}"), folder
    summary = read_result_csv(spark, f"{out}/results_ml_summary", jobs.ML_SUMMARY_RESULT[1]).collect()
    assert [r["model"] for r in summary] == ["K-Means Clustering", "Random Forest Reg."]
    sweep = spark.read.option("header", "true").csv(f"{out}/results_kmeans_sweep").collect()
    assert [int(r["k"]) for r in sweep] == [2, 3, 4, 5, 6]


def test_job_fails_clearly_without_a_source(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.trip_etl_job(spark, f"{scratch}/a.parquet", f"{scratch}/b.csv", f"{scratch}/out")
