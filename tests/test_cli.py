"""The command-line entry point runs a job and writes its rows."""

from __future__ import annotations

import pytest

from martlet.__main__ import _job_names, main
from martlet.plans import jobs


def test_every_query_job_is_offered():
    names = _job_names()
    assert "nightly_model_run" in names and "customer_segments" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_runs_a_job_with_parameters_and_writes_parquet(spark, small_folder, scratch):
    out = f"{scratch}/segments"
    main(["segment_distribution", small_folder, "--start", "2024-01-01 00:00:00",
          "--end", "2024-12-31 23:59:59.999999", "--output", out])
    written = spark.read.parquet(out)
    expected = jobs.segment_distribution(spark, small_folder)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_unknown_job_is_rejected(small_folder):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_folder])
