"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tripwise.__main__ import available_jobs, main


def test_registry_holds_the_main_jobs():
    jobs = available_jobs()
    for name in ("tip_by_land_use", "build_zone_lookup", "prepare_trips", "stream_od_flows", "od_hourly_flows"):
        assert name in jobs


def test_runs_a_job_to_parquet(spark, scratch):
    out = os.path.join(scratch, "hourly")
    main(["trip_row_count", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).first()["total"] > 0


def test_list_describes_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs())
    assert any(line.startswith("tip_by_land_use ") and "land-use" in line for line in out)
