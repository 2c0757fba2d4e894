"""Charts over a landed table, the files of ticker batches, and the jobs over landed files by name."""

import datetime as dt
import glob
import os

import pytest

from barlens import cli
from tests.test_summary import DAYS, land_week


def test_landed_file_jobs_start_by_name(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    land_week(landing)
    daily = ["run_daily_summary", "--param", f"landing={landing}/*", "--param", f"store={tmp_out}/daily", "--param", f"day={DAYS[0]}"]
    assert cli.main([*daily, "--output", f"{tmp_out}/summary"]) == 0
    assert spark.read.parquet(f"{tmp_out}/summary").count() == 2
    for stream, rows in {"industry_volume": 1, "volume_heatmap": 2, "top_closes": 10, "summary": 5}.items():
        folders = {"pattern": f"{landing}/*/data_*.json", "store": f"{tmp_out}/{stream}/store",
                   "checkpoint": f"{tmp_out}/{stream}/checkpoint", "output": f"{tmp_out}/{stream}/published"}
        params = [x for k, v in {"stream": stream, **folders}.items() for x in ("--param", f"{k}={v}")]
        assert cli.main(["follow_increments", *params, "--output", f"{tmp_out}/{stream}/rows"]) == 0
        assert spark.read.parquet(f"{tmp_out}/{stream}/rows").count() == rows


def test_missing_folder_is_named(capsys):
    with pytest.raises(SystemExit):
        cli.main(["dedupe_bars"])
    assert "root" in capsys.readouterr().err
