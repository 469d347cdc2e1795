"""The command-line runner finds jobs by name and stores their result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sunledger.__main__ import find_job, main
from sunledger.plans import products, refresh

from .conftest import data_root


def test_find_job_accepts_only_jobs():
    assert find_job("rollup_daily") is products.rollup_daily
    assert find_job("full_refresh") is refresh.full_refresh
    for name in ("reading_version_history", "guarded_refresh", "streaming_year_to_date"):
        assert find_job(name).__name__ == name
    for name in ("store", "build_all", "_kpi_state", "nothing_like_this"):
        with pytest.raises(SystemExit):
            find_job(name)


def test_main_writes_the_product(spark, tmp_path):
    out = str(tmp_path / "monthly")
    main(["rollup_monthly", os.path.join(data_root(), "sf0.001"), out])
    table = pq.read_table(out)
    assert table.num_rows == products.rollup_monthly(spark, os.path.join(data_root(), "sf0.001")).count()
    assert table.column_names[:2] == ["meter_id", "month_start_date"]
