"""The command-line runner resolves jobs and runs them on a folder of tables."""

from __future__ import annotations

import pytest

from tabmend.__main__ import find_job, main
from tabmend.plans import cwur
from tabmend.streaming import rankings
from tests.conftest import data_dir


def test_find_job_resolves_plan_and_stream_jobs():
    assert find_job("cwur.cwur_top3_per_country") is cwur.cwur_top3_per_country
    assert find_job("rankings.cwur_stream_null_counts") is rankings.cwur_stream_null_counts
    with pytest.raises(SystemExit):
        find_job("cwur.no_such_job")
    with pytest.raises(SystemExit):
        find_job("nowhere.cwur_top3_per_country")


def test_show_prints_rows(spark, capsys):
    main(["show", "shanghai.shanghai_ns_mean", data_dir("sf0.001"), "--rows", "5"])
    out = capsys.readouterr().out
    assert "ns_mean" in out
