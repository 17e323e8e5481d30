"""The command line runs any job by name."""

import os

import pyarrow.parquet as pq
import pytest
from support import data_dir

from lossguard.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for name in ("loss_alerts", "loss_monitor_stream", "rolling_12h_net", "unchecked_breaches",
                 "stream_settled_rounds", "approx_frequent_players"):
        assert name in names
    assert len(names) >= 59


def test_runs_a_job_and_refuses_an_existing_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "alerts")
    assert main(["loss_alerts", data_dir("sf0.001"), out]) == 0
    assert pq.read_table(out).column_names[:2] == ["message_key", "individual_tax_number"]
    with pytest.raises(Exception):
        main(["loss_alerts", data_dir("sf0.001"), out])


def test_options_reach_only_jobs_that_take_them(scratch_dir):
    for arguments in (["loss_alerts", "--target", "x"], ["latest_checks", "--strict"], ["monitor"]):
        with pytest.raises(SystemExit):
            main([*arguments[:1], data_dir("sf0.001"), os.path.join(scratch_dir, "out"), *arguments[1:]])
