"""The command-line runner."""

import os

import pytest

from rillet.__main__ import main, parse_params, resolve
from rillet.plans import activity


def test_resolve_and_params():
    assert resolve("activity.dau_count_by_day") is activity.dau_count_by_day
    with pytest.raises(SystemExit):
        resolve("os.system")
    assert parse_params(["tz=Asia/Shanghai", "k=3"]) == {"tz": "Asia/Shanghai", "k": 3}


def test_runs_a_query_and_writes_it(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    main(["activity.top_devices_by_events", sf0001, "--param", "k=3", "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == 3
