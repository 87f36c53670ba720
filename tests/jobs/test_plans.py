"""Check the table scans in the jobs' physical plans."""

import re

import pytest

from plumbline.jobs.catalog import JOBS
from tests.support.results import get_physical_plan


@pytest.mark.parametrize(
    "name", ["missing_hours", "missing_hour_spans", "wave_hourly_volume", "wave_daily"]
)
def test_date_filters_are_pushed_down_to_single_readings_scan(
    spark, small_dir, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    plans.append(get_physical_plan(JOBS[name](spark, small_dir)))
    (scan,) = re.findall(r"meter_reading\.parquet\]\n(.*)", "".join(plans))
    assert re.match(
        r"PushedFilters: .*GreaterThanOrEqual\(read_at.*LessThanOrEqual\(read_at", scan
    )
