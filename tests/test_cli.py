"""The command-line runner resolves plan names and writes results."""

from tripkit.__main__ import find_plan, main, plan_names
from tripkit.config import new_work_dir
from tripkit.plans import reports


def test_names_resolve(spark):
    names = plan_names()
    assert "zone_summary" in names and "trip_change_log_stream" in names
    assert find_plan("zone_summary") is reports.zone_summary
    assert find_plan("_state_sql") is None and find_plan("nothing_here") is None


def test_run_and_write(spark, sf_small):
    out = f"{new_work_dir(spark, 'cli-test')}/zone_summary"
    assert main(["zone_summary", sf_small, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == reports.zone_summary(spark, sf_small).count()
