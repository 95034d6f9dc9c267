"""Physical plans: partition pruning, group limits, no Python evaluation in
the reports, and results independent of input partitioning."""

import os
import re

import pytest
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.plans import jobs, ledger, reports

from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by_day"))
    src = jobs.Feeds(spark, data_dir("sf0.01"))
    for name in ("revenue_daily", "account_daily"):
        src.table(name).where(F.col("dt").rlike("^[0-9]{8}$")).write.partitionBy("dt") \
            .parquet(os.path.join(folder, name))
    return folder


def _read(spark, folder, name):
    return spark.read.schema(schemas.FEEDS[name]).parquet(os.path.join(folder, name))


def test_day_filter_prunes_partitions(spark, partitioned):
    df = reports.traffic_share(_read(spark, partitioned, "revenue_daily"), jobs.RUN_DAY)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "20240122" in plan


def test_window_filter_prunes_partitions(spark, partitioned):
    df = reports.approved_active_trend(_read(spark, partitioned, "account_daily"), "20240115", "20240122")
    assert "PartitionFilters" in _plan(df) and "20240115" in _plan(df)


def test_top_n_uses_group_limit(spark):
    df = jobs.revenue_overview(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", ["traffic_share", "revenue_change_alert", "revenue_overview",
                                  "audit_summary", "approved_active_trend", "weekly_traffic",
                                  "net_earnings_daily", "revenue_with_status_asof",
                                  "data_quality_profile", "rolling_7day_revenue"])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_projection_reaches_the_scan(spark):
    plan = _plan(jobs.traffic_share(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ingest_ts" not in scan and "record_id" not in scan
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,20240122)]" in scan


def test_results_do_not_depend_on_partitioning(spark):
    rev = jobs.Feeds(spark, data_dir("sf0.01")).revenue
    a = reports.revenue_overview(rev.repartition(1), jobs.RUN_DAY)
    b = reports.revenue_overview(rev.repartition(13, "user_id"), jobs.RUN_DAY)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_reports_on_landed_feeds_match_and_prune(spark):
    from pubshare.sources.feeds import Feeds, LandedFeeds
    folder = data_dir("sf0.01")
    jobs.ingest_daily_feed(spark, folder)
    landed = LandedFeeds(spark, os.path.join(jobs.installation_dir(spark, folder), "landed"), folder)
    raw = Feeds(spark, folder)
    a = reports.weekly_traffic(landed.eligible, jobs.RUN_DAY, 7, landed.calendar)
    b = reports.weekly_traffic(raw.eligible, jobs.RUN_DAY, 7, raw.calendar)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    plan = _plan(reports.revenue_overview(landed.revenue, jobs.RUN_DAY))
    assert re.search(r"PartitionFilters: \[[^\]]", plan)


def test_copies_are_sought_after_the_shuffle(spark):
    """A task that reads lines doesn't keep them all in memory to find copies among them."""
    lines = jobs.Feeds(spark, data_dir("sf0.01")).revenue
    plan = _plan(ledger.dedup_redelivered_revenue(lines))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("HashAggregate")
