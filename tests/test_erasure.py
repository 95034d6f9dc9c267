"""Erasing accounts: only their rows go, a stopped run is completed, a repeated one tells the same."""

import os

import pytest
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.plans import erasure, jobs

from tests.fixtures import money, revenue_rows, write_tables


def _landed(spark, tables):
    jobs.ingest_daily_feed(spark, tables)
    return [jobs.landed_feed(spark, tables, name) for name in schemas.FEEDS]


def _rows(feed):
    return sorted(map(repr, feed.rows().collect()))


def _tables(spark, folder):
    """The small tables with a line under a malformed day and one line delivered twice."""
    rows = revenue_rows()
    odd = (99, "20240230", 1, "name1", None, 1, "news", None, "a", money(5), 1, 1, 0, 0, rows[0][-1])
    return write_tables(spark, folder, revenue=[*rows, rows[0], odd, (100, "20240230", 2, *odd[3:])])


def test_erases_named_accounts_only(spark, scratch):
    tables = _tables(spark, scratch)
    feeds = _landed(spark, tables)
    before = {f.name: f.rows().collect() for f in feeds}
    report = {(r["feed"], r["dt"]): (r["erased"], r["kept"]) for r in jobs.erase_accounts(spark, tables, [1, 5], "one").collect()}
    assert report["revenue_daily", "20240122"] == (3, 3)
    assert report["revenue_daily", "20240230"] == (1, 1)
    assert report["revenue_daily", "20240120"] == (1, 0)
    for feed in feeds:
        assert _rows(feed) == sorted(repr(r) for r in before[feed.name] if r["user_id"] not in (1, 5))
    again = jobs.erase_accounts(spark, tables, [1, 5], "one").collect()
    assert {(r["feed"], r["dt"]): (r["erased"], r["kept"]) for r in again} == report
    # Landed anew, the accounts go again.
    _landed(spark, tables)
    assert jobs.erase_accounts(spark, tables, [1, 5], "one").count() == len(report)
    assert all(f.rows().where("user_id IN (1, 5)").isEmpty() for f in feeds)


@pytest.mark.parametrize("stop", ["revenue_daily landed set aside", "revenue_daily landed replaced", "end"])
def test_stopped_run_is_completed(spark, scratch, monkeypatch, stop):
    tables = _tables(spark, scratch)
    feeds = _landed(spark, tables)
    want = sorted(repr(r) for r in feeds[0].rows().where("user_id <> 1").collect())
    once = erasure.StepLog.once

    def stopping(log, step, work):
        if step == stop:
            work()
            raise KeyboardInterrupt(step)
        once(log, step, work)

    monkeypatch.setattr(erasure.StepLog, "once", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.erase_accounts(spark, tables, [1], "stopped")
    monkeypatch.undo()
    # The accounts were fixed when the run began, so others named now have to wait.
    report = jobs.erase_accounts(spark, tables, [2], "stopped")
    assert report.where("feed = 'revenue_daily'").agg(F.sum("erased")).first()[0] == 5
    assert _rows(feeds[0]) == want


def test_untouched_days_are_not_written(spark, scratch):
    tables = _tables(spark, scratch)
    revenue = _landed(spark, tables)[0]
    day = os.path.join(revenue.landed, "dt=20240115")
    files = sorted(os.listdir(day))
    jobs.erase_accounts(spark, tables, [2], "second")
    assert sorted(os.listdir(day)) == files != []


def test_rows_are_not_shuffled_to_be_set_aside(spark, scratch):
    revenue = _landed(spark, _tables(spark, scratch))[0]
    others = revenue.rows_without(revenue.read(revenue.landed), spark.range(1, 2).toDF("user_id"))
    plan = others._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange" not in plan.replace("BroadcastExchange", "")


def test_erases_more_accounts_than_tasks_know(spark, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "KNOWN_TO_TASKS", 1)
    tables = _tables(spark, scratch)
    feeds = _landed(spark, tables)
    want = {f.name: sorted(repr(r) for r in f.rows().collect() if r["user_id"] not in (1, 5)) for f in feeds}
    jobs.erase_accounts(spark, tables, [1, 5], "many")
    assert {f.name: _rows(f) for f in feeds} == want
