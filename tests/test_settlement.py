"""Settlement runs and restated figures on rows worked out by hand (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.plans import jobs, reports, settlement

from tests.fixtures import money
from tests.support import data_dir


def revenue_row(record, user, day, amount, landed, level=1, channel="news", grade="a"):
    return record, day, user, None, None, level, channel, None, grade, money(amount), 1, 1, 0, 0, dt.datetime.fromisoformat(landed)


def fine(penalty, user, day, amount, landed):
    return penalty, day, user, money(amount), None, dt.datetime.fromisoformat(landed)


@pytest.fixture(scope="module")
def feeds(spark):
    revenue = [revenue_row(1, 1, "20240110", 10, "2024-01-11 02:00"), revenue_row(1, 1, "20240110", 10, "2024-01-11 02:00"),
               revenue_row(2, 1, "20240131", 5, "2024-02-01 02:00"), revenue_row(3, 1, "2024-3-1", 25, "2024-04-02 02:00"),
               revenue_row(4, 2, "20240331", None, "2024-04-01 07:00"), revenue_row(5, 3, "20231230", -4, "2023-12-31 01:00")]
    fines = [fine(1, 1, "20240111", 40, "2024-01-12 02:00"), fine(2, 1, "20240401", 1, "2024-05-02 02:00"),
             fine(1, 1, "20240111", 40, "2024-01-12 02:00")]
    return (spark.createDataFrame(revenue, schemas.FEEDS["revenue_daily"]),
            spark.createDataFrame(fines, schemas.FEEDS["penalty_daily"]))


def test_debts_are_carried_until_paid(feeds):
    got = {}
    for r in settlement.settlement_runs(*feeds).orderBy("user_id", "month").collect():
        got.setdefault(r["user_id"], []).append(tuple(map(str, r[1:])))
    assert got[1] == [  # month, carried in, earned, fined, payable, carried out
        ("202401", "0.00", "10.00", "40.00", "0.00", "-30.00"), ("202402", "-30.00", "5.00", "0.00", "0.00", "-25.00"),
        ("202403", "-25.00", "0.00", "0.00", "0.00", "-25.00"), ("202404", "-25.00", "25.00", "0.00", "0.00", "0.00"),
        ("202405", "0.00", "0.00", "1.00", "0.00", "-1.00")]
    assert [r[0] for r in got[2]] == ["202404", "202405"] and {r[1:] for r in got[2]} == {("0.00",) * 5}
    assert [r[0] for r in got[3]] == ["202312", "202401", "202402", "202403", "202404", "202405"]
    assert {r[-1] for r in got[3]} == {"-4.00"}


def test_a_rerun_pays_nothing_twice(spark):
    folder = data_dir("sf0.01")
    first = sorted(map(tuple, jobs.payout_settlement_runs(spark, folder).collect()))
    assert sorted(map(tuple, jobs.payout_settlement_runs(spark, folder).collect())) == first
    lines = jobs.Feeds(spark, folder).revenue.dropDuplicates(["record_id"]).agg(F.sum("amount")).first()[0]
    fines = jobs.Feeds(spark, folder).penalties.dropDuplicates(["penalty_id"]).agg(F.sum("amount")).first()[0]
    last = {r[0]: r[-1] for r in first}
    assert sum(r[5] for r in first) + sum(last.values()) == lines - fines


def test_final_figures_are_those_of_the_daily_funnel(spark):
    f = jobs.Feeds(spark, data_dir("sf0.001"))
    got = {}
    for r in jobs.restated_daily_figures(spark, data_dir("sf0.001")).collect():
        got.setdefault(r["dt"], {})[r["figure"]] = r["final_value"]
        assert r["change"] == (None if None in (r["first_value"], r["final_value"]) else r["final_value"] - r["first_value"])
    for day in ("20240101", "20240122", "20240229", "20240331"):
        want = reports.audit_summary(f.applications, f.revenue, f.penalties, day).first().asDict()
        assert got[day] == {k: None if v is None else Decimal(v) for k, v in want.items()}


def test_late_rows_only_move_the_final_figures(spark, feeds):
    none = spark.createDataFrame([], schemas.FEEDS["application_daily"])
    for cutoff in ("06:00", "01:30"):
        rows = {(r["dt"], r["figure"]): (r["first_value"], r["final_value"])
                for r in settlement.restated_daily_figures(none, *feeds, cutoff=cutoff).collect()}
        assert rows["20240331", "total_d_profit"] == (None, None)
        early = cutoff != "01:30"
        assert rows["20240110", "total_d_profit"] == (Decimal(20) if early else None, Decimal(20))
        assert rows["20240111", "penalty_num"] == (Decimal(1 if early else 0), Decimal(1))
        assert rows["20240110", "d_apply_num"] == (None, None)


def test_reconciliation_counts_every_account_once(spark):
    folder = data_dir("sf0.01")
    f = jobs.Feeds(spark, folder)
    accounts = {r["dt"]: r["n"] for r in f.accounts.groupBy("dt").agg(F.count_distinct("user_id").alias("n")).collect()}
    rows = jobs.feed_reconciliation_daily(spark, folder).where("left_feed = 'account_daily'").collect()
    assert rows and all(r["in_both"] + r["only_left"] == accounts.get(r["dt"], 0) for r in rows)


def test_projection_scales_by_how_late_older_days_landed(spark):
    old = [revenue_row(i, 1, "20240101", 1, "2024-01-02 02:00" if i < 3 else "2024-01-03 05:59") for i in range(4)]
    new = [revenue_row(10, 1, "20240122", 6, "2024-01-23 02:00"), revenue_row(11, 1, "20240122", 9, "2024-01-23 06:00"),
           revenue_row(12, 1, "20240121", None, "2024-01-23 05:00"), revenue_row(12, 1, "20240121", None, "2024-01-23 05:00")]
    lines = spark.createDataFrame(old + new, schemas.FEEDS["revenue_daily"])
    rows = {r["dt"]: tuple(r)[1:] for r in settlement.late_revenue_projection(lines, "20240122").collect()}
    assert rows == {"20240122": (1, Decimal(6), 0.75, 1 / 0.75, 8.0), "20240121": (1, Decimal(0), 1.0, 1.0, 0.0)}
    rows = settlement.late_revenue_projection(lines.where("dt > '20240101'"), "20240122").collect()
    assert {(r["completeness"], r["expected_lines"]) for r in rows} == {(None, None)}
