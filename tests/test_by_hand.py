"""Reports compared with rows worked out by hand.

The feeds are made up for the tests.  Each has a NULL, a repeated row and a
row whose day is malformed.
"""

import datetime as dt
from collections import Counter

import pytest

from pubshare import schemas
from pubshare.plans import accounts, ledger, quality, trends

from tests.fixtures import money
from tests.support import rows_of


def line(record, user, day, amount, channel, landed):
    landed = landed and dt.datetime.strptime(landed, "%Y%m%d")
    return record, day, user, None, None, 3, channel, None, "a", money(amount), 1, 1, 0, 0, landed


@pytest.fixture(scope="module")
def revenue(spark):
    return spark.createDataFrame([
        line(1, 1, "20240108", 10, "news", "20240109"), line(1, 1, "20240108", 10, "news", "20240109"),
        line(2, 1, "20240110", -4, "news", "20240113"), line(3, 1, "20240115", 5, "sport", "20240116"),
        line(4, 2, "20240109", None, "news", "20240110"), line(5, 2, "20240201", 8, None, None),
        line(6, 3, "2024-1-9", 99, "news", "20240110"),
    ], schemas.FEEDS["revenue_daily"])


@pytest.fixture(scope="module")
def penalties(spark):
    return spark.createDataFrame([(i, day, user, money(amount), None, None) for i, day, user, amount in (
        (1, "20240112", 1, 3), (1, "20240112", 1, 3), (2, "20240205", 1, 7), (3, "20240206", 2, None),
        (4, "20240299", 2, 50))], schemas.FEEDS["penalty_daily"])


def assert_rows(df, *expected):
    assert Counter(rows_of(df)) == Counter(expected)


def test_penalty_monthly_by_account(revenue, penalties):
    assert_rows(ledger.penalty_monthly_by_account(penalties, revenue),
                (1, "202401", 1, 3, 11, 3 / 11), (1, "202402", 1, 7, 0, None), (2, "202402", 1, 0, 8, 0.0))


def test_monthly_payout_statement(revenue, penalties):
    assert_rows(ledger.monthly_payout_statement(revenue, penalties),
                (1, "202401", 3, 15, -4, 3, 8, 2), (1, "202402", 0, 0, 0, 7, -7, 0),
                (2, "202401", 1, 0, 0, 0, 0, 0), (2, "202402", 1, 8, 0, 0, 8, 1))


def test_payout_by_channel_monthly(revenue):
    assert_rows(ledger.payout_by_channel_monthly(revenue),
                ("202401", "news", 3, 2, 10, -4, 6, 6 / 11), ("202401", "sport", 1, 1, 5, 0, 5, 5 / 11),
                ("202402", None, 1, 1, 8, 0, 8, 1.0))


def test_fine_recidivism_monthly(penalties):
    assert_rows(ledger.fine_recidivism_monthly(penalties), ("202401", 1, 0, 0.0, 0), ("202402", 2, 1, 0.5, 4))


def test_rolling_7day_revenue(revenue):
    assert_rows(trends.rolling_7day_revenue(revenue),
                (1, "20240108", 20), (1, "20240110", 16), (1, "20240115", 1), (2, "20240109", None), (2, "20240201", 8))


def test_mtd_cumulative_revenue(revenue):
    assert_rows(trends.mtd_cumulative_revenue(revenue),
                (1, "20240108", 20), (1, "20240110", 16), (1, "20240115", 21), (2, "20240109", None), (2, "20240201", 8))


def test_cohort_retention_weekly(revenue):
    assert_rows(trends.cohort_retention_weekly(revenue),
                ("20240108", "20240108", 2, 2, 1.0), ("20240108", "20240115", 1, 2, 0.5),
                ("20240108", "20240129", 1, 2, 0.5))


def test_late_arrival_profile(revenue):
    assert_rows(quality.late_arrival_profile({"revenue_daily": revenue}),
                *(("revenue_daily", *row) for row in (
                    ("20240108", 2, 0, 1), ("20240109", 1, 0, 1), ("20240110", 1, 1, 3), ("20240115", 1, 0, 1),
                    ("20240201", 1, 0, None))))


def test_audit_time_to_approval(spark):
    applied = [(user, day, flag, 0, 0, 0, 0, None) for user, day, flag in (
        (1, "20240105", 1), (1, "20240105", 1), (2, "20240110", 1), (3, "20241301", 1), (4, "20240111", None))]
    states = [(user, day, status, "yes", 3, None, 0, None) for user, day, status in (
        (1, "20240104", "3"), (1, "20240109", "3"), (1, "20240109", "3"), (2, "20240109", "3"), (2, "20240112", None))]
    report = accounts.audit_time_to_approval(spark.createDataFrame(applied, schemas.FEEDS["application_daily"]),
                                             spark.createDataFrame(states, schemas.FEEDS["account_daily"]))
    assert_rows(report.select("month", "applicants", "approved", "avg_days_to_approval"), ("202401", 2, 1, 4.0))
