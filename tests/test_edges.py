"""Edge cases on small hand-made tables: thresholds, NULLs, empty days."""

import decimal
import pathlib

import pytest

import pubshare
from pubshare.functions import days
from pubshare.plans import jobs

from tests.fixtures import D, write_tables


@pytest.fixture()
def tables(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"))


def test_traffic_share_threshold_and_null_ratios(spark, tables):
    rows = jobs.traffic_share(spark, tables).collect()
    assert [r["user_name"] for r in rows] == ["name3", "name1"]
    assert rows[0]["pc_pv_ratio"] is None
    assert (rows[1]["pc_pv_ratio"], rows[1]["wap_pv_ratio"], rows[1]["app_pv_ratio"]) == (0.5, 0.2, 0.3)


def test_change_alert_exact_threshold_and_same_day(spark, tables):
    rows = jobs.revenue_change_alert(spark, tables).collect()
    assert [(r["passport"], r["amount_sub"]) for r in rows] == [("u1@example.com", decimal.Decimal("250.00"))]
    assert jobs.revenue_change_alert(spark, tables, lag_days=0).count() == 0


def test_overview_top_share_can_exceed_one(spark, tables):
    rows = {r["dt"]: r for r in jobs.revenue_overview(spark, tables).collect()}
    assert sorted(rows) == ["20240115", "20240121", "20240122"]
    assert rows[D]["total_amount"] == decimal.Decimal("899.99")
    assert rows[D]["top10_amount"] == decimal.Decimal("999.99")
    assert rows[D]["top10_amount_ratio"] > 1


def test_audit_summary_without_applications_or_penalties(spark, tables):
    row = jobs.audit_summary(spark, tables).collect()
    assert len(row) == 1
    r = row[0]
    assert [r[c] for c in ("d_apply_num", "d_to_check", "d_apply_pass", "d_quit", "d_illegal")] == [None] * 5
    assert (r["total_d_profit"], r["d_profit_num"], r["penalty_num"], r["total_d_penalty"], r["net_d_profit"]) == (
        decimal.Decimal("999.99"), 3, 0, decimal.Decimal("0.00"), decimal.Decimal("999.99"))


def test_empty_day_gives_one_null_payout_row(spark, tables):
    r = jobs.audit_summary(spark, tables, run_day="20240301").collect()[0]
    assert r["total_d_profit"] is None and r["net_d_profit"] is None and r["d_profit_num"] == 0


def test_approved_trend_drops_days_without_active(spark, tables):
    rows = [tuple(r) for r in jobs.approved_active_trend(spark, tables).collect()]
    assert rows == [("20240122", 1, 2, 0.5)]
    assert [tuple(r) for r in jobs.approved_daily_active(spark, tables).collect()] == [("20240122", 1, 0.5)]


def test_weekly_traffic_calendar_override(spark, tables):
    rows = {(r["level"], r["audit_status"]): r for r in jobs.weekly_traffic(spark, tables).collect()}
    g = rows[(1, "3")]
    assert (g["media_num"], g["content_num"], g["workday_paper_total_num"], g["weekend_paper_total_num"]) == (3, 7, 3, 4)
    assert g["workday_paper_total_num"] + g["weekend_paper_total_num"] == g["content_num"]


def test_publishing_build_segments(spark, tables):
    r = jobs.publishing_build(spark, tables).collect()[0]
    assert (r["dapan_paper_num"], r["self_dapan_paper_num"], r["self_head_paper_num"]) == (19, 13, 7)
    assert r["average_illegal_drop_paper_num"] == 0.0
    assert r["average_non_qualified_paper_num"] == 5.5


def test_week_over_week_without_last_week(spark, tables):
    rows = [r["week_flag"] for r in jobs.publishing_totals_wow(spark, tables).collect()]
    assert sorted(rows) == ["上周", "本周"]


def test_coverage_first_of_month_divides_by_one(spark, tables):
    rows = jobs.coverage_build(spark, tables, run_day="20240122").collect()
    cohorts = {r["audit_status"]: r for r in rows}
    assert set(cohorts) == {"3", "6", "头部"}
    assert cohorts["3"]["total_user_num"] == 2
    assert cohorts["3"]["ad_active_num"] == pytest.approx(1 / 22)
    labelled = {r["audit_status"] for r in jobs.coverage_labelled(spark, tables).collect()}
    assert labelled == {"本月通过用户", None, "本月无资格用户（1/2级)"}


def test_invalid_run_day_rejected_before_reading(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.daily_report_run(spark, str(tmp_path / "no-such-folder"), run_day="20240230")


def test_day_shift_across_months():
    assert days.shift_day("20240303", -7) == "20240225"
    assert days.shift_day("20240103", -7) == "20231227"
    assert days.day_of_month("20240301") == 1


def test_reports_do_not_need_the_text_operators():
    package = pathlib.Path(pubshare.__file__).parent
    for source in package.rglob("*.py"):
        if source.relative_to(package).parts[0] != "llm":
            assert "pubshare.llm" not in source.read_text(), source
