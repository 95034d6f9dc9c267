"""Jobs over one installation: a folder of feed tables and a run day.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
feeds it needs with their declared schemas and returns a DataFrame.  Jobs
that materialise a report write it under the installation's report folder
(see :func:`installation_dir`) and return what was stored.

``RUN_DAY`` is the day a job reports on when the caller names none; a
scheduler passes the real day.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.functions import days
from pubshare.plans import accounts as account_plans
from pubshare.plans import effects, erasure, estimates, ledger, models, quality, reports, settlement, trends
from pubshare.sources import tables
from pubshare.sources.feeds import Feeds, feed_path
from pubshare.streaming import feeds as stream_feeds
from pubshare.streaming import jobs as stream_jobs

#: Run day used when a caller names none (a Monday in the sample history).
RUN_DAY = "20240122"

COVERAGE_TABLE = "coverage_report"
PUBLISHING_TABLE = "publishing_report"
ACTIVE_TABLE = "active_accounts"


def installation_dir(spark: SparkSession, tables_dir: str) -> str:
    """Report folder of the installation whose feeds live in ``tables_dir``.

    Kept under the shared reports root and keyed by the feed folder, so two
    installations never overwrite each other's partitions.
    """
    stable = tables_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:/", tables_dir) else os.path.abspath(tables_dir)
    key = hashlib.sha1(stable.encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    safe = "".join(ch if ch.isalnum() else "_" for ch in name)
    return os.path.join(tables.reports_dir(spark), f"{safe}-{key}")


def report_location(spark: SparkSession, tables_dir: str, table: str) -> str:
    return os.path.join(installation_dir(spark, tables_dir), table)


def build_log(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the installation's build records (report, day, build time)."""
    return os.path.join(installation_dir(spark, tables_dir), "build_log")


def _table_name(spark: SparkSession, tables_dir: str, table: str) -> str:
    key = hashlib.sha1(installation_dir(spark, tables_dir).encode()).hexdigest()[:8]
    return f"{table}_{key}"


# ---------------------------------------------------------------- read-only reports


def traffic_share(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                  min_amount: float = 300) -> DataFrame:
    return reports.traffic_share(Feeds(spark, tables_dir).revenue, run_day, min_amount)


def revenue_change_alert(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                         lag_days: int = 1, min_change: float = 250) -> DataFrame:
    return reports.revenue_change_alert(Feeds(spark, tables_dir).revenue, run_day,
                                        lag_days, min_change)


def revenue_overview(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                     days_back: int = 7, top_n: int = 10) -> DataFrame:
    return reports.revenue_overview(Feeds(spark, tables_dir).revenue, run_day, days_back, top_n)


def audit_summary(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return reports.audit_summary(f.applications, f.revenue, f.penalties, run_day)


def approved_active_trend(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                          first: str | None = None, last: str | None = None) -> DataFrame:
    first = first or days.shift_day(run_day, -7)
    last = last or run_day
    return reports.approved_active_trend(Feeds(spark, tables_dir).accounts, first, last)


def approved_daily_active(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                          first: str | None = None, last: str | None = None) -> DataFrame:
    first = first or days.shift_day(run_day, -7)
    last = last or run_day
    return reports.approved_daily_active(Feeds(spark, tables_dir).accounts, first, last)


def weekly_traffic(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                   days_back: int = 7) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return reports.weekly_traffic(f.eligible, run_day, days_back, f.calendar)


# ---------------------------------------------------------------- stored reports


#: For each stored report, the input days a run day reads and the feeds it reads them from.
REPORT_INPUTS = {
    COVERAGE_TABLE: (days.month_to_date, ("content_daily",)),
    PUBLISHING_TABLE: (lambda day: days.trailing_days(day, 7), ("account_daily", "eligible_daily")),
    ACTIVE_TABLE: (lambda day: [day], ("account_daily",)),
}


def landed_inputs(spark: SparkSession, tables_dir: str, report: str, run_days: list[str]) -> dict:
    """What has landed for each (feed, day) that the report reads for ``run_days``."""
    inputs, names = REPORT_INPUTS[report]
    needed = days.in_days(sorted({d for r in run_days for d in inputs(r)}))
    f = Feeds(spark, tables_dir)
    feeds = {name: f.table(name).where(needed) for name in names}
    return quality.landed_days(feeds, max(run_days))


def read_marks(landed: dict, report: str, run_days: list[str]) -> dict[str, dict[str, quality.Landed]]:
    """What a build that starts after ``landed`` was taken has surely read, by run day and feed."""
    inputs, names = REPORT_INPUTS[report]
    return {day: {name: quality.landed_in(landed, name, inputs(day)) for name in names} for day in run_days}


def days_to_build(spark: SparkSession, tables_dir: str, report: str, location: str, schema, wanted: list[str],
                  landed: dict) -> list[str]:
    """The wanted days that aren't stored, or were built from other rows than their input days hold now."""
    stored = tables.stored_days(spark, location, schema, wanted)
    read = tables.last_builds(spark, build_log(spark, tables_dir), report)
    stale = quality.stale_report_days(landed, stored, read, _dt.datetime.min, *REPORT_INPUTS[report])
    return sorted(set(wanted) - set(stored) | set(stale))


def coverage_table(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Declare the installation's coverage report; return (name, location)."""
    loc = report_location(spark, tables_dir, COVERAGE_TABLE)
    name = _table_name(spark, tables_dir, COVERAGE_TABLE)
    tables.declare_report_table(spark, name, schemas.COVERAGE_REPORT, loc)
    return name, loc


def publishing_table(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Declare the installation's publishing report; return (name, location)."""
    loc = report_location(spark, tables_dir, PUBLISHING_TABLE)
    name = _table_name(spark, tables_dir, PUBLISHING_TABLE)
    tables.declare_report_table(spark, name, schemas.PUBLISHING_REPORT, loc)
    return name, loc


def store_coverage(spark: SparkSession, tables_dir: str, run_day: str) -> str:
    """Build and store the coverage partition of ``run_day``; return the location."""
    name, loc = coverage_table(spark, tables_dir)
    landed = landed_inputs(spark, tables_dir, COVERAGE_TABLE, [run_day])
    built = reports.coverage_build(Feeds(spark, tables_dir).content, run_day)
    tables.overwrite_partition(spark, name, built, schemas.COVERAGE_REPORT, run_day)
    tables.record_builds(spark, build_log(spark, tables_dir), COVERAGE_TABLE,
                         read_marks(landed, COVERAGE_TABLE, [run_day]))
    return loc


def store_publishing(spark: SparkSession, tables_dir: str, run_day: str) -> str:
    """Build and store the publishing partition of ``run_day``; return the location."""
    name, loc = publishing_table(spark, tables_dir)
    landed = landed_inputs(spark, tables_dir, PUBLISHING_TABLE, [run_day])
    f = Feeds(spark, tables_dir)
    built = reports.publishing_build(f.accounts, f.eligible, run_day)
    tables.overwrite_partition(spark, name, built, schemas.PUBLISHING_REPORT, run_day)
    tables.record_builds(spark, build_log(spark, tables_dir), PUBLISHING_TABLE,
                         read_marks(landed, PUBLISHING_TABLE, [run_day]))
    return loc


def coverage_build(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Store the run day's coverage partition and return the stored rows."""
    loc = store_coverage(spark, tables_dir, run_day)
    return tables.read_partition(spark, loc, schemas.COVERAGE_REPORT, run_day)


def coverage_labelled(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Label the stored coverage partition of the run day (built first)."""
    loc = store_coverage(spark, tables_dir, run_day)
    return reports.coverage_labelled(
        tables.read_partition(spark, loc, schemas.COVERAGE_REPORT, run_day))


def publishing_build(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Store the run day's publishing partition and return the stored row."""
    loc = store_publishing(spark, tables_dir, run_day)
    return tables.read_partition(spark, loc, schemas.PUBLISHING_REPORT, run_day)


def store_publishing_days(spark: SparkSession, tables_dir: str, run_days: list[str]) -> str:
    """Build and store the publishing partitions of several run days in one pass."""
    name, loc = publishing_table(spark, tables_dir)
    landed = landed_inputs(spark, tables_dir, PUBLISHING_TABLE, run_days)
    f = Feeds(spark, tables_dir)
    built = reports.publishing_for_days(f.accounts, f.eligible, run_days)
    tables.replace_days(spark, name, loc, built, schemas.PUBLISHING_REPORT, run_days)
    tables.record_builds(spark, build_log(spark, tables_dir), PUBLISHING_TABLE,
                         read_marks(landed, PUBLISHING_TABLE, run_days))
    return loc


def _publishing_weeks(spark: SparkSession, tables_dir: str, run_day: str) -> DataFrame:
    loc = store_publishing_days(spark, tables_dir, [days.shift_day(run_day, -7), run_day])
    return tables.read_report(spark, loc, schemas.PUBLISHING_REPORT)


def publishing_totals_wow(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Totals of this week and last week from the stored publishing report."""
    return reports.publishing_totals_wow(_publishing_weeks(spark, tables_dir, run_day), run_day)


def publishing_averages_wow(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Averages of this week and last week from the stored publishing report."""
    return reports.publishing_averages_wow(_publishing_weeks(spark, tables_dir, run_day), run_day)


# ---------------------------------------------------------------- money per account


def net_earnings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ledger.net_earnings_daily(f.revenue, f.penalties)


def penalty_monthly_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ledger.penalty_monthly_by_account(f.penalties, f.revenue)


def violators_with_revenue(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ledger.violators_with_revenue(f.applications, f.revenue, run_day)


def inactive_approved_accounts(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ledger.inactive_approved_accounts(f.accounts, f.revenue, run_day)


def earnings_without_approval(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return ledger.earnings_without_approval(f.revenue, f.accounts, run_day)


def revenue_change_alert_weekly(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                                min_change: float = 1000) -> DataFrame:
    return ledger.revenue_change_alert_weekly(Feeds(spark, tables_dir).revenue, run_day, min_change)


def account_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.account_day_revenue(Feeds(spark, tables_dir).revenue)


def penalty_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.penalty_reason_counts(Feeds(spark, tables_dir).penalties)


def dedup_redelivered_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each settlement line once, partitioned by day, and return what was written.

    Lines with a malformed day key cannot name a partition; they are kept
    whole in a ``_malformed`` folder beside the day partitions.
    """
    out = report_location(spark, tables_dir, "revenue_lines")
    tables.write_by_day(Feeds(spark, tables_dir).revenue, out, ledger.dedup_redelivered_revenue)
    return tables.read_by_day(spark, out, schemas.REVENUE_DAILY)


def monthly_payout_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statements partitioned by month (a rerun replaces its months) and return them."""
    f = Feeds(spark, tables_dir)
    return _stored_by_month(ledger.monthly_payout_statement(f.revenue, f.penalties),
                            report_location(spark, tables_dir, "payout_statement"))


def _stored_by_month(built: DataFrame, path: str) -> DataFrame:
    """Replace the months of ``built`` below ``path`` and return what is stored there."""
    (built.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    stored = built.sparkSession.read.schema(built.schema).option("basePath", path).parquet(path)
    return stored.select(*built.columns)


def payout_settlement_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every month, store the runs by month and return them.

    A run is worked out from what landed in its month and the debts before it, so
    repeating it replaces the month with the same payouts.
    """
    f = Feeds(spark, tables_dir)
    return _stored_by_month(settlement.settlement_runs(f.revenue, f.penalties),
                            report_location(spark, tables_dir, "settlement_runs"))


def restated_daily_figures(spark: SparkSession, tables_dir: str, cutoff: str = "06:00") -> DataFrame:
    f = Feeds(spark, tables_dir)
    return settlement.restated_daily_figures(f.applications, f.revenue, f.penalties, cutoff)


def late_revenue_projection(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return settlement.late_revenue_projection(Feeds(spark, tables_dir).revenue, run_day)


# ---------------------------------------------------------------- trends and rankings


def revenue_by_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_by_channel_daily(Feeds(spark, tables_dir).revenue)


def device_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.device_mix_monthly(Feeds(spark, tables_dir).revenue)


def grade_share_text(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.grade_share_text(Feeds(spark, tables_dir).revenue, run_day)


def grade_mix_wow(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.grade_mix_wow(Feeds(spark, tables_dir).revenue, run_day)


def self_registered_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.self_registered_share_daily(Feeds(spark, tables_dir).accounts)


def top_earners_per_day(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.top_earners_per_day(Feeds(spark, tables_dir).revenue, run_day)


def channel_top_accounts_weekly(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.channel_top_accounts_weekly(Feeds(spark, tables_dir).revenue, run_day)


def revenue_rank_change(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.revenue_rank_change(Feeds(spark, tables_dir).revenue, run_day)


def revenue_pareto_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_pareto_accounts(Feeds(spark, tables_dir).revenue)


def revenue_median_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_median_by_level(Feeds(spark, tables_dir).revenue)


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_7day_revenue(Feeds(spark, tables_dir).revenue)


def mtd_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.mtd_cumulative_revenue(Feeds(spark, tables_dir).revenue)


def cohort_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cohort_retention_weekly(Feeds(spark, tables_dir).revenue)


def traffic_share_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.traffic_share_history(Feeds(spark, tables_dir).revenue)


def audit_funnel_trend(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                       first: str | None = None, last: str | None = None) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return trends.audit_funnel_trend(spark, f.applications, f.revenue, f.penalties,
                                     first or days.shift_day(run_day, -7), last or run_day)


def monthly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_active_accounts(Feeds(spark, tables_dir).accounts)


def account_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.account_skew_profile(Feeds(spark, tables_dir).revenue)


# ---------------------------------------------------------------- account histories


def account_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plans.account_status_history(Feeds(spark, tables_dir).accounts)


def audit_transitions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plans.audit_transitions_daily(Feeds(spark, tables_dir).accounts)


def active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plans.active_streaks(Feeds(spark, tables_dir).accounts)


def level_migration_weekly(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return account_plans.level_migration_weekly(Feeds(spark, tables_dir).accounts, run_day)


def revenue_with_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return account_plans.revenue_with_status_asof(f.revenue, f.accounts)


def account_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return account_plans.account_identity_clusters(f.revenue, f.accounts)


def shared_identity_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return account_plans.shared_identity_revenue(f.revenue, f.accounts, f.penalties, f.applications)


def passport_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plans.passport_attribute_conflicts(Feeds(spark, tables_dir).revenue)


def account_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plans.account_name_variants(Feeds(spark, tables_dir).revenue)


def account_directory(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Store the directory of accounts as of the run day, replacing the last one, and return it."""
    path = report_location(spark, tables_dir, "account_directory")
    built = account_plans.account_directory(_feeds(spark, tables_dir), run_day)
    built.write.mode("overwrite").parquet(path)
    return spark.read.schema(built.schema).parquet(path)


# ---------------------------------------------------------------- feed quality


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    f = Feeds(spark, tables_dir)
    return {name: f.table(name) for name in schemas.FEEDS}


def duplicate_delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_delivery_profile(_feeds(spark, tables_dir))


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_profile(_feeds(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_profile(_feeds(spark, tables_dir))


def missing_feed_days(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                      first: str | None = None, last: str | None = None) -> DataFrame:
    return quality.missing_feed_days(spark, _feeds(spark, tables_dir),
                                     first or days.shift_day(run_day, -7), last or run_day)


def feed_reconciliation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return effects.feed_reconciliation_daily({name: f.table(name) for name in effects.ACCOUNT_FEEDS})


# ---------------------------------------------------------------- estimates


def approx_daily_distinct_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_daily_distinct_earners(Feeds(spark, tables_dir).revenue)


def approx_monthly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_monthly_active_accounts(Feeds(spark, tables_dir).accounts)


def approx_revenue_quantiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_revenue_quantiles_by_level(Feeds(spark, tables_dir).revenue)


def approx_heavy_hitter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_heavy_hitter_accounts(Feeds(spark, tables_dir).revenue)


def sampled_revenue_estimate(spark: SparkSession, tables_dir: str, rate: float = 0.01) -> DataFrame:
    return estimates.sampled_revenue_estimate(Feeds(spark, tables_dir).revenue, rate)


# ---------------------------------------------------------------- backfills


def publishing_backfill(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                        first: str | None = None, last: str | None = None) -> DataFrame:
    """Store the publishing report for every day of a range, resuming after a stop.

    Stored days that hold everything landed so far are skipped; the others are built in one pass
    and written with dynamic partition overwrite, so partitions outside the
    range are untouched and a restart finishes the same table.
    """
    first = first or days.shift_day(run_day, -7)
    last = last or run_day
    wanted = days.day_range(first, last)
    name, loc = publishing_table(spark, tables_dir)
    landed = landed_inputs(spark, tables_dir, PUBLISHING_TABLE, wanted)
    todo = days_to_build(spark, tables_dir, PUBLISHING_TABLE, loc, schemas.PUBLISHING_REPORT, wanted, landed)
    if todo:
        f = Feeds(spark, tables_dir)
        built = reports.publishing_for_days(f.accounts, f.eligible, todo)
        tables.replace_days(spark, name, loc, built, schemas.PUBLISHING_REPORT, todo)
        tables.record_builds(spark, build_log(spark, tables_dir), PUBLISHING_TABLE,
                             read_marks(landed, PUBLISHING_TABLE, todo))
    stored = tables.read_report(spark, loc, schemas.PUBLISHING_REPORT).where(days.in_days(wanted))
    return stored.select("dt", *[f.name for f in schemas.PUBLISHING_REPORT.fields])


def coverage_backfill(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                      first: str | None = None, last: str | None = None) -> DataFrame:
    """Store the month-to-date coverage report for every day of a range, resuming after a stop."""
    first = first or days.shift_day(run_day, -7)
    last = last or run_day
    wanted = days.day_range(first, last)
    name, loc = coverage_table(spark, tables_dir)
    landed = landed_inputs(spark, tables_dir, COVERAGE_TABLE, wanted)
    todo = days_to_build(spark, tables_dir, COVERAGE_TABLE, loc, schemas.COVERAGE_REPORT, wanted, landed)
    if todo:
        built = reports.coverage_for_days(Feeds(spark, tables_dir).content, todo)
        tables.replace_days(spark, name, loc, built, schemas.COVERAGE_REPORT, todo)
        tables.record_builds(spark, build_log(spark, tables_dir), COVERAGE_TABLE,
                             read_marks(landed, COVERAGE_TABLE, todo))
    stored = tables.read_report(spark, loc, schemas.COVERAGE_REPORT).where(days.in_days(wanted))
    return stored.select("dt", *[f.name for f in schemas.COVERAGE_REPORT.fields])


def report_windows(day_keys: list[str]) -> list[tuple[str, str]]:
    """The windows that the reports of each day use: the day, its week and its month to date."""
    return sorted({(first, d) for d in day_keys for first in (d, days.shift_day(d, -7), days.month_start(d))})


def active_accounts_by_range(spark: SparkSession, tables_dir: str,
                             ranges: list[tuple[str, str]] | None = None) -> DataFrame:
    """Exact number of distinct active accounts in any ranges of days (default: every report window).

    Which accounts were active is stored day by day; only days with newly landed
    rows are read from the feed again, and all ranges are answered from the stored days.
    """
    accounts = Feeds(spark, tables_dir).accounts
    landed = quality.landed_days({"account_daily": accounts}, "99991231")
    found = sorted(day for _, day in landed)
    loc, name = report_location(spark, tables_dir, ACTIVE_TABLE), _table_name(spark, tables_dir, ACTIVE_TABLE)
    tables.declare_report_table(spark, name, schemas.ACTIVE_ACCOUNTS, loc)
    todo = days_to_build(spark, tables_dir, ACTIVE_TABLE, loc, schemas.ACTIVE_ACCOUNTS, found, landed)
    if todo:
        built = account_plans.active_account_days(accounts.where(days.in_days(todo)))
        tables.replace_days(spark, name, loc, built, schemas.ACTIVE_ACCOUNTS, todo)
        tables.record_builds(spark, build_log(spark, tables_dir), ACTIVE_TABLE, read_marks(landed, ACTIVE_TABLE, todo))
    asked = [(days.validate_day(a), days.validate_day(b)) for a, b in (report_windows(found) if ranges is None else ranges)]
    stored = tables.read_report(spark, loc, schemas.ACTIVE_ACCOUNTS).where(
        F.col("dt").between(min((a for a, _ in asked), default=""), max((b for _, b in asked), default="")))
    return account_plans.active_accounts_in_ranges(stored, spark.createDataFrame(asked, "from_dt string, to_dt string"))


# ---------------------------------------------------------------- run, export, ad hoc SQL


def export_dir(spark: SparkSession, tables_dir: str, report: str, run_day: str) -> str:
    return os.path.join(installation_dir(spark, tables_dir), "export", report, f"dt={run_day}")


def exported_lines(report: DataFrame, path: str) -> DataFrame:
    """Export a report as headerless TSV and return its lines.

    The lines are stored as a table first, so that files need not be parsed
    for them; the export keeps the report's order.
    """
    stored = tables.written(tables.tsv_lines(report).withColumn("place", F.monotonically_increasing_id()))
    tables.write_lines(stored.orderBy("place").select("line"), path)
    return stored.select("line")


def export_report_tsv(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Export the run day's traffic report as headerless TSV and return its lines."""
    path = export_dir(spark, tables_dir, "traffic_share", run_day)
    return exported_lines(traffic_share(spark, tables_dir, run_day), path)


#: Exported by default: every fine, with whether it fell on a workday.
DEFAULT_EXPORT_SQL = "SELECT penalty_id, dt, work_day(dt), amount, reason FROM penalty_daily"


def export_query_tsv(spark: SparkSession, tables_dir: str, text: str = DEFAULT_EXPORT_SQL,
                     run_day: str = RUN_DAY) -> DataFrame:
    """Export the rows of any SQL text over the day tables as headerless TSV and return its lines."""
    path = export_dir(spark, tables_dir, "query", run_day)
    return exported_lines(parameterised_sql(spark, tables_dir, run_day, text), path)


EXPORT_THREADS = 4

DAILY_REPORTS = ["traffic_share", "revenue_change_alert", "revenue_overview", "audit_summary",
                 "coverage_build", "coverage_labelled", "approved_active_trend", "weekly_traffic",
                 "approved_daily_active", "publishing_build", "publishing_totals_wow",
                 "publishing_averages_wow"]


def daily_report_run(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """One run day end to end: validate it, store and export every report.

    The day is validated before any data is read.  Coverage and publishing
    partitions of the day are overwritten, last week's publishing partition
    is built if missing, and each of the twelve reports is exported as
    headerless TSV under the installation's export folder.  Returns one row
    per report with its row count; a rerun rewrites the same output.
    """
    days.validate_day(run_day)
    f = Feeds(spark, tables_dir)
    cov_loc = store_coverage(spark, tables_dir, run_day)
    _, pub_loc = publishing_table(spark, tables_dir)
    last_week = days.shift_day(run_day, -7)
    missing = not tables.stored_days(spark, pub_loc, schemas.PUBLISHING_REPORT, [last_week])
    store_publishing_days(spark, tables_dir, [last_week, run_day] if missing else [run_day])
    coverage = tables.read_partition(spark, cov_loc, schemas.COVERAGE_REPORT, run_day)
    publishing = tables.read_report(spark, pub_loc, schemas.PUBLISHING_REPORT)
    first = days.shift_day(run_day, -7)
    built = {
        "traffic_share": reports.traffic_share(f.revenue, run_day),
        "revenue_change_alert": reports.revenue_change_alert(f.revenue, run_day),
        "revenue_overview": reports.revenue_overview(f.revenue, run_day),
        "audit_summary": reports.audit_summary(f.applications, f.revenue, f.penalties, run_day),
        "coverage_build": coverage,
        "coverage_labelled": reports.coverage_labelled(coverage),
        "approved_active_trend": reports.approved_active_trend(f.accounts, first, run_day),
        "weekly_traffic": reports.weekly_traffic(f.eligible, run_day, 7, f.calendar),
        "approved_daily_active": reports.approved_daily_active(f.accounts, first, run_day),
        "publishing_build": publishing.where(days.on_day(run_day)),
        "publishing_totals_wow": reports.publishing_totals_wow(publishing, run_day),
        "publishing_averages_wow": reports.publishing_averages_wow(publishing, run_day),
    }
    def export(report: str) -> tuple[str, str, int]:
        path = export_dir(spark, tables_dir, report, run_day)
        return report, run_day, tables.export_tsv(built[report], path)

    # The twelve exports are independent small jobs; submitting them from a
    # few threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=EXPORT_THREADS) as pool:
        counts = list(pool.map(export, DAILY_REPORTS))
    return spark.createDataFrame(counts, "report string, dt string, rows bigint")


#: Ad hoc text run by default: the trailing week's revenue by grade, with the
#: run day bound to ``:dt`` and the window bound through ``date_opts``.
DEFAULT_SQL = """
SELECT dt, fc_level, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
       COUNT(DISTINCT user_id) AS accounts
FROM revenue_daily
WHERE dt BETWEEN date_opts(:dt, -7) AND :dt
GROUP BY dt, fc_level
"""

#: The default ad hoc text with its bounds spelled out, for DuckDB.
DEFAULT_SQL_REFERENCE = """
SELECT dt, fc_level, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
       COUNT(DISTINCT user_id) AS accounts
FROM revenue_daily
WHERE dt BETWEEN '{d_7}' AND '{d}'
GROUP BY dt, fc_level
"""


def daily_report_run_sql(report_sql: dict[str, str], run_day: str) -> str:
    """Row counts of the twelve reports' reference queries, as the run summary."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, '{run_day}' AS dt, COUNT(*) AS rows FROM ({report_sql[name]})"
        for name in DAILY_REPORTS)


def parameterised_sql(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                      text: str = DEFAULT_SQL) -> DataFrame:
    """Run caller-supplied SQL over the day tables with the run day bound to ``:dt``."""
    f = Feeds(spark, tables_dir)
    return tables.run_sql(spark, text, run_day, {name: f.table(name) for name in schemas.TABLES})


# ---------------------------------------------------------------- stale days and landing


def default_built_at(run_day: str) -> _dt.datetime:
    """When a day's reports are taken as built: 06:00 the morning after it."""
    return _dt.datetime.combine(days.to_date(run_day) + _dt.timedelta(days=1), _dt.time(6, 0))


def late_partition_rerun(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY,
                         built_at: _dt.datetime | None = None, rebuild: bool = True) -> DataFrame:
    """Find (feed, day) pairs with rows landed after ``built_at``, and rebuild
    the stored coverage and publishing partitions whose input days hold other
    rows than when the partition was last built (by the build log; ``built_at``
    for partitions without a record)."""
    built_at = built_at or default_built_at(run_day)
    feeds = _feeds(spark, tables_dir)
    late = quality.late_rows(feeds, built_at, run_day)
    if rebuild:
        landed = quality.landed_days(feeds, run_day)
        log = build_log(spark, tables_dir)
        f = Feeds(spark, tables_dir)
        name, loc = coverage_table(spark, tables_dir)
        stored = [d for d in tables.stored_days(spark, loc, schemas.COVERAGE_REPORT) if d <= run_day]
        stale_cov = quality.stale_report_days(
            landed, stored, tables.last_builds(spark, log, COVERAGE_TABLE), built_at,
            *REPORT_INPUTS[COVERAGE_TABLE])
        if stale_cov:
            tables.replace_days(spark, name, loc, reports.coverage_for_days(f.content, stale_cov),
                                schemas.COVERAGE_REPORT, stale_cov)
            tables.record_builds(spark, log, COVERAGE_TABLE, read_marks(landed, COVERAGE_TABLE, stale_cov))
        name, loc = publishing_table(spark, tables_dir)
        stored = [d for d in tables.stored_days(spark, loc, schemas.PUBLISHING_REPORT) if d <= run_day]
        stale_pub = quality.stale_report_days(
            landed, stored, tables.last_builds(spark, log, PUBLISHING_TABLE), built_at,
            *REPORT_INPUTS[PUBLISHING_TABLE])
        if stale_pub:
            tables.replace_days(spark, name, loc, reports.publishing_for_days(f.accounts, f.eligible, stale_pub),
                                schemas.PUBLISHING_REPORT, stale_pub)
            tables.record_builds(spark, log, PUBLISHING_TABLE, read_marks(landed, PUBLISHING_TABLE, stale_pub))
    return late


def landed_feed(spark: SparkSession, tables_dir: str, name: str) -> erasure.StoredFeed:
    """Where the installation keeps the landed rows of a feed."""
    root = installation_dir(spark, tables_dir)
    return erasure.StoredFeed(spark, name, os.path.join(root, "landed", name), os.path.join(root, "quarantine", name))


def ingest_daily_feed(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Land the six raw feeds (or those of ``names``) into day-partitioned tables, quarantining malformed days."""
    def land(name: str) -> DataFrame:
        feed = landed_feed(spark, tables_dir, name)
        return quality.ingest_feed(spark, tables_dir, name, feed.landed, feed.quarantine)

    # The feeds are independent; landing them from a few threads lets their
    # write jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(schemas.FEEDS)) as pool:
        parts = list(pool.map(land, names or schemas.FEEDS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def erase_accounts(spark: SparkSession, tables_dir: str, user_ids: DataFrame | list[int] | None = None,
                   request: str = "withdrawn") -> DataFrame:
    """Erase accounts from the landed feeds and their quarantined rows, and report what was removed where.

    Accounts that withdrew go by default.  ``request`` names the erasure: calling it
    again completes it if it was stopped.  Feeds that were never landed are landed first.
    """
    feeds = [landed_feed(spark, tables_dir, name) for name in schemas.FEEDS]
    missing = [f.name for f in feeds if not f.is_stored()]
    if missing:
        ingest_daily_feed(spark, tables_dir, missing)
    return erasure.erase_accounts(feeds, os.path.join(installation_dir(spark, tables_dir), "erasures", request), user_ids)


# ---------------------------------------------------------------- stream jobs


def _stream(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return stream_feeds.feed_stream(spark, feed_path(tables_dir, feed), feed)


def _stream_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    tables.ensure_checkpoint_dir(spark)
    return stream_feeds.stream_dir(installation_dir(spark, tables_dir), job)


def stream_revenue_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_revenue_day_totals(
        _stream(spark, tables_dir, "revenue_daily"),
        _stream_folder(spark, tables_dir, "revenue_day_totals"))


def stream_late_row_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_late_row_split(
        _stream(spark, tables_dir, "revenue_daily"),
        _stream_folder(spark, tables_dir, "late_row_split"))


def stream_dedup_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_dedup_revenue(
        _stream(spark, tables_dir, "revenue_daily"),
        _stream_folder(spark, tables_dir, "dedup_revenue"))


def stream_penalty_threshold_alerts(spark: SparkSession, tables_dir: str,
                                    threshold: str = "1000.00") -> DataFrame:
    return stream_jobs.stream_penalty_threshold_alerts(
        _stream(spark, tables_dir, "penalty_daily"),
        _stream_folder(spark, tables_dir, f"penalty_alerts_{threshold}"), threshold)


def stream_status_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_status_change_events(
        _stream(spark, tables_dir, "account_daily"),
        _stream_folder(spark, tables_dir, "status_change_events"))


def stream_ingest_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_ingest_hourly_counts(
        {name: _stream(spark, tables_dir, name) for name in schemas.FEEDS},
        _stream_folder(spark, tables_dir, "ingest_hourly_counts"))


def stream_top_earners_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_top_earners_running(
        _stream(spark, tables_dir, "revenue_daily"),
        _stream_folder(spark, tables_dir, "top_earners_running"))


def stream_account_day_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_account_day_upsert(
        _stream(spark, tables_dir, "revenue_daily"),
        _stream_folder(spark, tables_dir, "account_day_upsert"))


def stream_held_payout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_jobs.stream_held_payout_lines(
        _stream(spark, tables_dir, "revenue_daily"), _stream(spark, tables_dir, "application_daily"),
        _stream_folder(spark, tables_dir, "held_payout_lines"))


def stream_overdue_feed_alarms(spark: SparkSession, tables_dir: str, start: str = "20240101",
                               cutoff: str = "06:00") -> DataFrame:
    return stream_jobs.stream_overdue_feed_alarms(
        {name: _stream(spark, tables_dir, name) for name in schemas.FEEDS},
        _stream_folder(spark, tables_dir, f"overdue_feeds_{start}_{cutoff.replace(':', '')}"), start, cutoff)


# ---------------------------------------------------------------- learned reports


def violation_risk_model(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    """Train the violation-risk model on days before the run day, store it
    with the day, and score the accounts applying in the coming week."""
    f = Feeds(spark, tables_dir)
    signals = models.day_signals(f.applications, f.revenue, f.penalties, f.accounts, run_day)
    model = models.fit_violation_risk(signals, f.applications, run_day)
    path = os.path.join(installation_dir(spark, tables_dir), "models", "violation_risk", f"dt={run_day}")
    model.write().overwrite().save(path)
    # The stored model scores: the fitted one still holds its training summary, and with it the session.
    return models.violation_risk_scores(PipelineModel.load(path), signals, f.applications, run_day)


def earner_churn_model(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return models.earner_churn_risk(f.revenue, f.content, f.penalties, run_day)


def invitation_candidates(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return models.invitation_candidates(f.accounts, f.content, f.revenue, run_day)


def revenue_forecast_next_week(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return models.revenue_forecast_next_week(f.revenue, f.accounts, run_day)


def revenue_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.revenue_anomaly_scores(Feeds(spark, tables_dir).revenue)


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return models.account_segments(f.revenue, f.accounts, f.content)


# ---------------------------------------------------------------- further programme reports


def payout_by_channel_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.payout_by_channel_monthly(Feeds(spark, tables_dir).revenue)


def audit_time_to_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return account_plans.audit_time_to_approval(f.applications, f.accounts)


def fine_recidivism_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.fine_recidivism_monthly(Feeds(spark, tables_dir).penalties)


def channel_share_shift_wow(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return trends.channel_share_shift_wow(Feeds(spark, tables_dir).revenue, run_day)


def approval_effect_weekly(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return effects.approval_effect_weekly(f.applications, f.content, weeks)


def revenue_change_drivers(spark: SparkSession, tables_dir: str, run_day: str = RUN_DAY) -> DataFrame:
    return effects.revenue_change_drivers(Feeds(spark, tables_dir).revenue, run_day)
