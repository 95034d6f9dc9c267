"""The daily and weekly reports of the revenue-share programme.

Each report is a pure ``DataFrame -> DataFrame`` function of the feeds and
the run day.  Thresholds, window lengths and labels are arguments with the
programme's defaults.  Windows are literal day lists, so every scan prunes
to the days it needs; measures are built-in expressions that aggregate
partially before the shuffle.

Money is summed in decimal and widened to ``decimal(38,2)``; shares divide
the sums as doubles and are NULL on a zero or NULL denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.operators.combine import compare_snapshots, side_by_side, stack_labelled, top_n_per_group
from pubshare.sources.feeds import scan_day, scan_days

MONEY_SUM = "decimal(38,2)"

#: Grouping of a revenue line into an account profile for the traffic reports.
PROFILE_KEYS = ["user_name", "passport", "level", "mp_channel_id_desc", "home_page"]


def money_sum(col: str = "amount"):
    return F.sum(col).cast(MONEY_SUM)


# ---------------------------------------------------------------- traffic share


def traffic_share(revenue: DataFrame, run_day: str, min_amount: float = 300) -> DataFrame:
    """High earners of a day, with page views split by device.

    One row per account profile of the day earning at least ``min_amount``,
    sorted by earnings, descending.
    """
    day = scan_day(revenue, run_day)
    agg = day.groupBy(*PROFILE_KEYS).agg(
        money_sum("amount").alias("base_amount"),
        F.sum("pc_pv").alias("pc_pv"),
        F.sum("wap_pv").alias("wap_pv"),
        F.sum("app_pv").alias("app_pv"),
        F.sum("pv").alias("_pv"),
    ).where(F.col("base_amount") >= F.lit(min_amount))
    return agg.select(
        "user_name", "base_amount", "pc_pv", "wap_pv", "app_pv",
        M.ratio("pc_pv", "_pv").alias("pc_pv_ratio"),
        M.ratio("wap_pv", "_pv").alias("wap_pv_ratio"),
        M.ratio("app_pv", "_pv").alias("app_pv_ratio"),
        F.lit(run_day).alias("dt"),
        "level", "mp_channel_id_desc", "passport", "home_page",
    ).orderBy(F.desc("base_amount"))


TRAFFIC_SHARE_SQL = """
SELECT user_name, CAST(SUM(amount) AS DECIMAL(38,2)) AS base_amount,
       CAST(SUM(pc_pv) AS BIGINT) AS pc_pv, CAST(SUM(wap_pv) AS BIGINT) AS wap_pv,
       CAST(SUM(app_pv) AS BIGINT) AS app_pv,
       CAST(SUM(pc_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS pc_pv_ratio,
       CAST(SUM(wap_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS wap_pv_ratio,
       CAST(SUM(app_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS app_pv_ratio,
       '{d}' AS dt, level, mp_channel_id_desc, passport, home_page
FROM revenue_daily
WHERE dt = '{d}'
GROUP BY user_name, passport, level, mp_channel_id_desc, home_page
HAVING SUM(amount) >= 300
ORDER BY base_amount DESC
"""


# ---------------------------------------------------------------- change alert


def revenue_change_alert(revenue: DataFrame, run_day: str, lag_days: int = 1,
                         min_change: float = 250) -> DataFrame:
    """Account profiles whose earnings moved by at least ``min_change``
    between the run day and ``lag_days`` earlier, matched by passport.

    Both days are aggregated in one scan; the two sides are then split from
    the same aggregate, whose shuffle Spark reuses.
    """
    earlier_day = days.shift_day(run_day, -lag_days)
    both = scan_days(revenue, sorted({run_day, earlier_day})).groupBy("dt", *PROFILE_KEYS).agg(
        money_sum("amount").alias("amount"),
        F.sum("pv").alias("pv"),
        F.sum("pc_pv").alias("pv_pc"),
        F.sum("wap_pv").alias("pv_wap"),
        F.sum("app_pv").alias("pv_app"),
    )
    current = both.where(days.on_day(run_day))
    earlier = both.where(days.on_day(earlier_day))
    diffs = {"amount": "amount_sub", "pv": "pv_sub", "pv_pc": "pv_pc_sub",
             "pv_wap": "pv_wap_sub", "pv_app": "pv_app_sub"}
    pairs = compare_snapshots(current, earlier, "passport", diffs, carry=PROFILE_KEYS)
    return pairs.where(F.col("amount_sub") >= F.lit(min_change)).select(
        "user_name",
        F.col("t_amount"), F.col("y_amount"),
        "amount_sub", "pv_sub", "pv_pc_sub", "pv_wap_sub", "pv_app_sub",
        F.lit(run_day).alias("dt"),
        "level", "mp_channel_id_desc", "passport", "home_page",
    )


REVENUE_CHANGE_ALERT_SQL = """
WITH g AS (
  SELECT dt, user_name, passport, level, mp_channel_id_desc, home_page,
         CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(SUM(pv) AS BIGINT) AS pv,
         CAST(SUM(pc_pv) AS BIGINT) AS pc, CAST(SUM(wap_pv) AS BIGINT) AS wap,
         CAST(SUM(app_pv) AS BIGINT) AS app
  FROM revenue_daily WHERE dt IN ('{d}', '{d_1}')
  GROUP BY dt, user_name, passport, level, mp_channel_id_desc, home_page
)
SELECT t.user_name, t.amount AS t_amount, y.amount AS y_amount,
       CAST(ABS(t.amount - y.amount) AS DECIMAL(38,2)) AS amount_sub,
       ABS(t.pv - y.pv) AS pv_sub, ABS(t.pc - y.pc) AS pv_pc_sub,
       ABS(t.wap - y.wap) AS pv_wap_sub, ABS(t.app - y.app) AS pv_app_sub,
       '{d}' AS dt, t.level, t.mp_channel_id_desc, t.passport, t.home_page
FROM (SELECT * FROM g WHERE dt = '{d}') t
JOIN (SELECT * FROM g WHERE dt = '{d_1}') y ON t.passport = y.passport
WHERE ABS(t.amount - y.amount) >= 250
"""


# ---------------------------------------------------------------- overview


def revenue_overview(revenue: DataFrame, run_day: str, days_back: int = 7,
                     top_n: int = 10) -> DataFrame:
    """Daily revenue by grade over a trailing window, with the share of the
    day's ``top_n`` accounts.

    The window is aggregated once to (day, account, grade); the grade totals
    and the account totals are both derived from that aggregate.  The top-N
    uses a row-number limit that Spark applies before the shuffle.
    """
    window = days.trailing_days(run_day, days_back)
    base = scan_days(revenue, window).groupBy("dt", "user_id", "fc_level").agg(
        F.sum("amount").alias("amount"))
    by_day = base.groupBy("dt").agg(
        money_sum("amount").alias("total_amount"),
        *[M.bucket_sum("amount", M.grade_is(g)).cast(MONEY_SUM).alias(f"{g}_amount")
          for g in M.GRADES],
    )
    accounts = base.groupBy("dt", "user_id").agg(F.sum("amount").alias("amount")) \
        .where(F.col("amount") > 0)
    top = top_n_per_group(accounts, ["dt"], [F.desc("amount"), F.asc("user_id")], top_n) \
        .groupBy("dt").agg(money_sum("amount").alias("top10_amount"))
    joined = by_day.join(top, "dt", "inner")
    return joined.select(
        "dt", "total_amount", *[f"{g}_amount" for g in M.GRADES], "top10_amount",
        *[M.ratio(f"{g}_amount", "total_amount").alias(f"{g}_amount_ratio") for g in M.GRADES],
        M.ratio("top10_amount", "total_amount").alias("top10_amount_ratio"),
    )


REVENUE_OVERVIEW_SQL = """
WITH w AS (SELECT * FROM revenue_daily WHERE dt IN ({window})),
d AS (
  SELECT dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount,
         CAST(SUM(CASE WHEN fc_level = 'a' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS a_amount,
         CAST(SUM(CASE WHEN fc_level = 'b' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS b_amount,
         CAST(SUM(CASE WHEN fc_level = 'c' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS c_amount,
         CAST(SUM(CASE WHEN fc_level = 'd' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS d_amount
  FROM w GROUP BY dt
),
acc AS (
  SELECT dt, user_id, SUM(amount) AS amount FROM w GROUP BY dt, user_id HAVING SUM(amount) > 0
),
ranked AS (
  SELECT dt, amount, ROW_NUMBER() OVER (PARTITION BY dt ORDER BY amount DESC, user_id) AS rn FROM acc
),
t AS (SELECT dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS top10_amount FROM ranked WHERE rn <= 10 GROUP BY dt)
SELECT d.dt, total_amount, a_amount, b_amount, c_amount, d_amount, top10_amount,
       CAST(a_amount AS DOUBLE) / NULLIF(CAST(total_amount AS DOUBLE), 0) AS a_amount_ratio,
       CAST(b_amount AS DOUBLE) / NULLIF(CAST(total_amount AS DOUBLE), 0) AS b_amount_ratio,
       CAST(c_amount AS DOUBLE) / NULLIF(CAST(total_amount AS DOUBLE), 0) AS c_amount_ratio,
       CAST(d_amount AS DOUBLE) / NULLIF(CAST(total_amount AS DOUBLE), 0) AS d_amount_ratio,
       CAST(top10_amount AS DOUBLE) / NULLIF(CAST(total_amount AS DOUBLE), 0) AS top10_amount_ratio
FROM d JOIN t ON d.dt = t.dt
"""


# ---------------------------------------------------------------- audit summary


def audit_summary(applications: DataFrame, revenue: DataFrame, penalties: DataFrame,
                  run_day: str) -> DataFrame:
    """One-row audit funnel of a day, with payout, fines and net payout."""
    apps = scan_day(applications, run_day).agg(
        M.flag_count(F.col("if_apply") == 1).alias("d_apply_num"),
        M.flag_count(F.col("if_noaudit") == 1).alias("d_to_check"),
        M.flag_count(F.col("if_access") == 1).alias("d_apply_pass"),
        M.flag_count(F.col("if_quit") == 1).alias("d_quit"),
        M.flag_count(F.col("if_punish") == 1).alias("d_illegal"),
    )
    payout = scan_day(revenue, run_day).where(F.col("amount") > 0).agg(
        money_sum("amount").alias("total_d_profit"),
        F.count_distinct("user_id").alias("d_profit_num"),
    )
    fines = scan_day(penalties, run_day).agg(
        F.count_distinct("user_id").alias("penalty_num"),
        F.coalesce(money_sum("amount"), F.lit(0).cast(MONEY_SUM)).alias("total_d_penalty"),
    )
    return side_by_side(apps, payout, fines).select(
        "d_apply_num", "d_to_check", "d_apply_pass", "d_quit", "d_illegal",
        "total_d_profit", "d_profit_num", "penalty_num", "total_d_penalty",
        (F.col("total_d_profit") - F.col("total_d_penalty")).cast(MONEY_SUM).alias("net_d_profit"),
    )


AUDIT_SUMMARY_SQL = """
SELECT a.*, p.total_d_profit, p.d_profit_num, f.penalty_num, f.total_d_penalty,
       CAST(p.total_d_profit - f.total_d_penalty AS DECIMAL(38,2)) AS net_d_profit
FROM (
  SELECT CAST(SUM(CASE WHEN if_apply = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_apply_num,
         CAST(SUM(CASE WHEN if_noaudit = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_to_check,
         CAST(SUM(CASE WHEN if_access = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_apply_pass,
         CAST(SUM(CASE WHEN if_quit = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_quit,
         CAST(SUM(CASE WHEN if_punish = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_illegal
  FROM application_daily WHERE dt = '{d}') a
CROSS JOIN (
  SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS total_d_profit, COUNT(DISTINCT user_id) AS d_profit_num
  FROM revenue_daily WHERE dt = '{d}' AND amount > 0) p
CROSS JOIN (
  SELECT COUNT(DISTINCT user_id) AS penalty_num,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_d_penalty
  FROM penalty_daily WHERE dt = '{d}') f
"""


# ---------------------------------------------------------------- coverage


def day_fan_out(spark, run_days: list[str], window) -> DataFrame:
    """(dt, run_day, n, place) for every input day each run day reads.

    ``window(run_day)`` lists the input days of a run day, ``n`` is the run
    day's day of month and ``place`` counts the window's days from 0.  The table
    has at most (window length) x (run days) rows, so it is broadcast.
    """
    rows = [(d, r, days.day_of_month(r), k) for r in run_days for k, d in enumerate(window(r))]
    return F.broadcast(spark.createDataFrame(rows, "dt string, run_day string, n int, place int"))


COVERAGE_MEASURES = ["pv", *[f"{g}_pv" for g in M.GRADES], "paper_num",
                     *[f"{g}_paper_num" for g in M.GRADES]]


def coverage_for_days(content: DataFrame, run_days: list[str]) -> DataFrame:
    """Month-to-date cohort averages for several run days in one pass.

    Rows are rolled up to account-day grain and then to one row per day and
    cohort; only these few rows are copied to the run days whose month-to-date
    window holds them.  An account counts on its first day of the month in a
    cohort, so the distinct accounts up to a run day are a sum over days.
    Returns the stored columns plus ``dt`` (the run day).
    """
    run_days = sorted({days.validate_day(d) for d in run_days})
    inputs = sorted({d for r in run_days for d in days.month_to_date(r)})
    mtd = scan_days(content, inputs).where(
        F.col("audit_status").isNotNull() | (F.col("audit_status").isNull() & M.is_head()))
    rolled = mtd.groupBy("user_id", "user_active_state", "audit_status", "level", "dt").agg(
        F.sum("pv").alias("pv"),
        *[M.bucket_sum("pv", M.grade_is(g)).alias(f"{g}_pv") for g in M.GRADES],
        F.sum("published_paper_num").alias("paper_num"),
        *[M.bucket_sum("published_paper_num", M.grade_is(g)).alias(f"{g}_paper_num")
          for g in M.GRADES],
    )
    of_month = Window.partitionBy("cohort", days.month_of(), "user_id").orderBy("dt")
    cohort = rolled.withColumn("cohort", F.coalesce(F.col("audit_status"), F.lit(M.HEAD_COHORT))) \
        .withColumn("nth", F.row_number().over(of_month))
    by_day = cohort.groupBy("dt", "cohort").agg(
        F.count(F.when(F.col("nth") == 1, F.col("user_id"))).alias("new_users"),
        F.count(F.when(M.is_active(), F.col("user_id"))).alias("active"),
        *[F.sum(m).alias(m) for m in COVERAGE_MEASURES],
    )
    fan = day_fan_out(content.sparkSession, run_days, days.month_to_date)
    per_day = F.col("n").cast("double")
    out = by_day.join(fan, "dt").groupBy("run_day", "n", "cohort").agg(
        F.sum("new_users").alias("total_user_num"), F.sum("active").alias("_active"),
        *[F.sum(m).alias(f"_{m}") for m in COVERAGE_MEASURES],
    )
    return out.select(
        F.col("cohort").alias("audit_status"), "total_user_num",
        (F.col("_active") / per_day).alias("ad_active_num"),
        *[(F.col(f"_{m}") / per_day).cast("double").alias(f"average_{m}") for m in COVERAGE_MEASURES],
        F.col("run_day").alias("dt"),
    )


def coverage_build(content: DataFrame, run_day: str) -> DataFrame:
    """Month-to-date daily averages per audit cohort, as stored for the run day.

    Rows with a status, or without one and a head tier, are rolled up to
    account-day grain and then to one row per cohort (NULL status shown as
    the head cohort).  Averages divide by the elapsed days of the month.
    Returns the stored columns plus ``dt``.
    """
    return coverage_for_days(content, [run_day])


COVERAGE_BUILD_SQL = """
WITH r AS (
  SELECT user_id, user_active_state, audit_status, level, dt,
         SUM(pv) AS pv,
         SUM(CASE WHEN fc_level = 'a' THEN pv ELSE 0 END) AS a_pv,
         SUM(CASE WHEN fc_level = 'b' THEN pv ELSE 0 END) AS b_pv,
         SUM(CASE WHEN fc_level = 'c' THEN pv ELSE 0 END) AS c_pv,
         SUM(CASE WHEN fc_level = 'd' THEN pv ELSE 0 END) AS d_pv,
         SUM(published_paper_num) AS paper_num,
         SUM(CASE WHEN fc_level = 'a' THEN published_paper_num ELSE 0 END) AS a_paper_num,
         SUM(CASE WHEN fc_level = 'b' THEN published_paper_num ELSE 0 END) AS b_paper_num,
         SUM(CASE WHEN fc_level = 'c' THEN published_paper_num ELSE 0 END) AS c_paper_num,
         SUM(CASE WHEN fc_level = 'd' THEN published_paper_num ELSE 0 END) AS d_paper_num
  FROM content_daily
  WHERE dt IN ({mtd}) AND (audit_status IS NOT NULL OR (audit_status IS NULL AND level IN (1, 2)))
  GROUP BY user_id, user_active_state, audit_status, level, dt
)
SELECT COALESCE(audit_status, '头部') AS audit_status,
       COUNT(DISTINCT user_id) AS total_user_num,
       CAST(COUNT(CASE WHEN user_active_state = 'yes' THEN user_id END) AS DOUBLE) / {n} AS ad_active_num,
       CAST(SUM(pv) AS DOUBLE) / {n} AS average_pv,
       CAST(SUM(a_pv) AS DOUBLE) / {n} AS average_a_pv,
       CAST(SUM(b_pv) AS DOUBLE) / {n} AS average_b_pv,
       CAST(SUM(c_pv) AS DOUBLE) / {n} AS average_c_pv,
       CAST(SUM(d_pv) AS DOUBLE) / {n} AS average_d_pv,
       CAST(SUM(paper_num) AS DOUBLE) / {n} AS average_paper_num,
       CAST(SUM(a_paper_num) AS DOUBLE) / {n} AS average_a_paper_num,
       CAST(SUM(b_paper_num) AS DOUBLE) / {n} AS average_b_paper_num,
       CAST(SUM(c_paper_num) AS DOUBLE) / {n} AS average_c_paper_num,
       CAST(SUM(d_paper_num) AS DOUBLE) / {n} AS average_d_paper_num,
       '{d}' AS dt
FROM r GROUP BY COALESCE(audit_status, '头部')
"""


def coverage_labelled(coverage: DataFrame) -> DataFrame:
    """Stored cohorts of one day with display labels; unknown codes become NULL.

    ``coverage`` is one stored partition.  Identical rows are kept once.
    """
    cols = ["audit_status", "total_user_num", "ad_active_num", "average_pv",
            *[f"average_{g}_pv" for g in M.GRADES], "average_paper_num",
            *[f"average_{g}_paper_num" for g in M.GRADES]]
    distinct = coverage.select(*cols).distinct()
    return distinct.select(M.code_label("audit_status", M.COHORT_LABELS).alias("audit_status"),
                           *cols[1:])


COVERAGE_LABELLED_SQL = """
SELECT CASE audit_status WHEN '1' THEN '本月未申请用户' WHEN '2' THEN '本月待审核用户'
         WHEN '3' THEN '本月通过用户' WHEN '4' THEN '本月驳回用户' WHEN '5' THEN '本月退出用户'
         WHEN '7' THEN '本月违规退出用户' WHEN '头部' THEN '本月无资格用户（1/2级)' END AS audit_status,
       total_user_num, ad_active_num, average_pv, average_a_pv, average_b_pv, average_c_pv,
       average_d_pv, average_paper_num, average_a_paper_num, average_b_paper_num,
       average_c_paper_num, average_d_paper_num
FROM (SELECT DISTINCT * EXCLUDE (dt) FROM ({coverage}))
"""


# ---------------------------------------------------------------- approved activity


def approved_active_trend(accounts: DataFrame, first: str, last: str) -> DataFrame:
    """Per day, the approved accounts and the share of them that were active.

    Reduced first to one row per (day, account) with an "active" flag, so
    the two distinct counts become plain counts without row expansion.
    Days without an active approved account are left out; newest first.
    """
    approved = scan_days(accounts, days.day_range(first, last)).where(M.status_is(M.APPROVED))
    per_account = approved.groupBy("dt", "user_id").agg(
        F.max(F.when(M.is_active(), F.lit(1)).otherwise(F.lit(0))).alias("active"))
    per_day = per_account.groupBy("dt").agg(
        F.sum("active").cast("long").alias("active_number"),
        F.count(F.lit(1)).alias("pass_number"),
    ).where(F.col("active_number") > 0)
    return per_day.select(
        "dt", "active_number", "pass_number",
        M.ratio("active_number", "pass_number").alias("active_ratio"),
    ).orderBy(F.desc("dt"))


APPROVED_ACTIVE_TREND_SQL = """
SELECT dt, active_number, pass_number,
       CAST(active_number AS DOUBLE) / NULLIF(CAST(pass_number AS DOUBLE), 0) AS active_ratio
FROM (
  SELECT dt, COUNT(DISTINCT CASE WHEN user_active_state = 'yes' THEN user_id END) AS active_number,
         COUNT(DISTINCT user_id) AS pass_number
  FROM account_daily WHERE dt IN ({window}) AND audit_status = '3' GROUP BY dt)
WHERE active_number > 0
ORDER BY dt DESC
"""


def approved_daily_active(accounts: DataFrame, first: str, last: str) -> DataFrame:
    """Daily count and share of active approved accounts; newest first."""
    return approved_active_trend(accounts, first, last).drop("pass_number")


APPROVED_DAILY_ACTIVE_SQL = """
SELECT dt, active_number, active_ratio FROM ({trend}) ORDER BY dt DESC
"""


# ---------------------------------------------------------------- weekly traffic


def weekly_traffic(eligible: DataFrame, run_day: str, days_back: int = 7,
                   calendar: DataFrame | None = None) -> DataFrame:
    """A week of articles and views of eligible accounts by tier and status,
    split by grade and by workday versus rest day."""
    window = days.trailing_days(run_day, days_back)
    rows = days.workday_flag(scan_days(eligible, window), calendar, window)
    papers = "published_paper_num"
    work = F.col("is_workday")
    rest = ~F.col("is_workday")
    aggs = [
        F.count(F.lit(1)).alias("media_num"),
        F.count(F.when(F.col(papers) > 0, F.lit(1))).alias("active_media_num"),
        F.sum(papers).alias("content_num"),
        *[M.bucket_sum(papers, M.grade_is(g)).alias(f"{g}_published_num") for g in M.GRADES],
        M.bucket_sum(papers, work).alias("workday_paper_total_num"),
        *[M.bucket_sum(papers, work & M.grade_is(g)).alias(f"workday_paper_{g}_num") for g in M.GRADES],
        M.bucket_sum(papers, rest).alias("weekend_paper_total_num"),
        *[M.bucket_sum(papers, rest & M.grade_is(g)).alias(f"weekend_paper_{g}_num") for g in M.GRADES],
        *[M.bucket_sum("pv", M.grade_is(g)).alias(f"{g}_pv") for g in M.GRADES],
    ]
    out = rows.groupBy("level", "audit_status").agg(*aggs)
    return out.select("level", "audit_status",
                      *[F.col(name).cast("long") for name in _WEEKLY_COLUMNS])


_WEEKLY_COLUMNS = [
    "media_num", "active_media_num", "content_num",
    *[f"{g}_published_num" for g in M.GRADES],
    "workday_paper_total_num", *[f"workday_paper_{g}_num" for g in M.GRADES],
    "weekend_paper_total_num", *[f"weekend_paper_{g}_num" for g in M.GRADES],
    *[f"{g}_pv" for g in M.GRADES],
]


def _weekly_sql() -> str:
    def bucket(value: str, cond: str) -> str:
        return f"CAST(SUM(CASE WHEN {cond} THEN {value} ELSE 0 END) AS BIGINT)"
    p = "published_paper_num"
    cols = ["COUNT(*) AS media_num",
            f"COUNT(CASE WHEN {p} > 0 THEN 1 END) AS active_media_num",
            f"CAST(SUM({p}) AS BIGINT) AS content_num"]
    cols += [f"{bucket(p, f'fc_level = {chr(39)}{g}{chr(39)}')} AS {g}_published_num" for g in M.GRADES]
    cols += [f"{bucket(p, 'wd')} AS workday_paper_total_num"]
    cols += [f"{bucket(p, f'wd AND fc_level = {chr(39)}{g}{chr(39)}')} AS workday_paper_{g}_num" for g in M.GRADES]
    cols += [f"{bucket(p, 'NOT wd')} AS weekend_paper_total_num"]
    cols += [f"{bucket(p, f'NOT wd AND fc_level = {chr(39)}{g}{chr(39)}')} AS weekend_paper_{g}_num" for g in M.GRADES]
    cols += [f"{bucket('pv', f'fc_level = {chr(39)}{g}{chr(39)}')} AS {g}_pv" for g in M.GRADES]
    return (
        "WITH e AS (SELECT e.*, COALESCE(c.is_workday, isodow(strptime(e.dt, '%Y%m%d')) <= 5) AS wd "
        "FROM eligible_daily e LEFT JOIN workday_calendar c ON e.dt = c.dt WHERE e.dt IN ({window})) "
        "SELECT level, audit_status, " + ", ".join(cols) + " FROM e GROUP BY level, audit_status"
    )


WEEKLY_TRAFFIC_SQL = _weekly_sql()


# ---------------------------------------------------------------- publishing


def publishing_for_days(accounts: DataFrame, eligible: DataFrame, run_days: list[str],
                        days_back: int = 7) -> DataFrame:
    """Weekly publishing rows for several run days in one pass.

    Each input is reduced to one row per (account, day) with per-segment
    article sums and membership flags, and then to one row per day; only these
    are copied to the run days whose window holds them.  In a window an account
    counts on its first day in a segment, so each day keeps, for every place it
    may have in a window, how many accounts were not in the segment on the
    days before it.  Every run day gets exactly one row.
    """
    run_days = sorted({days.validate_day(d) for d in run_days})

    def window(r):
        return days.trailing_days(r, days_back)

    inputs = sorted({d for r in run_days for d in window(r)})
    spark = accounts.sparkSession
    fan = day_fan_out(spark, run_days, window)
    p = F.col("published_paper_num")
    self_reg = F.coalesce(M.is_self_registered(), F.lit(False))
    self_head = self_reg & F.coalesce(M.is_head(), F.lit(False))
    no_status = F.col("audit_status").isNull()
    approved = M.status_is(M.APPROVED)
    removed = M.status_is(M.REMOVED)

    def member(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    def per_run_day(df: DataFrame, segments: dict) -> DataFrame:
        segments = {"all": F.lit(True), **segments}
        per_account = scan_days(df, inputs).groupBy("user_id", "dt").agg(*(c for seg, cond in segments.items() for c in (
            F.sum(F.when(cond, p)).alias(f"{seg}_p"), member(cond).alias(f"{seg}_m"))))
        before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        dated = per_account.withColumn("day", F.to_date("dt", days.DAY_FORMAT))
        away = dated.withColumns({f"{seg}_away": F.coalesce(F.datediff("day", F.last(
            F.when(F.col(f"{seg}_m") == 1, F.col("day")), ignorenulls=True).over(before)), F.lit(days_back + 1)) for seg in segments})
        per_day = away.groupBy("dt").agg(*(c for seg in segments for c in (
            F.sum(f"{seg}_p").alias(f"{seg}_p"),
            F.array(*(F.count_if((F.col(f"{seg}_m") == 1) & (F.col(f"{seg}_away") > place))
                      for place in range(days_back + 1))).alias(f"{seg}_new"))))
        return per_day.join(fan, "dt").groupBy("run_day").agg(*(c for seg in segments for c in (
            F.sum(f"{seg}_p").alias(f"{seg}_sum"), F.sum(F.col(f"{seg}_new")[F.col("place")]).alias(f"{seg}_n"))))

    a = per_run_day(accounts, {"self": self_reg, "head": self_head, "non": no_status})
    e = per_run_day(eligible, {"pass": approved, "drop": removed})
    e = e.select("run_day", *[F.col(c).alias(f"e_{c}") for c in e.columns if c != "run_day"])
    run = spark.createDataFrame([(r,) for r in run_days], "run_day string")
    joined = run.join(a, "run_day", "left").join(e, "run_day", "left")

    def avg(total: str, count: str):
        return M.ratio(total, F.coalesce(F.col(count), F.lit(0))).cast("float")

    def or_zero(total: str):
        """A segment without accounts published nothing; a window without rows is unknown."""
        return F.when(F.col("all_n") > 0, F.coalesce(total, F.lit(0))).cast("long")

    return joined.select(
        F.col("all_sum").cast("long").alias("dapan_paper_num"),
        or_zero("self_sum").alias("self_dapan_paper_num"),
        or_zero("head_sum").alias("self_head_paper_num"),
        avg("all_sum", "all_n").alias("average_dapan_paper_num"),
        avg("self_sum", "self_n").alias("average_self_dapan_paper_num"),
        avg("head_sum", "head_n").alias("average_self_head_paper_num"),
        avg("e_all_sum", "e_all_n").alias("average_qualified_paper_num"),
        avg("e_pass_sum", "e_pass_n").alias("average_pass_paper_num"),
        F.when(F.coalesce(F.col("e_drop_n"), F.lit(0)) == 0, F.lit(0.0).cast("float"))
        .otherwise(avg("e_drop_sum", "e_drop_n")).alias("average_illegal_drop_paper_num"),
        avg("non_sum", "non_n").alias("average_non_qualified_paper_num"),
        F.col("run_day").alias("dt"),
    )


def publishing_build(accounts: DataFrame, eligible: DataFrame, run_day: str,
                     days_back: int = 7) -> DataFrame:
    """One-row weekly article totals and per-account averages by segment.

    Returns the stored columns plus ``dt``.
    """
    return publishing_for_days(accounts, eligible, [run_day], days_back)


PUBLISHING_BUILD_SQL = """
WITH a AS (SELECT * FROM account_daily WHERE dt IN ({window})),
e AS (SELECT * FROM eligible_daily WHERE dt IN ({window})),
x AS (
  SELECT CAST(SUM(published_paper_num) AS BIGINT) AS dapan_paper_num,
         CAST(SUM(CASE WHEN length(mobile) > 5 THEN published_paper_num END) AS BIGINT) AS self_dapan_paper_num,
         CAST(SUM(CASE WHEN length(mobile) > 5 AND level IN (1, 2) THEN published_paper_num END) AS BIGINT) AS self_head_paper_num,
         COUNT(DISTINCT user_id) AS all_n,
         COUNT(DISTINCT CASE WHEN length(mobile) > 5 THEN user_id END) AS self_n,
         COUNT(DISTINCT CASE WHEN length(mobile) > 5 AND level IN (1, 2) THEN user_id END) AS head_n,
         SUM(CASE WHEN audit_status IS NULL THEN published_paper_num END) AS non_sum,
         COUNT(DISTINCT CASE WHEN audit_status IS NULL THEN user_id END) AS non_n
  FROM a),
y AS (
  SELECT SUM(published_paper_num) AS qual_sum, COUNT(DISTINCT user_id) AS qual_n,
         SUM(CASE WHEN audit_status = '3' THEN published_paper_num END) AS pass_sum,
         COUNT(DISTINCT CASE WHEN audit_status = '3' THEN user_id END) AS pass_n,
         SUM(CASE WHEN audit_status = '7' THEN published_paper_num END) AS drop_sum,
         COUNT(DISTINCT CASE WHEN audit_status = '7' THEN user_id END) AS drop_n
  FROM e)
SELECT dapan_paper_num, self_dapan_paper_num, self_head_paper_num,
       CAST(CAST(dapan_paper_num AS DOUBLE) / NULLIF(all_n, 0) AS FLOAT) AS average_dapan_paper_num,
       CAST(CAST(self_dapan_paper_num AS DOUBLE) / NULLIF(self_n, 0) AS FLOAT) AS average_self_dapan_paper_num,
       CAST(CAST(self_head_paper_num AS DOUBLE) / NULLIF(head_n, 0) AS FLOAT) AS average_self_head_paper_num,
       CAST(CAST(qual_sum AS DOUBLE) / NULLIF(qual_n, 0) AS FLOAT) AS average_qualified_paper_num,
       CAST(CAST(pass_sum AS DOUBLE) / NULLIF(pass_n, 0) AS FLOAT) AS average_pass_paper_num,
       CAST(CASE WHEN drop_n = 0 THEN 0 ELSE CAST(drop_sum AS DOUBLE) / drop_n END AS FLOAT) AS average_illegal_drop_paper_num,
       CAST(CAST(non_sum AS DOUBLE) / NULLIF(non_n, 0) AS FLOAT) AS average_non_qualified_paper_num,
       '{d}' AS dt
FROM x CROSS JOIN y
"""

TOTALS = ["dapan_paper_num", "self_dapan_paper_num", "self_head_paper_num"]
AVERAGES = ["average_dapan_paper_num", "average_self_dapan_paper_num",
            "average_self_head_paper_num", "average_qualified_paper_num",
            "average_pass_paper_num", "average_illegal_drop_paper_num",
            "average_non_qualified_paper_num"]


def _week_over_week(publishing: DataFrame, run_day: str, cols: list[str]) -> DataFrame:
    last_week = days.shift_day(run_day, -7)
    return stack_labelled(
        [(M.THIS_WEEK, publishing.where(days.on_day(run_day)).select(*cols)),
         (M.LAST_WEEK, publishing.where(days.on_day(last_week)).select(*cols))],
        "week_flag",
    )


def publishing_totals_wow(publishing: DataFrame, run_day: str) -> DataFrame:
    """Article totals of this week's and last week's stored partitions."""
    return _week_over_week(publishing, run_day, TOTALS)


def publishing_averages_wow(publishing: DataFrame, run_day: str) -> DataFrame:
    """Per-account averages of this week's and last week's stored partitions."""
    return _week_over_week(publishing, run_day, AVERAGES)


PUBLISHING_TOTALS_WOW_SQL = """
SELECT '本周' AS week_flag, dapan_paper_num, self_dapan_paper_num, self_head_paper_num FROM ({this_week})
UNION ALL
SELECT '上周' AS week_flag, dapan_paper_num, self_dapan_paper_num, self_head_paper_num FROM ({last_week})
"""

PUBLISHING_AVERAGES_WOW_SQL = """
SELECT '本周' AS week_flag, * EXCLUDE (dt, dapan_paper_num, self_dapan_paper_num, self_head_paper_num)
FROM ({this_week})
UNION ALL
SELECT '上周' AS week_flag, * EXCLUDE (dt, dapan_paper_num, self_dapan_paper_num, self_head_paper_num)
FROM ({last_week})
"""
