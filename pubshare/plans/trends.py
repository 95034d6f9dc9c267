"""Trends, rankings and concentration over the revenue and account feeds.

Row volume is reduced to account-day grain by a partial aggregate before
any window runs, so a window partition holds one row per account and day,
never the raw lines of a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.operators.combine import top_n_per_group
from pubshare.operators.ranking import ordered_positions
from pubshare.plans.ledger import money_sum, valid_dt_sql, zero
from pubshare.plans.reports import PROFILE_KEYS
from pubshare.sources.feeds import scan_day, scan_days, valid_rows

MONEY_SUM = "decimal(38,2)"
VALID = valid_dt_sql()


def account_day_amounts(revenue: DataFrame) -> DataFrame:
    """Sum of amount per (account, valid day); NULL when all amounts are NULL."""
    return valid_rows(revenue).groupBy("user_id", "dt").agg(F.sum("amount").alias("amount"))


# ---------------------------------------------------------------- channel, device, grade


def revenue_by_channel_daily(revenue: DataFrame) -> DataFrame:
    """Daily revenue, earning accounts and views per channel, with its share.

    The day total is a window over the (day, channel) aggregate, which has
    one row per channel, so no join is needed.
    """
    per = valid_rows(revenue).groupBy("dt", "mp_channel_id_desc").agg(
        money_sum("amount").alias("amount"),
        F.count_distinct("user_id").alias("accounts"),
        F.sum("pv").alias("pv"))
    day_total = F.sum("amount").over(Window.partitionBy("dt"))
    return per.select("dt", "mp_channel_id_desc", "amount", "accounts", "pv",
                      M.ratio("amount", day_total).alias("amount_share"))


REVENUE_BY_CHANNEL_DAILY_SQL = """
WITH p AS (SELECT dt, mp_channel_id_desc, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
                  COUNT(DISTINCT user_id) AS accounts, CAST(SUM(pv) AS BIGINT) AS pv
           FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2)
SELECT *, CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY dt) AS DOUBLE), 0) AS amount_share FROM p
"""


def device_mix_monthly(revenue: DataFrame) -> DataFrame:
    """Monthly page views by device and tier, with each device's share."""
    per = valid_rows(revenue).groupBy(days.month_of().alias("month"), "level").agg(
        F.sum("pc_pv").alias("pc_pv"), F.sum("wap_pv").alias("wap_pv"),
        F.sum("app_pv").alias("app_pv"), F.sum("pv").alias("pv"))
    return per.select("month", "level", "pc_pv", "wap_pv", "app_pv", "pv",
                      *[M.ratio(c, "pv").alias(f"{c}_ratio") for c in ("pc_pv", "wap_pv", "app_pv")])


DEVICE_MIX_MONTHLY_SQL = """
SELECT substr(dt, 1, 6) AS month, level, CAST(SUM(pc_pv) AS BIGINT) AS pc_pv,
       CAST(SUM(wap_pv) AS BIGINT) AS wap_pv, CAST(SUM(app_pv) AS BIGINT) AS app_pv,
       CAST(SUM(pv) AS BIGINT) AS pv,
       CAST(SUM(pc_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS pc_pv_ratio,
       CAST(SUM(wap_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS wap_pv_ratio,
       CAST(SUM(app_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS app_pv_ratio
FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2
"""


def grade_share_text(revenue: DataFrame, run_day: str, days_back: int = 7) -> DataFrame:
    """Each grade's share of a day's revenue as percent text, per window day."""
    per = scan_days(revenue, days.trailing_days(run_day, days_back)).groupBy("dt").agg(
        F.sum("amount").alias("total"),
        *[M.bucket_sum("amount", M.grade_is(g)).alias(g) for g in M.GRADES])
    grades = F.array(*[F.struct(F.lit(g).alias("grade"), F.col(g).alias("amount")) for g in M.GRADES])
    rows = per.select("dt", "total", F.explode(grades).alias("g"))
    return rows.select("dt", F.col("g.grade").alias("grade"),
                       M.percent_text("g.amount", "total").alias("share_text"))


def grade_mix_wow(revenue: DataFrame, run_day: str) -> DataFrame:
    """Each grade's revenue share this week (D-7..D) against last week (D-14..D-7)."""
    this_week = days.trailing_days(run_day, 7)
    last_week = days.trailing_days(days.shift_day(run_day, -7), 7)
    rows = scan_days(revenue, sorted(set(this_week) | set(last_week)))
    in_this, in_last = days.in_days(this_week), days.in_days(last_week)
    per = rows.agg(
        F.sum(F.when(in_this, F.col("amount"))).alias("this_total"),
        F.sum(F.when(in_last, F.col("amount"))).alias("last_total"),
        *[M.bucket_sum("amount", in_this & M.grade_is(g)).alias(f"this_{g}") for g in M.GRADES],
        *[M.bucket_sum("amount", in_last & M.grade_is(g)).alias(f"last_{g}") for g in M.GRADES],
    )
    grades = F.array(*[F.struct(F.lit(g).alias("grade"),
                                M.ratio(F.coalesce(F.col(f"this_{g}"), F.lit(0)), "this_total").alias("t"),
                                M.ratio(F.coalesce(F.col(f"last_{g}"), F.lit(0)), "last_total").alias("l"))
                       for g in M.GRADES])
    out = per.select(F.explode(grades).alias("g"))
    return out.select(F.col("g.grade").alias("grade"), F.col("g.t").alias("this_week_share"),
                      F.col("g.l").alias("last_week_share"),
                      (F.col("g.t") - F.col("g.l")).alias("change"))


GRADE_MIX_WOW_SQL = """
WITH t AS (
  SELECT SUM(CASE WHEN dt IN ({window}) THEN amount END) AS this_total,
         SUM(CASE WHEN dt IN ({last_window}) THEN amount END) AS last_total,
         g.grade,
         SUM(CASE WHEN dt IN ({window}) AND fc_level = g.grade THEN amount ELSE 0 END) AS this_g,
         SUM(CASE WHEN dt IN ({last_window}) AND fc_level = g.grade THEN amount ELSE 0 END) AS last_g
  FROM revenue_daily CROSS JOIN (VALUES ('a'), ('b'), ('c'), ('d')) g(grade)
  WHERE dt IN ({window}) OR dt IN ({last_window})
  GROUP BY g.grade)
SELECT grade, CAST(this_g AS DOUBLE) / NULLIF(CAST(this_total AS DOUBLE), 0) AS this_week_share,
       CAST(last_g AS DOUBLE) / NULLIF(CAST(last_total AS DOUBLE), 0) AS last_week_share,
       CAST(this_g AS DOUBLE) / NULLIF(CAST(this_total AS DOUBLE), 0)
         - CAST(last_g AS DOUBLE) / NULLIF(CAST(last_total AS DOUBLE), 0) AS change
FROM t
"""


def self_registered_share_daily(accounts: DataFrame) -> DataFrame:
    """Per day, the share of articles published by self-registered accounts."""
    self_reg = F.coalesce(M.is_self_registered(), F.lit(False))
    per = valid_rows(accounts).groupBy("dt").agg(
        F.sum("published_paper_num").alias("papers"),
        F.coalesce(F.sum(F.when(self_reg, F.col("published_paper_num"))), F.lit(0).cast("long"))
        .alias("self_papers"),
        F.count_distinct(F.when(self_reg, F.col("user_id"))).alias("self_accounts"))
    return per.select("dt", "papers", "self_papers", "self_accounts",
                      M.ratio("self_papers", "papers").alias("self_share"))


SELF_REGISTERED_SHARE_DAILY_SQL = """
SELECT dt, CAST(SUM(published_paper_num) AS BIGINT) AS papers,
       CAST(COALESCE(SUM(CASE WHEN length(mobile) > 5 THEN published_paper_num END), 0) AS BIGINT) AS self_papers,
       COUNT(DISTINCT CASE WHEN length(mobile) > 5 THEN user_id END) AS self_accounts,
       CAST(COALESCE(SUM(CASE WHEN length(mobile) > 5 THEN published_paper_num END), 0) AS DOUBLE)
         / NULLIF(CAST(SUM(published_paper_num) AS DOUBLE), 0) AS self_share
FROM account_daily WHERE """ + VALID + """ GROUP BY dt
"""


# ---------------------------------------------------------------- rankings


def top_earners_per_day(revenue: DataFrame, run_day: str, days_back: int = 7,
                        top_n: int = 10) -> DataFrame:
    """The ``top_n`` highest-earning accounts of each window day, ranked."""
    per = scan_days(revenue, days.trailing_days(run_day, days_back)).groupBy("dt", "user_id") \
        .agg(F.sum("amount").alias("amount")).where(F.col("amount") > 0)
    top = top_n_per_group(per, ["dt"], [F.desc("amount"), F.asc("user_id")], top_n)
    return top.select("dt", "rank", "user_id", F.col("amount").cast(MONEY_SUM).alias("amount"))


TOP_EARNERS_PER_DAY_SQL = """
SELECT dt, CAST(rank AS INTEGER) AS rank, user_id, CAST(amount AS DECIMAL(38,2)) AS amount FROM (
  SELECT dt, user_id, amount, ROW_NUMBER() OVER (PARTITION BY dt ORDER BY amount DESC, user_id) AS rank
  FROM (SELECT dt, user_id, SUM(amount) AS amount FROM revenue_daily WHERE dt IN ({window})
        GROUP BY dt, user_id HAVING SUM(amount) > 0))
WHERE rank <= 10
"""


def channel_top_accounts_weekly(revenue: DataFrame, run_day: str, days_back: int = 7,
                                top_n: int = 3) -> DataFrame:
    """The ``top_n`` highest-earning accounts of each channel over the window."""
    per = scan_days(revenue, days.trailing_days(run_day, days_back)) \
        .groupBy("mp_channel_id_desc", "user_id").agg(F.sum("amount").alias("amount")) \
        .where(F.col("amount") > 0)
    top = top_n_per_group(per, ["mp_channel_id_desc"], [F.desc("amount"), F.asc("user_id")], top_n)
    return top.select("mp_channel_id_desc", "rank", "user_id",
                      F.col("amount").cast(MONEY_SUM).alias("amount"))


CHANNEL_TOP_ACCOUNTS_WEEKLY_SQL = """
SELECT mp_channel_id_desc, CAST(rank AS INTEGER) AS rank, user_id, CAST(amount AS DECIMAL(38,2)) AS amount FROM (
  SELECT mp_channel_id_desc, user_id, amount,
         ROW_NUMBER() OVER (PARTITION BY mp_channel_id_desc ORDER BY amount DESC, user_id) AS rank
  FROM (SELECT mp_channel_id_desc, user_id, SUM(amount) AS amount FROM revenue_daily WHERE dt IN ({window})
        GROUP BY 1, 2 HAVING SUM(amount) > 0))
WHERE rank <= 3
"""


def revenue_rank_change(revenue: DataFrame, run_day: str) -> DataFrame:
    """How each earning account's rank moved from the previous day to the run day.

    Rank is 1 plus the number of accounts with a strictly greater total,
    computed in parallel value ranges of each day (see
    :func:`ordered_positions`).
    """
    prev_day = days.shift_day(run_day, -1)
    per = scan_days(revenue, [prev_day, run_day]).groupBy("dt", "user_id") \
        .agg(F.sum("amount").alias("amount")).where(F.col("amount") > 0)
    ranked = ordered_positions(per, ["dt"], "amount", "user_id")
    today = ranked.where(days.on_day(run_day)).select(
        "user_id", F.col("amount").cast(MONEY_SUM).alias("amount"),
        F.col("rank").cast("long").alias("rank_today"))
    prev = ranked.where(days.on_day(prev_day)).select(
        "user_id", F.col("rank").cast("long").alias("rank_prev"))
    out = today.join(prev, "user_id", "left")
    return out.select("user_id", "amount", "rank_today", "rank_prev",
                      (F.col("rank_prev") - F.col("rank_today")).alias("rank_change"))


REVENUE_RANK_CHANGE_SQL = """
WITH r AS (
  SELECT dt, user_id, amount, RANK() OVER (PARTITION BY dt ORDER BY amount DESC) AS rk
  FROM (SELECT dt, user_id, SUM(amount) AS amount FROM revenue_daily WHERE dt IN ('{d}', '{d_1}')
        GROUP BY 1, 2 HAVING SUM(amount) > 0))
SELECT t.user_id, CAST(t.amount AS DECIMAL(38,2)) AS amount, CAST(t.rk AS BIGINT) AS rank_today,
       CAST(p.rk AS BIGINT) AS rank_prev, CAST(p.rk - t.rk AS BIGINT) AS rank_change
FROM (SELECT * FROM r WHERE dt = '{d}') t LEFT JOIN (SELECT * FROM r WHERE dt = '{d_1}') p
  ON t.user_id = p.user_id
"""


def revenue_pareto_accounts(revenue: DataFrame, share: float = 0.8) -> DataFrame:
    """Per day, how few accounts earn ``share`` of the positive revenue.

    The k largest totals are the smallest prefix of the descending order
    whose sum reaches ``share`` of the day's positive total, so an account
    is needed when the totals ordered before it sum to less than the
    target; prefix sums come from parallel value ranges of each day and are
    compared in exact decimal arithmetic.
    """
    per = account_day_amounts(revenue).where(F.col("amount") > 0)
    ranked = ordered_positions(per, ["dt"], "amount", "user_id")
    target = F.col("group_total") * F.lit(share).cast("decimal(10,9)")
    flagged = ranked.select("dt", (F.col("before") < target).alias("needed"))
    out = flagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("earning_accounts"),
        F.count(F.when(F.col("needed"), F.lit(1))).alias("accounts_for_share"))
    return out.select("dt", "earning_accounts", "accounts_for_share",
                      M.ratio("accounts_for_share", "earning_accounts").alias("account_share"))


REVENUE_PARETO_ACCOUNTS_SQL = """
WITH a AS (SELECT dt, user_id, SUM(amount) AS amount FROM revenue_daily WHERE """ + VALID + """
           GROUP BY 1, 2 HAVING SUM(amount) > 0),
w AS (SELECT dt, amount,
             COALESCE(SUM(amount) OVER (PARTITION BY dt ORDER BY amount DESC, user_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             SUM(amount) OVER (PARTITION BY dt) * 0.8 AS target FROM a)
SELECT dt, COUNT(*) AS earning_accounts, COUNT(CASE WHEN before < target THEN 1 END) AS accounts_for_share,
       CAST(COUNT(CASE WHEN before < target THEN 1 END) AS DOUBLE) / COUNT(*) AS account_share
FROM w GROUP BY dt
"""


def revenue_median_by_level(revenue: DataFrame) -> DataFrame:
    """Per day and tier, the number of earning accounts and the median account revenue.

    The median is exact: the middle one or two account sums are picked by
    their position in the group's order, computed in parallel value ranges
    (see :func:`ordered_positions`) rather than in one task per group.
    """
    per = valid_rows(revenue).groupBy("dt", "level", "user_id").agg(F.sum("amount").alias("amount")) \
        .where(F.col("amount").isNotNull())
    numbered = ordered_positions(per, ["dt", "level"], "amount", "user_id", descending=False)
    lo = F.floor((F.col("group_rows") + 1) / 2)
    hi = F.ceil((F.col("group_rows") + 1) / 2)
    middle = numbered.where((F.col("pos") == lo) | (F.col("pos") == hi))
    return middle.groupBy("dt", "level").agg(
        F.first("group_rows").alias("accounts"),
        (F.sum("amount") / F.count(F.lit(1))).cast("double").alias("median_amount"))


REVENUE_MEDIAN_BY_LEVEL_SQL = """
WITH a AS (SELECT dt, level, user_id, SUM(amount) AS amount FROM revenue_daily WHERE """ + VALID + """
           GROUP BY 1, 2, 3 HAVING SUM(amount) IS NOT NULL),
n AS (SELECT dt, level, amount, ROW_NUMBER() OVER (PARTITION BY dt, level ORDER BY amount, user_id) AS rn,
             COUNT(*) OVER (PARTITION BY dt, level) AS accounts FROM a)
SELECT dt, level, MIN(accounts) AS accounts, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS median_amount
FROM n WHERE rn IN ((accounts + 1) // 2, (accounts + 2) // 2) GROUP BY dt, level
"""


# ---------------------------------------------------------------- running totals


def rolling_7day_revenue(revenue: DataFrame) -> DataFrame:
    """Each account's revenue over the seven calendar days ending on each day it earned.

    A range frame over the day number lets missing days add nothing; the
    window partition is one account, at most one row per day.
    """
    base = account_day_amounts(revenue).withColumn(
        "day_no", F.datediff(days.day_date("dt"), F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("user_id").orderBy("day_no").rangeBetween(-6, 0)
    return base.select("user_id", "dt", F.sum("amount").over(w).cast(MONEY_SUM).alias("amount_7d"))


ROLLING_7DAY_REVENUE_SQL = """
WITH a AS (SELECT user_id, dt, SUM(amount) AS amount,
                  date_diff('day', DATE '1970-01-01', CAST(strptime(dt, '%Y%m%d') AS DATE)) AS day_no
           FROM revenue_daily WHERE """ + VALID + """ GROUP BY user_id, dt)
SELECT user_id, dt, CAST(SUM(amount) OVER (PARTITION BY user_id ORDER BY day_no
                   RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS amount_7d FROM a
"""


def mtd_cumulative_revenue(revenue: DataFrame) -> DataFrame:
    """Each account's month-to-date revenue on every day it earned."""
    base = account_day_amounts(revenue).withColumn("month", days.month_of())
    w = Window.partitionBy("user_id", "month").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return base.select("user_id", "dt", F.sum("amount").over(w).cast(MONEY_SUM).alias("amount_mtd"))


MTD_CUMULATIVE_REVENUE_SQL = """
WITH a AS (SELECT user_id, dt, SUM(amount) AS amount FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2)
SELECT user_id, dt, CAST(SUM(amount) OVER (PARTITION BY user_id, substr(dt, 1, 6) ORDER BY dt
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS amount_mtd FROM a
"""


def cohort_retention_weekly(revenue: DataFrame) -> DataFrame:
    """Weekly retention of earning accounts by the Monday-started week they first earned."""
    date = days.day_date("dt")
    week = F.date_format(F.date_sub(date, F.pmod(F.dayofweek(date) + 5, F.lit(7))), days.DAY_FORMAT)
    active = valid_rows(revenue).select("user_id", week.alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sized = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(cohorts, "user_id").groupBy("cohort_week", "week") \
        .agg(F.count(F.lit(1)).alias("accounts"))
    out = counts.join(sized, "cohort_week")
    return out.select("cohort_week", "week", "accounts", "cohort_size",
                      M.ratio("accounts", "cohort_size").alias("retention"))


COHORT_RETENTION_WEEKLY_SQL = """
WITH a AS (SELECT DISTINCT user_id,
                  strftime(CAST(strptime(dt, '%Y%m%d') AS DATE) - CAST(isodow(strptime(dt, '%Y%m%d')) - 1 AS INTEGER), '%Y%m%d') AS week
           FROM revenue_daily WHERE """ + VALID + """),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, a.week, COUNT(*) AS accounts, MIN(s.cohort_size) AS cohort_size,
       CAST(COUNT(*) AS DOUBLE) / MIN(s.cohort_size) AS retention
FROM a JOIN c ON a.user_id = c.user_id JOIN s ON c.cohort_week = s.cohort_week
GROUP BY c.cohort_week, a.week
"""


# ---------------------------------------------------------------- history-wide reports


def traffic_share_history(revenue: DataFrame, min_amount: float = 300) -> DataFrame:
    """The high-earner traffic report for every valid day in one pass."""
    per = valid_rows(revenue).groupBy("dt", *PROFILE_KEYS).agg(
        money_sum("amount").alias("base_amount"),
        F.sum("pc_pv").alias("pc_pv"), F.sum("wap_pv").alias("wap_pv"),
        F.sum("app_pv").alias("app_pv"), F.sum("pv").alias("_pv"),
    ).where(F.col("base_amount") >= F.lit(min_amount))
    return per.select("dt", *PROFILE_KEYS, "base_amount", "pc_pv", "wap_pv", "app_pv",
                      *[M.ratio(c, "_pv").alias(f"{c}_ratio") for c in ("pc_pv", "wap_pv", "app_pv")])


TRAFFIC_SHARE_HISTORY_SQL = """
SELECT dt, user_name, passport, level, mp_channel_id_desc, home_page,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS base_amount,
       CAST(SUM(pc_pv) AS BIGINT) AS pc_pv, CAST(SUM(wap_pv) AS BIGINT) AS wap_pv,
       CAST(SUM(app_pv) AS BIGINT) AS app_pv,
       CAST(SUM(pc_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS pc_pv_ratio,
       CAST(SUM(wap_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS wap_pv_ratio,
       CAST(SUM(app_pv) AS DOUBLE) / NULLIF(CAST(SUM(pv) AS DOUBLE), 0) AS app_pv_ratio
FROM revenue_daily WHERE """ + VALID + """
GROUP BY dt, user_name, passport, level, mp_channel_id_desc, home_page
HAVING SUM(amount) >= 300
"""


def day_list(spark: SparkSession, day_keys: list[str]) -> DataFrame:
    """A one-column DataFrame of day keys (bounded by the requested range)."""
    return spark.createDataFrame([(d,) for d in day_keys], "dt string")


def audit_funnel_trend(spark: SparkSession, applications: DataFrame, revenue: DataFrame,
                       penalties: DataFrame, first: str, last: str) -> DataFrame:
    """The one-row audit funnel for every calendar day of a range.

    Three per-day aggregates over the range replace one job per day; the
    calendar days are the driving side, so a day without data still gets
    its row with the funnel's NULL and zero rules.
    """
    window = days.day_range(first, last)
    apps = scan_days(applications, window).groupBy("dt").agg(
        M.flag_count(F.col("if_apply") == 1).alias("d_apply_num"),
        M.flag_count(F.col("if_noaudit") == 1).alias("d_to_check"),
        M.flag_count(F.col("if_access") == 1).alias("d_apply_pass"),
        M.flag_count(F.col("if_quit") == 1).alias("d_quit"),
        M.flag_count(F.col("if_punish") == 1).alias("d_illegal"))
    payout = scan_days(revenue, window).where(F.col("amount") > 0).groupBy("dt").agg(
        money_sum("amount").alias("total_d_profit"),
        F.count_distinct("user_id").alias("d_profit_num"))
    fines = scan_days(penalties, window).groupBy("dt").agg(
        F.count_distinct("user_id").alias("penalty_num"),
        money_sum("amount").alias("fine_sum"))
    out = day_list(spark, window).join(apps, "dt", "left").join(payout, "dt", "left") \
        .join(fines, "dt", "left")
    fined = F.coalesce(F.col("fine_sum"), zero())
    return out.select(
        "dt", "d_apply_num", "d_to_check", "d_apply_pass", "d_quit", "d_illegal",
        "total_d_profit", F.coalesce(F.col("d_profit_num"), F.lit(0).cast("long")).alias("d_profit_num"),
        F.coalesce(F.col("penalty_num"), F.lit(0).cast("long")).alias("penalty_num"),
        fined.alias("total_d_penalty"),
        (F.col("total_d_profit") - fined).cast(MONEY_SUM).alias("net_d_profit"))


def audit_funnel_trend_sql(day_keys: list[str]) -> str:
    values = ", ".join(f"('{d}')" for d in day_keys)
    return f"""
WITH days(dt) AS (VALUES {values}),
a AS (SELECT dt, CAST(SUM(CASE WHEN if_apply = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_apply_num,
             CAST(SUM(CASE WHEN if_noaudit = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_to_check,
             CAST(SUM(CASE WHEN if_access = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_apply_pass,
             CAST(SUM(CASE WHEN if_quit = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_quit,
             CAST(SUM(CASE WHEN if_punish = 1 THEN 1 ELSE 0 END) AS BIGINT) AS d_illegal
      FROM application_daily GROUP BY dt),
p AS (SELECT dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_d_profit, COUNT(DISTINCT user_id) AS d_profit_num
      FROM revenue_daily WHERE amount > 0 GROUP BY dt),
f AS (SELECT dt, COUNT(DISTINCT user_id) AS penalty_num, SUM(amount) AS fine_sum FROM penalty_daily GROUP BY dt)
SELECT days.dt, d_apply_num, d_to_check, d_apply_pass, d_quit, d_illegal, total_d_profit,
       COALESCE(d_profit_num, 0) AS d_profit_num, COALESCE(penalty_num, 0) AS penalty_num,
       CAST(COALESCE(fine_sum, 0) AS DECIMAL(38,2)) AS total_d_penalty,
       CAST(total_d_profit - COALESCE(fine_sum, 0) AS DECIMAL(38,2)) AS net_d_profit
FROM days LEFT JOIN a ON days.dt = a.dt LEFT JOIN p ON days.dt = p.dt LEFT JOIN f ON days.dt = f.dt
"""


def monthly_active_accounts(accounts: DataFrame) -> DataFrame:
    """Per month: distinct active, approved, and approved-and-active accounts.

    Reduced to one row per (month, account) with three flags first, so the
    three distinct counts are plain sums.
    """
    flags = valid_rows(accounts).groupBy(days.month_of().alias("month"), "user_id").agg(
        F.max(F.when(M.is_active(), 1).otherwise(0)).alias("a"),
        F.max(F.when(M.status_is(M.APPROVED), 1).otherwise(0)).alias("p"),
        F.max(F.when(M.is_active() & M.status_is(M.APPROVED), 1).otherwise(0)).alias("ap"))
    return flags.groupBy("month").agg(
        F.sum("a").cast("long").alias("active_accounts"),
        F.sum("p").cast("long").alias("approved_accounts"),
        F.sum("ap").cast("long").alias("approved_active_accounts"))


MONTHLY_ACTIVE_ACCOUNTS_SQL = """
SELECT substr(dt, 1, 6) AS month,
       COUNT(DISTINCT CASE WHEN user_active_state = 'yes' THEN user_id END) AS active_accounts,
       COUNT(DISTINCT CASE WHEN audit_status = '3' THEN user_id END) AS approved_accounts,
       COUNT(DISTINCT CASE WHEN user_active_state = 'yes' AND audit_status = '3' THEN user_id END) AS approved_active_accounts
FROM account_daily WHERE """ + VALID + """ GROUP BY 1
"""


def account_skew_profile(revenue: DataFrame) -> DataFrame:
    """Per day, the share of lines and views held by the busiest account.

    One aggregate to (day, account) and one to day; the busiest account is
    the maximum of (lines, -user_id), so ties go to the smallest id.
    """
    per = valid_rows(revenue).groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pv").alias("pv"))
    top = F.max(F.struct(F.col("n"), (-F.col("user_id")).alias("neg_id"), F.col("pv").alias("pv")))
    day = per.groupBy("dt").agg(F.sum("n").alias("lines"), F.sum("pv").alias("day_pv"), top.alias("top"))
    return day.select(
        "dt", F.col("lines").cast("long").alias("lines"),
        (-F.col("top.neg_id")).alias("top_user_id"), F.col("top.n").alias("top_lines"),
        M.ratio("top.n", "lines").alias("top_line_share"),
        M.ratio("top.pv", "day_pv").alias("top_pv_share"))


ACCOUNT_SKEW_PROFILE_SQL = """
WITH a AS (SELECT dt, user_id, COUNT(*) AS n, SUM(pv) AS pv FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dt ORDER BY n DESC, user_id) AS rk,
             SUM(n) OVER (PARTITION BY dt) AS lines, SUM(pv) OVER (PARTITION BY dt) AS day_pv FROM a)
SELECT dt, CAST(lines AS BIGINT) AS lines, user_id AS top_user_id, n AS top_lines,
       CAST(n AS DOUBLE) / lines AS top_line_share,
       CAST(pv AS DOUBLE) / NULLIF(CAST(day_pv AS DOUBLE), 0) AS top_pv_share
FROM r WHERE rk = 1
"""


def level_on(accounts: DataFrame, day: str) -> DataFrame:
    """Each account's level on a day: the greatest non-NULL level of its rows."""
    return scan_day(accounts, day).groupBy("user_id").agg(F.max("level").alias("level")) \
        .where(F.col("level").isNotNull())


GRADE_SHARE_TEXT_SQL = """
WITH t AS (
  SELECT dt, g.grade, SUM(amount) AS total,
         SUM(CASE WHEN fc_level = g.grade THEN amount ELSE 0 END) AS part
  FROM revenue_daily CROSS JOIN (VALUES ('a'), ('b'), ('c'), ('d')) g(grade)
  WHERE dt IN ({window}) GROUP BY dt, g.grade),
c AS (SELECT dt, grade, CAST(part * 100 AS HUGEINT) AS n, CAST(total * 100 AS HUGEINT) AS d FROM t),
r AS (SELECT dt, grade, n, d, (20000 * abs(n) + abs(d)) // (2 * abs(d)) AS h
      FROM c WHERE d IS NOT NULL AND d <> 0 AND n IS NOT NULL)
SELECT c.dt, c.grade,
       CASE WHEN r.h IS NULL THEN NULL ELSE
         (CASE WHEN r.n * r.d < 0 AND r.h > 0 THEN '-' ELSE '' END) || CAST(r.h // 100 AS VARCHAR) || '.' ||
         (CASE WHEN r.h % 100 % 10 = 0 THEN CAST(r.h % 100 // 10 AS VARCHAR)
               ELSE lpad(CAST(r.h % 100 AS VARCHAR), 2, '0') END) || '%' END AS share_text
FROM c LEFT JOIN r ON c.dt = r.dt AND c.grade = r.grade
"""


def channel_share_shift_wow(revenue: DataFrame, run_day: str) -> DataFrame:
    """Each content channel's revenue and share this week (D-6..D) against
    last week (D-13..D-7), one scan of the fourteen days; a NULL channel is
    its own group.  The week totals are a window over the per-channel
    aggregate, which holds one row per channel."""
    this_week = days.trailing_days(run_day, 6)
    last_week = days.trailing_days(days.shift_day(run_day, -7), 6)
    in_this = days.in_days(this_week)
    per = scan_days(revenue, last_week + this_week).groupBy("mp_channel_id_desc").agg(
        F.coalesce(F.sum(F.when(in_this, F.col("amount"))).cast(MONEY_SUM), zero()).alias("this_week_amount"),
        F.coalesce(F.sum(F.when(~in_this, F.col("amount"))).cast(MONEY_SUM), zero()).alias("last_week_amount"))
    everything = Window.partitionBy()
    this_share = M.ratio("this_week_amount", F.sum("this_week_amount").over(everything))
    last_share = M.ratio("last_week_amount", F.sum("last_week_amount").over(everything))
    return per.select("mp_channel_id_desc", "this_week_amount", "last_week_amount",
                      this_share.alias("this_week_share"), last_share.alias("last_week_share"),
                      (this_share - last_share).alias("change"))


CHANNEL_SHARE_SHIFT_WOW_SQL = """
WITH p AS (
  SELECT mp_channel_id_desc,
         CAST(COALESCE(SUM(CASE WHEN dt >= '{d_6}' THEN amount END), 0) AS DECIMAL(38,2)) AS this_week_amount,
         CAST(COALESCE(SUM(CASE WHEN dt < '{d_6}' THEN amount END), 0) AS DECIMAL(38,2)) AS last_week_amount
  FROM revenue_daily
  WHERE dt IN ('{d_13}', '{d_12}', '{d_11}', '{d_10}', '{d_9}', '{d_8}', '{d_7}',
               '{d_6}', '{d_5}', '{d_4}', '{d_3}', '{d_2}', '{d_1}', '{d}')
  GROUP BY mp_channel_id_desc)
SELECT *, CAST(this_week_amount AS DOUBLE) / NULLIF(CAST(SUM(this_week_amount) OVER () AS DOUBLE), 0) AS this_week_share,
       CAST(last_week_amount AS DOUBLE) / NULLIF(CAST(SUM(last_week_amount) OVER () AS DOUBLE), 0) AS last_week_share,
       CAST(this_week_amount AS DOUBLE) / NULLIF(CAST(SUM(this_week_amount) OVER () AS DOUBLE), 0)
         - CAST(last_week_amount AS DOUBLE) / NULLIF(CAST(SUM(last_week_amount) OVER () AS DOUBLE), 0) AS change
FROM p
"""
