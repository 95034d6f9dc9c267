"""Monthly settlement of accounts, and how far published figures moved afterwards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days
from pubshare.operators.combine import side_by_side
from pubshare.plans.ledger import MONEY_SUM, distinct_lines, money_sum, valid_dt_sql, zero
from pubshare.sources.feeds import valid_rows


def settlement_runs(revenue: DataFrame, penalties: DataFrame) -> DataFrame:
    """What each account is paid in the run of each month.

    A line or fine belongs to the month in which it landed, so a late one is
    settled in a later run and none is settled twice.  An account whose fines and
    clawbacks exceed its earnings owes the rest, which later runs deduct first.

    With the running sum of earnings less fines, the debt after a month is that
    sum less its highest value so far (at least 0), so one pass over an account's
    months replaces month-by-month carrying.  Months in which nothing landed keep
    the debt as it is.  Rows without a landing time wait for one.
    """
    def landed(df: DataFrame, line_id: str, name: str) -> DataFrame:
        run = F.year("ingest_ts") * 12 + F.month("ingest_ts") - 1
        lines = distinct_lines(df.where("ingest_ts IS NOT NULL").withColumn("run", run), line_id, "user_id", "run", "amount")
        sums = {n: money_sum("amount") if n == name else zero() for n in ("earned", "fined")}
        return lines.groupBy("user_id", "run").agg(money_sum("amount").alias("amount")).select(
            "user_id", "run", *((F.col("amount") if n == name else c).alias(n) for n, c in sums.items()))

    months = landed(revenue, "record_id", "earned").unionByName(landed(penalties, "penalty_id", "fined")) \
        .groupBy("user_id", "run").agg(*(F.coalesce(money_sum(n), zero()).alias(n) for n in ("earned", "fined")))
    by_month = Window.partitionBy("user_id").orderBy("run")
    summed = months.withColumn("total", F.sum(F.col("earned") - F.col("fined")).over(by_month).cast(MONEY_SUM))
    owing = summed.withColumn("carried_out", (
        F.col("total") - F.greatest(F.max("total").over(by_month), zero())).cast(MONEY_SUM))
    settled = owing.withColumns({"carried_in": F.coalesce(F.lag("carried_out").over(by_month), zero()),
                                 "next": F.lead("run").over(by_month)})
    every = side_by_side(settled, months.agg(F.max("run").alias("latest"))).select(
        "*", F.explode(F.sequence("run", F.coalesce(F.col("next") - 1, "latest"))).alias("month_no"))
    quiet = F.col("month_no") > F.col("run")

    def value(name: str) -> Column:
        return F.when(quiet, zero()).otherwise(F.col(name))

    balance = F.col("carried_in") + F.col("earned") - F.col("fined")
    month = F.concat(F.lpad(F.floor(F.col("month_no") / 12).cast("string"), 4, "0"),
                     F.lpad((F.col("month_no") % 12 + 1).cast("string"), 2, "0"))
    return every.withColumn("payable", F.greatest(balance, zero()).cast(MONEY_SUM)).select(
        "user_id", month.alias("month"), F.when(quiet, F.col("carried_out")).otherwise(F.col("carried_in")).alias("carried_in"),
        value("earned").alias("earned"), value("fined").alias("fined"), value("payable").alias("payable"), "carried_out")


#: The same month by month, carrying each balance to the next run.
PAYOUT_SETTLEMENT_RUNS_SQL = """
WITH RECURSIVE l AS (
  SELECT user_id, date_trunc('month', ingest_ts) AS m, amount AS earned, CAST(0 AS DECIMAL(18,2)) AS fined
  FROM (SELECT DISTINCT record_id, user_id, ingest_ts, amount FROM revenue_daily)
  UNION ALL
  SELECT user_id, date_trunc('month', ingest_ts), CAST(0 AS DECIMAL(18,2)), amount
  FROM (SELECT DISTINCT penalty_id, user_id, ingest_ts, amount FROM penalty_daily)),
s AS (SELECT user_id, m, CAST(COALESCE(SUM(earned), 0) AS DECIMAL(38,2)) AS earned,
             CAST(COALESCE(SUM(fined), 0) AS DECIMAL(38,2)) AS fined FROM l GROUP BY 1, 2),
g AS (SELECT user_id, unnest(generate_series(MIN(m), (SELECT MAX(m) FROM s), INTERVAL 1 MONTH)) AS m FROM s GROUP BY 1),
f AS (SELECT g.user_id, g.m, COALESCE(earned, CAST(0 AS DECIMAL(38,2))) AS earned, COALESCE(fined, CAST(0 AS DECIMAL(38,2))) AS fined,
             ROW_NUMBER() OVER (PARTITION BY g.user_id ORDER BY g.m) AS k
      FROM g LEFT JOIN s ON g.user_id = s.user_id AND g.m = s.m),
r AS (
  SELECT user_id, m, k, CAST(0 AS DECIMAL(38,2)) AS carried_in, earned, fined, earned - fined AS balance FROM f WHERE k = 1
  UNION ALL
  SELECT f.user_id, f.m, f.k, CAST(least(r.balance, 0) AS DECIMAL(38,2)), f.earned, f.fined,
         CAST(least(r.balance, 0) + f.earned - f.fined AS DECIMAL(38,2))
  FROM r JOIN f ON f.user_id = r.user_id AND f.k = r.k + 1)
SELECT user_id, strftime(m, '%Y%m') AS month, carried_in, CAST(earned AS DECIMAL(38,2)) AS earned,
       CAST(fined AS DECIMAL(38,2)) AS fined, CAST(greatest(balance, 0) AS DECIMAL(38,2)) AS payable,
       CAST(least(balance, 0) AS DECIMAL(38,2)) AS carried_out FROM r
"""


# ---------------------------------------------------------------- restated figures


FLAGS = {"d_apply_num": "if_apply", "d_to_check": "if_noaudit", "d_apply_pass": "if_access", "d_quit": "if_quit",
         "d_illegal": "if_punish"}
FIGURES = [*FLAGS, "total_d_profit", "d_profit_num", "penalty_num", "total_d_penalty", "net_d_profit"]


def landed_by(cutoff: str, day: Column) -> Column:
    """``cutoff`` on ``day``, as the moment before which a row must have landed."""
    at = _dt.time.fromisoformat(cutoff)
    return F.to_timestamp_ntz(day) + F.make_dt_interval(hours=F.lit(at.hour), mins=F.lit(at.minute), secs=F.lit(at.second))


def restated_daily_figures(applications: DataFrame, revenue: DataFrame, penalties: DataFrame,
                           cutoff: str = "06:00") -> DataFrame:
    """Each figure of the daily audit funnel as first reported and as it stands now.

    The morning report sees what landed before ``cutoff`` on the day after; both
    versions of every day come from one pass over each feed.  Accounts are brought
    down to one row a day first, so that distinct counts are plain counts.
    """
    due = landed_by(cutoff, F.date_add(days.day_date("dt"), 1))
    versions = {"first": F.coalesce(F.col("ingest_ts") < due, F.lit(False)), "final": F.lit(True)}

    flags = valid_rows(applications).groupBy("dt").agg(*(
        F.sum(F.when(seen, F.when(F.col(flag) == 1, 1).otherwise(0))).cast(MONEY_SUM).alias(f"{version}_{name}")
        for version, seen in versions.items() for name, flag in FLAGS.items()))
    earned = valid_rows(revenue).groupBy("dt", "user_id").agg(*(
        money_sum(F.when(seen & (F.col("amount") > 0), F.col("amount"))).alias(v) for v, seen in versions.items())) \
        .groupBy("dt").agg(*(c for v in versions for c in (
            money_sum(v).alias(f"{v}_total_d_profit"), F.count(v).alias(f"{v}_d_profit_num"))))
    fined = valid_rows(penalties).groupBy("dt", "user_id").agg(*(c for v, seen in versions.items() for c in (
        money_sum(F.when(seen, F.col("amount"))).alias(v), F.count(F.when(seen, 1)).alias(f"{v}_rows")))) \
        .groupBy("dt").agg(*(c for v in versions for c in (
            money_sum(v).alias(f"{v}_total_d_penalty"), F.count(F.when(F.col(f"{v}_rows") > 0, 1)).alias(f"{v}_penalty_num"))))
    joined = flags.join(earned, "dt", "full").join(fined, "dt", "full")

    def figure(version: str, name: str) -> Column:
        if name == "net_d_profit":
            return (figure(version, "total_d_profit") - figure(version, "total_d_penalty")).cast(MONEY_SUM)
        value = F.col(f"{version}_{name}").cast(MONEY_SUM)
        return F.coalesce(value, zero()) if name in ("d_profit_num", "penalty_num", "total_d_penalty") else value

    rows = joined.select("dt", F.inline(F.array(*(F.struct(
        F.lit(name).alias("figure"), figure("first", name).alias("first_value"), figure("final", name).alias("final_value"))
        for name in FIGURES))))
    return rows.select("*", (F.col("final_value") - F.col("first_value")).cast(MONEY_SUM).alias("change"))


def restated_daily_figures_sql() -> str:
    """The ten figures by themselves, for each day and version."""
    version = """SELECT dt, {columns} FROM d
      LEFT JOIN (SELECT dt, {flags} FROM application_daily WHERE {seen} GROUP BY dt) USING (dt)
      LEFT JOIN (SELECT dt, SUM(amount) AS total_d_profit, COUNT(DISTINCT user_id) AS d_profit_num
                 FROM revenue_daily WHERE amount > 0 AND {seen} GROUP BY dt) USING (dt)
      LEFT JOIN (SELECT dt, COUNT(DISTINCT user_id) AS penalty_num, SUM(amount) AS total_d_penalty
                 FROM penalty_daily WHERE {seen} GROUP BY dt) USING (dt)"""
    flags = ", ".join(f"SUM(CASE WHEN {flag} = 1 THEN 1 ELSE 0 END) AS {name}" for name, flag in FLAGS.items())
    whole = {"d_profit_num": "COALESCE(d_profit_num, 0)", "penalty_num": "COALESCE(penalty_num, 0)",
             "total_d_penalty": "COALESCE(total_d_penalty, 0)", "net_d_profit": "total_d_profit - COALESCE(total_d_penalty, 0)"}
    columns = ", ".join(f"CAST({whole.get(name, name)} AS DECIMAL(38,2)) AS {name}" for name in FIGURES)
    due = "ingest_ts < try_strptime(dt, '%Y%m%d') + INTERVAL 30 HOUR"
    unpivoted = [f"SELECT * FROM ({version.format(columns=columns, flags=flags, seen=seen)}) "
                 f"UNPIVOT INCLUDE NULLS (v FOR figure IN ({', '.join(FIGURES)}))" for seen in (due, "true")]
    found = " UNION ".join(f"SELECT dt FROM {t} WHERE {valid_dt_sql()}" for t in ("application_daily", "revenue_daily", "penalty_daily"))
    return (f"WITH d AS ({found}), a AS ({unpivoted[0]}), b AS ({unpivoted[1]}) "
            "SELECT dt, figure, a.v AS first_value, b.v AS final_value, CAST(b.v - a.v AS DECIMAL(38,2)) AS change "
            "FROM a JOIN b USING (dt, figure)")


# ---------------------------------------------------------------- projected figures


#: Lines land up to this many days after the morning report of their day.
LATEST_LANDING_DAYS = 20


def late_revenue_projection(revenue: DataFrame, run_day: str, days_back: int = 7, cutoff: str = "06:00") -> DataFrame:
    """What the latest days will have earned once all their lines have landed.

    Older days are complete; the share of their lines that had landed at the same age
    scales up what has landed of each recent day when the report of ``run_day``
    goes out.  Both come from one pass over the lines, the shares as one row.
    """
    report = landed_by(cutoff, F.lit(days.to_date(days.shift_day(run_day, 1))))
    lines = distinct_lines(valid_rows(revenue).where(F.col("ingest_ts") < report), "record_id", "dt", "amount", "ingest_ts") \
        .withColumn("day", F.to_date("dt", days.DAY_FORMAT))
    complete = F.col("dt") <= days.shift_day(run_day, -LATEST_LANDING_DAYS - 1)
    shares = lines.where(complete).agg(F.array(*(
        F.try_divide(F.count_if(F.col("ingest_ts") < landed_by(cutoff, F.date_add("day", age + 1))).cast("double"), F.count("*"))
        for age in range(days_back + 1))).alias("shares"))
    recent = lines.where(days.in_days(days.trailing_days(run_day, days_back))).groupBy("dt", "day").agg(
        F.count("*").alias("landed_lines"), F.coalesce(money_sum("amount"), zero()).alias("landed_amount"))
    age = F.datediff(F.lit(days.to_date(run_day)), "day")
    return side_by_side(recent, shares).withColumn("completeness", F.col("shares")[age]).select(
        "dt", "landed_lines", "landed_amount", "completeness",
        F.try_divide(F.col("landed_lines").cast("double"), "completeness").alias("expected_lines"),
        F.try_divide(F.col("landed_amount").cast("double"), "completeness").alias("expected_amount"))


LATE_REVENUE_PROJECTION_SQL = """
WITH l AS (SELECT DISTINCT record_id, CAST(strptime(dt, '%Y%m%d') AS DATE) AS d, dt, amount, ingest_ts FROM revenue_daily
           WHERE """ + valid_dt_sql() + """ AND ingest_ts < strptime('{d}', '%Y%m%d') + INTERVAL 30 HOUR),
r AS (SELECT dt, date_diff('day', d, CAST(strptime('{d}', '%Y%m%d') AS DATE)) AS age, COUNT(*) AS landed_lines,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS landed_amount
      FROM l WHERE dt BETWEEN '{d_7}' AND '{d}' GROUP BY 1, 2),
c AS (SELECT r.*, (SELECT CAST(COUNT(CASE WHEN ingest_ts < d + INTERVAL 30 HOUR + r.age * INTERVAL 1 DAY THEN 1 END) AS DOUBLE)
                          / NULLIF(COUNT(*), 0) FROM l WHERE dt <= '{d_21}') AS completeness FROM r)
SELECT dt, landed_lines, landed_amount, completeness, landed_lines / NULLIF(completeness, 0) AS expected_lines,
       CAST(landed_amount AS DOUBLE) / NULLIF(completeness, 0) AS expected_amount FROM c
"""
