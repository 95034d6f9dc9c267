"""Learned reports: violation risk, revenue forecast, anomaly scores and
behaviour segments.

Features are built with DataFrame aggregates and windows at account-day
grain; models are Spark MLlib estimators, trained and applied on the
cluster.  Every model sees only days before the run day it serves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.sources.feeds import valid_rows
from pubshare.sources.tables import ensure_checkpoint_dir

RISK_FEATURES = ["prior_punish_rate", "prior_apps", "prior_fines", "prior_fined", "prior_revenue",
                 "prior_days", "prior_removed_days"]


def day_signals(applications: DataFrame, revenue: DataFrame, penalties: DataFrame,
                accounts: DataFrame, before: str) -> DataFrame:
    """One row per (account, valid day before ``before``) with that day's signals.

    Checkpointed, since training and scoring both read them.
    """
    def early(df):
        return valid_rows(df).where(F.col("dt") < F.lit(before))

    apps = early(applications).groupBy("user_id", "dt").agg(
        F.count(F.lit(1)).alias("apps"), F.count(F.when(F.col("if_punish") == 1, 1)).alias("punish"))
    fines = early(penalties).dropDuplicates(["penalty_id"]).groupBy("user_id", "dt").agg(
        F.count(F.lit(1)).alias("fines"), F.sum("amount").cast("double").alias("fined"))
    earned = early(revenue).groupBy("user_id", "dt").agg(F.sum("amount").cast("double").alias("revenue"))
    status = early(accounts).groupBy("user_id", "dt").agg(
        F.max(F.when(M.status_is(M.REMOVED), 1).otherwise(0)).alias("removed"))
    cols = ["apps", "punish", "fines", "fined", "revenue", "removed"]

    def pad(df):
        return df.select("user_id", "dt", *[F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c)
                                            for c in cols])

    stacked = reduce(lambda a, b: a.unionByName(b), [pad(apps), pad(fines), pad(earned), pad(status)])
    ensure_checkpoint_dir(applications.sparkSession)
    return stacked.groupBy("user_id", "dt").agg(*[F.sum(c).cast("double").alias(c) for c in cols]).checkpoint(eager=True)


def _history_features(signals: DataFrame, frame_end: int) -> DataFrame:
    """Cumulative signals per account up to ``frame_end`` rows relative to each day."""
    w = Window.partitionBy("user_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, frame_end)
    cum = {c: F.coalesce(F.sum(c).over(w), F.lit(0.0)) for c in ["apps", "punish", "fines", "fined", "revenue", "removed"]}
    return signals.select(
        "user_id", "dt",
        ((cum["punish"] + F.lit(0.5)) / (cum["apps"] + F.lit(10.0))).alias("prior_punish_rate"),
        F.log1p(cum["apps"]).alias("prior_apps"),
        F.log1p(cum["fines"]).alias("prior_fines"),
        F.log1p(F.greatest(cum["fined"], F.lit(0.0))).alias("prior_fined"),
        F.log1p(F.greatest(cum["revenue"], F.lit(0.0))).alias("prior_revenue"),
        F.log1p(F.count(F.lit(1)).over(w).cast("double")).alias("prior_days"),
        F.log1p(cum["removed"]).alias("prior_removed_days"),
    )


def risk_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, tol=1e-6)
    return Pipeline(stages=[assembler, lr])


def fit_violation_risk(signals: DataFrame, applications: DataFrame, run_day: str) -> PipelineModel:
    """Train on application rows before the run day; features of a row are
    the account's history strictly before that row's day."""
    feats = _history_features(signals, -1)
    labelled = valid_rows(applications).where((F.col("dt") < F.lit(run_day)) & F.col("if_punish").isNotNull()) \
        .select("user_id", "dt", F.col("if_punish").cast("double").alias("label"))
    train = labelled.join(feats, ["user_id", "dt"], "inner").checkpoint(eager=True)
    return risk_pipeline().fit(train)


def violation_risk_scores(model: PipelineModel, signals: DataFrame, applications: DataFrame, run_day: str) -> DataFrame:
    """Risk in [0, 1] for each account with an application row dated D to D+6,
    from its whole history before D."""
    current = _history_features(signals, 0)
    w = Window.partitionBy("user_id").orderBy(F.desc("dt"))
    latest = current.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk", "dt")
    upcoming = applications.where(days.in_days(days.day_range(run_day, days.shift_day(run_day, 6)))) \
        .select("user_id").distinct()
    rows = upcoming.join(latest, "user_id", "left").na.fill(0.0, RISK_FEATURES) \
        .withColumn("prior_punish_rate", F.when(F.col("prior_apps") == 0, F.lit(0.05))
                    .otherwise(F.col("prior_punish_rate")))
    scored = model.transform(rows)
    return scored.select("user_id", vector_to_array("probability")[1].alias("risk"))


# ---------------------------------------------------------------- accounts about to stop earning


#: Days back in which an account must have earned to count as an earner, and days ahead without earnings that mean it stopped.
EARNER_DAYS, STOPPED_DAYS = 28, 14
#: Past reference days that a model learns from, in days before the run day.
CHURN_REFERENCES = (14, 21, 28)
CHURN_FEATURES = ["earning_days", "recent_days", "quiet_days", "log_earned", "log_papers", "log_fines"]


def earner_signals(revenue: DataFrame, content: DataFrame, penalties: DataFrame, run_day: str) -> DataFrame:
    """Earners of the run day (``back`` 0) and of each reference day (``back`` days earlier).

    Features look ``EARNER_DAYS`` back from the reference day; ``stopped`` tells
    whether nothing was earned in the ``STOPPED_DAYS`` after it.  The feeds are
    brought down to account-days first, which are then copied to the few
    reference days that see them.
    """
    window = days.day_range(days.shift_day(run_day, 1 - EARNER_DAYS - max(CHURN_REFERENCES)), run_day)

    def per_day(df: DataFrame, **measures) -> DataFrame:
        names = {"earned": "double", "papers": "long", "fines": "long"}
        found = df.where(days.in_days(window)).groupBy("user_id", "dt").agg(*(c.alias(n) for n, c in measures.items()))
        return found.select("user_id", "dt", *((F.col(n) if n in measures else F.lit(None)).cast(t).alias(n) for n, t in names.items()))

    stacked = per_day(revenue, earned=F.sum(F.when(F.col("amount") > 0, F.col("amount")))) \
        .unionByName(per_day(content, papers=F.sum("published_paper_num"))) \
        .unionByName(per_day(penalties.select("penalty_id", "user_id", "dt").distinct(), fines=F.count("*")))
    ago = F.datediff(F.lit(days.to_date(run_day)), F.to_date("dt", days.DAY_FORMAT))
    # Days between the reference day and the row's day; negative for days after it.
    seen = stacked.withColumn("ago", ago).select("*", F.explode(F.filter(
        F.array(*map(F.lit, (0, *CHURN_REFERENCES))),
        lambda back: (F.col("ago") - back).between(-STOPPED_DAYS, EARNER_DAYS - 1))).alias("back")) \
        .withColumn("age", F.col("ago") - F.col("back"))
    past, earning = F.col("age") >= 0, F.col("earned") > 0

    def log_sum(name: str) -> F.Column:
        return F.log1p(F.coalesce(F.sum(F.when(past, F.col(name))), F.lit(0)).cast("double"))

    return seen.groupBy("user_id", "back").agg(
        F.count_if(past & earning).cast("double").alias("earning_days"),
        F.count_if(past & earning & (F.col("age") < 7)).cast("double").alias("recent_days"),
        F.min(F.when(past & earning, F.col("age"))).cast("double").alias("quiet_days"),
        log_sum("earned").alias("log_earned"), log_sum("papers").alias("log_papers"), log_sum("fines").alias("log_fines"),
        (F.count_if(~past & earning) == 0).cast("double").alias("stopped"), F.max("ago").alias("oldest")).where("earning_days > 0")


def earner_churn_risk(revenue: DataFrame, content: DataFrame, penalties: DataFrame, run_day: str) -> DataFrame:
    """For each current earner, the risk in [0, 1] that it stops earning within two weeks.

    A logistic regression learns from reference days far enough back that their
    outcome was known on the run day; it reads nothing dated later.  Reference days
    whose features would reach beyond the data are left out, except the latest.  Where
    the past shows only one outcome, risk falls with the days on which the account earned.
    """
    ensure_checkpoint_dir(revenue.sparkSession)
    signals = earner_signals(revenue, content, penalties, run_day).checkpoint(eager=True)
    oldest = signals.agg(F.max("oldest")).first()[0] or 0
    whole = [back for back in CHURN_REFERENCES if back == min(CHURN_REFERENCES) or back + EARNER_DAYS - 1 <= oldest]
    known = signals.where(F.col("back").isin(whole))
    risk = 1 - F.col("earning_days") / EARNER_DAYS
    if known.select("stopped").distinct().count() == 2:
        features = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform(known)
        fitted = LogisticRegression(labelCol="stopped", maxIter=50, regParam=0.001).fit(features)
        weighed = (F.lit(float(w)) * F.col(name) for w, name in zip(fitted.coefficients, CHURN_FEATURES, strict=True))
        risk = 1 / (1 + F.exp(-reduce(lambda a, b: a + b, weighed, F.lit(float(fitted.intercept)))))
    # Sums of doubles vary in their last digits with the order in which tasks end.
    return signals.where("back = 0").select("user_id", F.round(risk, 6).alias("risk"))


# ---------------------------------------------------------------- forecast


def revenue_forecast_next_week(revenue: DataFrame, accounts: DataFrame, run_day: str,
                               weeks: int = 4) -> DataFrame:
    """Forecast each account's revenue for the seven days after the run day.

    Seasonal average: a day's forecast is the account's mean revenue on the
    same weekday over the last ``weeks`` weeks (missing days count as 0).
    Accounts whose status on the run day is removed (``7``) or withdrew
    (``5``) are forecast at 0.
    """
    history = days.day_range(days.shift_day(run_day, -7 * weeks + 1), run_day)
    per = valid_rows(revenue).where(days.in_days(history)).groupBy("user_id", "dt") \
        .agg(F.sum("amount").cast("double").alias("amount"))
    weekday = F.dayofweek(days.day_date("dt"))
    profile = per.groupBy("user_id", weekday.alias("weekday")).agg(
        (F.sum("amount") / F.lit(float(weeks))).alias("per_day"))
    ahead = F.array(*[F.lit(d) for d in days.day_range(days.shift_day(run_day, 1), days.shift_day(run_day, 7))])
    earners = per.select("user_id").distinct()
    grid = earners.select("user_id", F.explode(ahead).alias("forecast_dt")) \
        .withColumn("weekday", F.dayofweek(days.day_date("forecast_dt")))
    stopped = valid_rows(accounts).where(days.on_day(run_day)).groupBy("user_id").agg(
        F.max(F.col("audit_status").isin("5", "7").cast("int")).alias("stopped"))
    out = grid.join(profile, ["user_id", "weekday"], "left").join(stopped, "user_id", "left")
    forecast = F.when(F.coalesce(F.col("stopped"), F.lit(0)) == 1, F.lit(0.0)) \
        .otherwise(F.coalesce(F.col("per_day"), F.lit(0.0)))
    return out.select("user_id", "forecast_dt", F.round(forecast, 2).alias("forecast_amount"))


# ---------------------------------------------------------------- anomalies


def revenue_anomaly_scores(revenue: DataFrame, baseline_days: int = 28, min_history: int = 7,
                           threshold: float = 3.0) -> DataFrame:
    """Score each account-day against the account's own trailing baseline.

    The baseline is the mean and standard deviation of the account's daily
    revenue over the ``baseline_days`` calendar days before the day (days
    without revenue are absent, not zero).  ``score`` is the day's distance
    from the baseline in standard deviations; a day is an anomaly when the
    score reaches ``threshold`` with at least ``min_history`` baseline days.
    """
    per = valid_rows(revenue).groupBy("user_id", "dt").agg(F.sum("amount").cast("double").alias("amount")) \
        .where(F.col("amount").isNotNull()) \
        .withColumn("day_no", F.datediff(days.day_date("dt"), F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("user_id").orderBy("day_no").rangeBetween(-baseline_days, -1)
    scored = per.select(
        "user_id", "dt", "amount",
        F.avg("amount").over(w).alias("baseline_mean"),
        F.stddev_pop("amount").over(w).alias("baseline_std"),
        F.count(F.lit(1)).over(w).alias("history_days"))
    spread = F.greatest(F.col("baseline_std"), F.abs(F.col("baseline_mean")) * F.lit(0.1), F.lit(1.0))
    score = (F.col("amount") - F.col("baseline_mean")) / spread
    return scored.select("user_id", "dt", "amount", "baseline_mean", "baseline_std", "history_days",
                         score.alias("score"),
                         ((F.col("history_days") >= min_history) & (F.abs(score) >= threshold))
                         .alias("is_anomaly"))


# ---------------------------------------------------------------- segments


SEGMENT_FEATURES = ["log_earned", "log_daily_pv", "pc_share", "wap_share", "app_share",
                    "papers_per_day", "active_share"]


def account_features(revenue: DataFrame, accounts: DataFrame, content: DataFrame) -> DataFrame:
    """Per account: earnings, views, device mix, publishing and activity."""
    rev = valid_rows(revenue).groupBy("user_id").agg(
        F.sum("amount").cast("double").alias("earned"), F.sum("pv").alias("pv"),
        F.sum("pc_pv").alias("pc"), F.sum("wap_pv").alias("wap"), F.sum("app_pv").alias("app"),
        F.count_distinct("dt").alias("rev_days"))
    acc = valid_rows(accounts).groupBy("user_id").agg(
        F.count_distinct("dt").alias("days"),
        F.count_distinct(F.when(M.is_active(), F.col("dt"))).alias("active_days"))
    pub = valid_rows(content).groupBy("user_id").agg(
        F.sum("published_paper_num").alias("papers"), F.count_distinct("dt").alias("content_days"))
    joined = acc.join(rev, "user_id", "full").join(pub, "user_id", "full")
    devices = F.col("pc") + F.col("wap") + F.col("app")
    return joined.select(
        "user_id",
        F.log1p(F.greatest(F.coalesce("earned", F.lit(0.0)), F.lit(0.0))).alias("log_earned"),
        F.log1p(F.coalesce(F.col("pv") / F.col("rev_days"), F.lit(0.0))).alias("log_daily_pv"),
        F.coalesce(M.ratio("pc", devices), F.lit(0.0)).alias("pc_share"),
        F.coalesce(M.ratio("wap", devices), F.lit(0.0)).alias("wap_share"),
        F.coalesce(M.ratio("app", devices), F.lit(0.0)).alias("app_share"),
        F.coalesce(M.ratio("papers", "content_days"), F.lit(0.0)).alias("papers_per_day"),
        F.coalesce(M.ratio("active_days", "days"), F.lit(0.0)).alias("active_share"))


def segment_pipeline(k: int, seed: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=20, tol=1e-4)
    return Pipeline(stages=[assembler, scaler, kmeans])


def account_segments(revenue: DataFrame, accounts: DataFrame, content: DataFrame,
                     k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster accounts into ``k`` behaviour segments with k-means on
    standardised features; returns each account's segment and features."""
    ensure_checkpoint_dir(revenue.sparkSession)
    # The fit passes over the features several times; a checkpoint in the
    # shared folder computes them once and cuts the lineage.
    feats = account_features(revenue, accounts, content).checkpoint(eager=True)
    model = segment_pipeline(k, seed).fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# ---------------------------------------------------------------- accounts worth inviting


#: Days of publishing and earnings up to the run day that a score looks at.
INVITATION_DAYS = 21
NOT_APPLIED = "1"
PUBLISHING_FEATURES = ["log_days", "log_papers", "log_views", "log_good_views", "active_share"]


def publishing_signals(accounts: DataFrame, content: DataFrame, revenue: DataFrame, run_day: str) -> DataFrame:
    """Publishing of approved and not yet applied accounts, with what the approved ones earned meanwhile."""
    window = days.in_days(days.day_range(days.shift_day(run_day, 1 - INVITATION_DAYS), run_day))
    # The greatest status of the latest day; NULL orders below every text.
    last = F.max(F.struct("dt", "audit_status"))["audit_status"]
    status = valid_rows(accounts.where(F.col("dt") <= run_day)).groupBy("user_id").agg(last.alias("status")) \
        .where(F.col("status").isin(NOT_APPLIED, M.APPROVED))
    per_day = content.where(window).groupBy("user_id", "dt").agg(
        F.sum("published_paper_num").alias("papers"), F.sum("pv").alias("views"),
        F.sum(F.when(M.grade_is("a") | M.grade_is("b"), F.col("pv"))).alias("good_views"),
        F.max(M.is_active().cast("double")).alias("active"))

    def log_of(total: F.Column) -> F.Column:
        return F.log1p(F.greatest(total, F.lit(0)).cast("double"))

    published = per_day.groupBy("user_id").agg(
        log_of(F.count("*")).alias("log_days"), log_of(F.sum("papers")).alias("log_papers"),
        log_of(F.sum("views")).alias("log_views"), log_of(F.sum("good_views")).alias("log_good_views"),
        F.avg(F.coalesce("active", F.lit(0.0))).alias("active_share"))
    earned = revenue.where(window & (F.col("amount") > 0)).select("record_id", "user_id", "amount").distinct() \
        .groupBy("user_id").agg(log_of(F.sum("amount")).alias("log_earned"))
    approved = status.where(F.col("status") == M.APPROVED).select("user_id").join(earned, "user_id")
    return status.join(published, "user_id", "left").join(approved, "user_id", "left") \
        .na.fill(0.0, [*PUBLISHING_FEATURES, "log_earned"])


def invitation_candidates(accounts: DataFrame, content: DataFrame, revenue: DataFrame, run_day: str) -> DataFrame:
    """What each account that hasn't applied yet would earn, as a score that is higher for more.

    A linear regression learns from approved accounts how the publishing of three
    weeks goes with the earnings of the same weeks.  The score is the logarithm of the
    expected earnings; it never reads what the candidates earned, nor anything dated after
    the run day.  Without approved accounts, views alone decide.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    signals = publishing_signals(accounts, content, revenue, run_day).checkpoint(eager=True)
    known = signals.where(F.col("status") == M.APPROVED)
    score = F.col("log_views")
    if not known.isEmpty():
        features = VectorAssembler(inputCols=PUBLISHING_FEATURES, outputCol="features").transform(known)
        fitted = LinearRegression(labelCol="log_earned", regParam=0.01, solver="normal").fit(features)
        weighed = (F.lit(float(w)) * F.col(name) for w, name in zip(fitted.coefficients, PUBLISHING_FEATURES, strict=True))
        score = reduce(lambda a, b: a + b, weighed, F.lit(float(fitted.intercept)))
    # Sums of doubles vary in their last digits with the order in which tasks end.
    return signals.where(F.col("status") == NOT_APPLIED).select("user_id", F.round(score, 6).alias("score"))
