"""Learned reports: held-out quality on the sample tables."""

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from pubshare.functions import days
from pubshare.plans import jobs, models
from pubshare.sources import tables

from tests.support import data_dir

D = "20240301"


def test_violation_risk_auc_on_the_following_week(spark):
    folder = data_dir("sf0.1")
    scores = jobs.violation_risk_model(spark, folder, run_day=D)
    first = scores.orderBy("user_id").collect()
    apps = jobs.Feeds(spark, folder).applications.where(
        days.in_days(days.day_range(D, days.shift_day(D, 6))) & F.col("if_punish").isNotNull())
    rows = apps.join(scores, "user_id").select(F.col("if_punish").cast("double").alias("label"), "risk")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(rows)
    assert auc >= 0.6
    assert all(0.0 <= r["risk"] <= 1.0 for r in first)
    again = jobs.violation_risk_model(spark, folder, run_day=D).orderBy("user_id").collect()
    assert again == first


def test_violation_risk_model_runs_after_an_export(spark):
    folder = data_dir("sf0.001")
    tables.export_tsv(jobs.grade_share_text(spark, folder), f"{jobs.installation_dir(spark, folder)}/before-model")
    assert jobs.violation_risk_model(spark, folder).count() > 0


@pytest.mark.parametrize(("scale", "day"), [("sf0.01", "20240211"), ("sf0.1", "20240301"), ("sf0.1", "20240317"), ("odd", "20240220")])
def test_churn_risk_tells_who_stops(spark, scale, day):
    folder = data_dir(scale)
    f = jobs.Feeds(spark, folder)
    risks = jobs.earner_churn_model(spark, folder, run_day=day).toPandas().set_index("user_id")["risk"]

    def earning(first, last):
        window = days.day_range(days.shift_day(day, first), days.shift_day(day, last))
        return {r[0] for r in f.revenue.where(days.in_days(window) & (F.col("amount") > 0)).select("user_id").distinct().collect()}

    assert set(risks.index) == earning(-27, 0) and len(risks) == risks.index.nunique() and risks.between(0, 1).all()
    later = earning(1, 14)
    stops = ~risks.index.isin(list(later))
    assert stops.sum() >= 20
    ranks = risks.rank()
    auc = (ranks[stops].sum() - stops.sum() * (stops.sum() + 1) / 2) / (stops.sum() * (~stops).sum())
    assert auc >= 0.78


def test_later_rows_never_change_churn_risk(spark):
    f, day = jobs.Feeds(spark, data_dir("sf0.01")), "20240122"
    until = [df.where(F.col("dt") <= day) for df in (f.revenue, f.content, f.penalties)]
    whole = models.earner_churn_risk(f.revenue, f.content, f.penalties, day)
    assert sorted(models.earner_churn_risk(*until, day).collect()) == sorted(whole.collect())
    assert models.earner_churn_risk(*until, "20240101").count() > 0
    assert models.earner_churn_risk(*(df.limit(0) for df in until), day).count() == 0


def test_forecast_beats_zero_and_last_week(spark):
    folder = data_dir("sf0.1")
    f = jobs.Feeds(spark, folder)
    forecast = models.revenue_forecast_next_week(f.revenue, f.accounts, D)
    ahead = days.day_range(days.shift_day(D, 1), days.shift_day(D, 7))
    actual = f.revenue.where(days.in_days(ahead)).groupBy("user_id", F.col("dt").alias("forecast_dt")) \
        .agg(F.sum("amount").cast("double").alias("actual"))
    last = f.revenue.where(days.in_days(days.day_range(days.shift_day(D, -6), D))) \
        .groupBy("user_id", F.date_format(F.date_add(F.to_date("dt", "yyyyMMdd"), 7), "yyyyMMdd").alias("forecast_dt")) \
        .agg(F.sum("amount").cast("double").alias("naive"))
    joined = forecast.join(actual, ["user_id", "forecast_dt"], "full").join(last, ["user_id", "forecast_dt"], "left") \
        .na.fill(0.0, ["forecast_amount", "actual", "naive"])
    err = joined.agg(F.avg(F.abs(F.col("forecast_amount") - F.col("actual"))).alias("f"),
                     F.avg(F.abs(F.col("actual"))).alias("zero"),
                     F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).collect()[0]
    assert err["f"] < err["zero"] and err["f"] < err["naive"]


def test_anomaly_scores_flag_extreme_days(spark):
    folder = data_dir("sf0.01")
    scored = jobs.revenue_anomaly_scores(spark, folder)
    pdf = scored.where("is_anomaly").toPandas()
    assert len(pdf) > 0
    assert (pdf["history_days"] >= 7).all() and (pdf["score"].abs() >= 3).all()
    base = jobs.account_day_revenue(spark, folder).where(F.col("amount").isNotNull()).count()
    assert scored.count() == base


def test_segments_cover_accounts_and_separate(spark):
    folder = data_dir("sf0.01")
    seg = jobs.account_segments(spark, folder)
    assert seg.count() == seg.select("user_id").distinct().count()
    feats = VectorAssembler(inputCols=models.SEGMENT_FEATURES, outputCol="raw").transform(seg)
    feats = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(feats).transform(feats)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(feats)
    assert silhouette > 0.2
    assert isinstance(seg.limit(1).toPandas(), pd.DataFrame)


@pytest.mark.parametrize("day", ["20240122", "20240215", "20240301"])
def test_invitations_rank_later_earnings(spark, day):
    f = jobs.Feeds(spark, data_dir("sf0.1"))
    scored = models.invitation_candidates(f.accounts, f.content, f.revenue, day).toPandas()
    ahead = days.day_range(days.shift_day(day, 1), days.shift_day(day, 28))
    later = f.revenue.where(days.in_days(ahead) & (F.col("amount") > 0)).select("record_id", "user_id", "amount").distinct() \
        .groupBy("user_id").agg(F.sum("amount").cast("double").alias("later")).toPandas()
    both = scored.merge(later, "left", "user_id").fillna({"later": 0.0})
    assert len(both) >= 100 and both["user_id"].is_unique
    assert both["score"].rank().corr(both["later"].rank()) >= 0.65


def test_invitations_ignore_later_rows_and_own_earnings(spark):
    f, day = jobs.Feeds(spark, data_dir("sf0.01")), "20240215"
    whole = models.invitation_candidates(f.accounts, f.content, f.revenue, day)
    early = [df.where(F.col("dt") <= day) for df in (f.accounts, f.content)]
    others = f.revenue.where(F.col("dt") <= day).join(whole, "user_id", "left_anti")
    assert sorted(models.invitation_candidates(*early, others, day).collect()) == sorted(whole.collect())
    unlearnt = models.invitation_candidates(f.accounts.where("audit_status = '1'"), f.content, f.revenue, day)
    assert unlearnt.where("score IS NULL OR isnan(score)").isEmpty() and not unlearnt.isEmpty()
