"""Stream jobs fed file by file: restarts resume without counting twice and
the final tables equal the batch versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.plans import accounts as account_plans
from pubshare.plans import ledger
from pubshare.streaming import feeds as stream_feeds
from pubshare.streaming import jobs as stream_jobs

from tests.support import data_dir


def _land(spark, feed, landing, parts=3):
    """Split a sample feed into files by landing time, written one by one."""
    src = spark.read.schema(schemas.FEEDS[feed]).parquet(os.path.join(data_dir("sf0.01"), f"{feed}.parquet"))
    cuts = [r[0] for r in src.selectExpr(f"percentile_approx(ingest_ts, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").collect()][0]
    bounds = [None, *cuts, None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("ingest_ts") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("ingest_ts") <= F.lit(bounds[i + 1]))
        pieces.append(src.where(cond))
    return src, pieces


def _write_piece(piece, landing, i):
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part{i}"))


def _stream(spark, feed, landing):
    return stream_feeds.feed_stream(spark, os.path.join(landing, "*"), feed)


@pytest.mark.parametrize("job", ["stream_revenue_day_totals", "stream_account_day_upsert",
                                 "stream_top_earners_running", "stream_dedup_revenue"])
def test_revenue_streams_resume_without_double_counting(spark, tmp_path, job):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    src, pieces = _land(spark, "revenue_daily", landing)
    for i, piece in enumerate(pieces):
        _write_piece(piece, landing, i)
        out = getattr(stream_jobs, job)(_stream(spark, "revenue_daily", landing), folder)
    final = sorted(map(tuple, out.collect()), key=str)
    again = sorted(map(tuple, getattr(stream_jobs, job)(_stream(spark, "revenue_daily", landing), folder).collect()), key=str)
    assert again == final
    if job == "stream_dedup_revenue":
        assert sorted(map(tuple, ledger.dedup_redelivered_revenue(src).collect()), key=str) == final
    if job == "stream_account_day_upsert":
        want = ledger.account_day_revenue(ledger.dedup_redelivered_revenue(src))
        assert sorted(map(tuple, want.collect()), key=str) == final


def test_status_events_follow_late_rows(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    src, pieces = _land(spark, "account_daily", landing)
    for i, piece in enumerate(pieces):
        _write_piece(piece, landing, i)
        out = stream_jobs.stream_status_change_events(_stream(spark, "account_daily", landing), folder)
    want = sorted(map(tuple, account_plans.status_change_events(src).collect()), key=str)
    assert sorted(map(tuple, out.collect()), key=str) == want


def test_penalty_alerts_name_the_crossing_fine(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    src, pieces = _land(spark, "penalty_daily", landing)
    for i, piece in enumerate(pieces):
        _write_piece(piece, landing, i)
        out = stream_jobs.stream_penalty_threshold_alerts(_stream(spark, "penalty_daily", landing), folder,
                                                          threshold="300.00")
    pdf = src.dropDuplicates(["penalty_id"]).where(F.col("dt").rlike("^[0-9]{8}$")).toPandas()
    want = {}
    for (user, day), g in pdf.groupby(["user_id", "dt"]):
        running, crossing = 0, None
        for _, r in g.sort_values(["ingest_ts", "penalty_id"]).iterrows():
            running += 0 if r["amount"] is None else r["amount"]
            if crossing is None and running >= 300:
                crossing = r["penalty_id"]
        if crossing is not None:
            want[(user, day)] = (running, crossing)
    got = {(r["user_id"], r["dt"]): (r["fined"], r["crossing_penalty_id"]) for r in out.collect()}
    assert got == want


@pytest.mark.parametrize("job", ["stream_dedup_revenue", "stream_account_day_upsert"])
def test_copy_horizon_gives_the_same_lines(spark, tmp_path, job):
    landing = str(tmp_path / "landing")
    src, pieces = _land(spark, "revenue_daily", landing)
    for i, piece in enumerate(pieces):
        _write_piece(piece, landing, i)
        exact = getattr(stream_jobs, job)(_stream(spark, "revenue_daily", landing), str(tmp_path / "exact"))
        bounded = getattr(stream_jobs, job)(_stream(spark, "revenue_daily", landing), str(tmp_path / "bounded"),
                                            copy_horizon="1 day")
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(map(tuple, bounded.collect()), key=str)


def test_overdue_feeds_raise_each_alarm_once(spark, tmp_path):
    """Two feeds; the fines stop after their first day (rows made up for the test)."""
    folder = str(tmp_path / "job")

    def rows(feed, *landed):
        name = "penalty_daily" if feed == "fines" else "application_daily"
        made = [{"dt": day, "ingest_ts": dt.datetime.fromisoformat(ts)} for day, ts in landed]
        if made:
            full = [tuple(m.get(f.name) for f in schemas.FEEDS[name].fields) for m in made]
            _write_piece(spark.createDataFrame(full, schemas.FEEDS[name]), str(tmp_path / feed), len(os.listdir(tmp_path / feed)))
        return _stream(spark, name, str(tmp_path / feed))

    def run(fines=(), audits=()):
        streams = {"fines": rows("fines", *fines), "audits": rows("audits", *audits)}
        out = stream_jobs.stream_overdue_feed_alarms(streams, folder, "20240101")
        return sorted((r["feed"], r["dt"], r["landed_ts"] and str(r["landed_ts"])) for r in out.collect())

    for feed in ("fines", "audits"):
        os.mkdir(tmp_path / feed)
    assert run([("20240101", "2024-01-02 05:59:59")], [("20240101", "2024-01-02 05:00"), ("bad", "2024-01-02 05:30")]) == []
    assert run(audits=[("20240102", "2024-01-03 06:00")]) == [("audits", "20240102", "2024-01-03 06:00:00"), ("fines", "20240102", None)]
    assert run(fines=[("20240102", "2024-01-03 09:00")]) == [
        ("audits", "20240102", "2024-01-03 06:00:00"), ("fines", "20240102", "2024-01-03 09:00:00")]
    assert run(audits=[("20240102", "2024-01-03 03:00")]) == [("fines", "20240102", "2024-01-03 09:00:00")]
    told = stream_feeds.read_batches(spark, os.path.join(folder, "alarms"), stream_jobs.OVERDUE).collect()
    assert sorted((r["feed"], r["dt"]) for r in told) == [("audits", "20240102"), ("fines", "20240102")]


@pytest.mark.parametrize("first", ["revenue_daily", "application_daily"])
def test_held_lines_whichever_side_lands_first(spark, tmp_path, first):
    """Punishments read latest first must still give the earliest landing time, and no line comes twice."""
    folder, sides = str(tmp_path / "job"), {}
    for feed in ("revenue_daily", "application_daily"):
        src, pieces = _land(spark, feed, None, 2)
        sides[feed] = src, pieces[::-1], str(tmp_path / feed)
        _write_piece(src.limit(0), sides[feed][2], 9)
    order = [first, *(feed for feed in sides if feed != first)]
    for feed in order:
        for i, piece in enumerate(sides[feed][1]):
            _write_piece(piece, sides[feed][2], i)
            out = stream_jobs.stream_held_payout_lines(*(_stream(spark, f, sides[f][2]) for f in sides), folder)
    lines, punished = (sides[f][0] for f in sides)
    punished = punished.where("if_punish = 1").groupBy("user_id", "dt").agg(F.min("ingest_ts").alias("p"))
    want = lines.where(stream_feeds.valid_day()).join(punished, ["user_id", "dt"]).select(
        "record_id", "user_id", "dt", "amount", F.greatest("ingest_ts", "p").alias("held_ts")).distinct()
    assert sorted(map(repr, out.collect())) == sorted(map(repr, want.collect())) != []


def test_keyed_sinks_gather_their_latest_rows(spark, tmp_path, monkeypatch):
    """A batch replayed after a stop inside a snapshot gives the same rows, and old generations aren't read."""
    monkeypatch.setattr(stream_feeds, "GATHER_EVERY", 3)
    path, schema = str(tmp_path / "sink"), "k long, v string"
    shape, want = spark.createDataFrame([], schema).schema, {}
    for batch in range(8):
        rows = [(batch % 4, f"v{batch}"), (10 + batch, None)]
        if batch == 6:
            stream_feeds.write_keyed(spark.createDataFrame(rows, schema), path, batch, ["k"])
            os.remove(os.path.join(path, "generation=2", "batch=-1", "_SUCCESS"))
        stream_feeds.write_keyed(spark.createDataFrame(rows, schema), path, batch, ["k"])
        want.update(rows)
        got = stream_feeds.latest_rows(spark, path, shape, ["k"]).collect()
        assert len(got) == len(want) and {r["k"]: r["v"] for r in got} == want
    assert all("generation=2" in f for f in stream_feeds.read_keyed(spark, path, shape).inputFiles())


@pytest.mark.parametrize("every", [1, 2])
def test_alerts_come_once_across_snapshots(spark, tmp_path, monkeypatch, every):
    monkeypatch.setattr(stream_feeds, "GATHER_EVERY", every)
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    for i, piece in enumerate(_land(spark, "penalty_daily", landing, 4)[1]):
        _write_piece(piece, landing, i)
        out = stream_jobs.stream_penalty_threshold_alerts(_stream(spark, "penalty_daily", landing), folder, threshold="300.00")
    told = stream_feeds.read_batches(spark, os.path.join(folder, "alerts"), stream_jobs.FINED_DAYS).select("user_id", "dt")
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, out.select("user_id", "dt").collect())) != []
