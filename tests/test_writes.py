"""Stored reports: reruns, other partitions, empty results, backfill resume,
landing and the tab-separated export."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.functions import days
from pubshare.plans import jobs, reports
from pubshare.sources import tables as store

from tests.fixtures import write_tables
from tests.support import data_dir


@pytest.fixture()
def install(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"))


def _stored(spark, loc, schema):
    return sorted((tuple(r) for r in store.read_report(spark, loc, schema).collect()), key=str)


def test_rerun_keeps_other_partitions_and_same_rows(spark, install):
    first = sorted((tuple(r) for r in jobs.publishing_build(spark, install, run_day="20240122").collect()), key=str)
    jobs.publishing_build(spark, install, run_day="20240115")
    _, loc = jobs.publishing_table(spark, install)
    before = _stored(spark, loc, schemas.PUBLISHING_REPORT)
    again = sorted((tuple(r) for r in jobs.publishing_build(spark, install, run_day="20240122").collect()), key=str)
    assert again == first
    assert _stored(spark, loc, schemas.PUBLISHING_REPORT) == before
    assert {r[-1] for r in before} == {"20240115", "20240122"}


def test_empty_result_clears_its_partition(spark, install):
    name, loc = jobs.coverage_table(spark, install)
    jobs.coverage_build(spark, install, run_day="20240122")
    assert store.read_partition(spark, loc, schemas.COVERAGE_REPORT, "20240122").count() > 0
    empty = reports.coverage_build(spark.read.schema(schemas.CONTENT_DAILY).parquet(
        os.path.join(install, "content_daily.parquet")).where(F.lit(False)), "20240122")
    store.overwrite_partition(spark, name, empty, schemas.COVERAGE_REPORT, "20240122")
    assert store.read_partition(spark, loc, schemas.COVERAGE_REPORT, "20240122").count() == 0


def test_dynamic_overwrite_registers_only_the_days_with_rows(spark, install):
    name, loc = jobs.publishing_table(spark, install)
    f = jobs.Feeds(spark, install)
    # The first day asked for has no rows in the result, so it gets no partition.
    asked = ["20231201", "20240115", "20240122"]
    built = reports.publishing_for_days(f.accounts, f.eligible, asked).where(F.col("dt") != "20231201")
    assert store.overwrite_days(spark, name, loc, built, schemas.PUBLISHING_REPORT, asked) == asked[1:]
    listed = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect())
    assert listed == ["dt=20240115", "dt=20240122"]
    assert spark.table(name).where("dt = '20240122'").count() == \
        store.read_partition(spark, loc, schemas.PUBLISHING_REPORT, "20240122").count()


def test_dropping_the_table_keeps_files(spark, install):
    name, loc = jobs.publishing_table(spark, install)
    jobs.publishing_build(spark, install)
    spark.sql(f"DROP TABLE `{name}`")
    assert store.read_report(spark, loc, schemas.PUBLISHING_REPORT).count() == 1


def test_backfill_equals_single_day_builds_and_resumes(spark):
    folder = data_dir("sf0.01")
    first, last = "20240120", "20240124"
    f = jobs.Feeds(spark, folder)
    single = sorted(tuple(r) for d in days.day_range(first, last)
                    for r in reports.publishing_build(f.accounts, f.eligible, d).collect())
    name, loc = jobs.publishing_table(spark, folder)
    # A stop after two days: only those partitions exist when the job restarts.
    stopped = ["20240120", "20240121"]
    partial = reports.publishing_for_days(f.accounts, f.eligible, stopped)
    assert store.overwrite_days(spark, name, loc, partial, schemas.PUBLISHING_REPORT, stopped) == stopped
    out = jobs.publishing_backfill(spark, folder, first=first, last=last)
    got = sorted(tuple(r[c] for c in [*[x.name for x in schemas.PUBLISHING_REPORT.fields], "dt"])
                 for r in out.collect())
    assert got == single
    again = jobs.publishing_backfill(spark, folder, first=first, last=last)
    assert again.count() == 5


def test_coverage_backfill_equals_single_day_builds(spark):
    folder = data_dir("sf0.01")
    f = jobs.Feeds(spark, folder)
    wanted = days.day_range("20240130", "20240202")
    single = sorted(tuple(r) for d in wanted for r in reports.coverage_build(f.content, d).collect())
    built = sorted(tuple(r) for r in reports.coverage_for_days(f.content, wanted).collect())
    assert built == single


def test_tsv_round_trip(spark, tmp_path):
    # Names with a tab, a quote, spaces and an empty string are made up for the test.
    rows = [("a\tb", 1, 0.1), ('say "hi"', None, None), ("  padded ", 3, 1e-7), ("", 4, 2.5),
            ("two\nlines", 5, -0.5), ("a\rb", 6, 1.0), ("a\r\nb", 7, 1.0), ("NULL", 8, None), (None, 9, 0.0), ('"', 10, 2.0)]
    df = spark.createDataFrame(rows, "name string, n bigint, x double")
    path = str(tmp_path / "export")
    assert store.export_tsv(df, path) == len(rows)
    back = store.read_tsv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    store.export_tsv(df.limit(1), path)
    assert store.export_lines(spark, path).count() == 1
    assert store.export_tsv(df.where("n < 0"), path) == store.export_tsv(df.limit(0), path) == 0


def test_exported_lines_come_from_a_stored_table(spark, tmp_path):
    df = spark.range(1000).selectExpr("id", "concat('line\n', id) AS name").repartition(7).orderBy("id")
    path = str(tmp_path / "export")
    lines = jobs.exported_lines(df, path)
    assert not any(path in f for f in lines.inputFiles())
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join((tmp_path / "export" / f).read_text() for f in parts)
    assert text == "".join(r["line"] + "\n" for r in store.tsv_lines(df).collect())
    assert sorted(r["line"] + "\n" for r in lines.collect()) == sorted(r["line"] + "\n" for r in store.tsv_lines(df).collect())


def test_export_lines_match_report(spark):
    folder = data_dir("sf0.01")
    report = jobs.traffic_share(spark, folder)
    lines = [r["line"] for r in jobs.export_report_tsv(spark, folder).collect()]
    assert sorted(lines) == sorted(r["line"] for r in store.tsv_lines(report).collect())
    assert all(len(line.split("\t")) == len(report.columns) for line in lines if '"' not in line)


def test_ingest_quarantines_malformed_days_and_reruns(spark):
    folder = data_dir("sf0.01")
    out = {(r["feed"], r["dt"]): (r["rows"], r["valid"]) for r in jobs.ingest_daily_feed(spark, folder).collect()}
    assert out[("revenue_daily", "")] == (1, False)
    assert out[("revenue_daily", "20240230")][1] is False
    root = jobs.installation_dir(spark, folder)
    landed = os.path.join(root, "landed", "revenue_daily")
    n = spark.read.parquet(landed).count()
    jobs.ingest_daily_feed(spark, folder)
    assert spark.read.parquet(landed).count() == n
    bad = spark.read.parquet(os.path.join(root, "quarantine", "revenue_daily")).count()
    assert n + bad == 24360


def test_schema_drift_is_rejected(spark, tmp_path):
    path = str(tmp_path / "revenue_daily.parquet")
    spark.createDataFrame([(1, "20240101")], "record_id int, dt string").write.parquet(path)
    from pubshare.sources.feeds import check_schema
    with pytest.raises(ValueError):
        check_schema(spark, path, schemas.REVENUE_DAILY)


def test_parameterised_sql_binds_the_day(spark):
    folder = data_dir("sf0.01")
    rows = jobs.parameterised_sql(spark, folder, text="SELECT COUNT(*) AS n FROM revenue_daily WHERE dt = :dt").collect()
    assert rows[0]["n"] == jobs.Feeds(spark, folder).revenue.where(F.col("dt") == jobs.RUN_DAY).count()
    with pytest.raises(ValueError):
        jobs.parameterised_sql(spark, folder, run_day="2024-01-22")


def test_daily_run_counts_match_reports(spark):
    folder = data_dir("sf0.01")
    summary = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, folder).collect()}
    assert summary["traffic_share"] == jobs.traffic_share(spark, folder).count()
    assert summary["publishing_totals_wow"] == 2
    again = {r["report"]: r["rows"] for r in jobs.daily_report_run(spark, folder).collect()}
    assert again == summary


def test_stale_days_follow_build_log():
    import datetime as dt
    from pubshare.plans import quality
    t = dt.datetime(2024, 1, 23, 6)
    landed = {("content_daily", "20240110"): (dt.datetime(2024, 1, 25), 3), ("content_daily", "20240201"): (t, 5)}
    stored = ["20240109", "20240112", "20240131", "20240201"]
    built = {"20240112": {"content_daily": (dt.datetime(2024, 1, 26), 3)}}
    stale = quality.stale_report_days(landed, stored, built, t,
                                      lambda d: [f"{d[:6]}{i:02d}" for i in range(1, int(d[6:]) + 1)],
                                      ("content_daily",))
    assert stale == ["20240131"]
    for read, again in (((t, 5), []), ((t, None), []), ((t, 4), ["20240201"]), ((None, 0), ["20240201"])):
        assert quality.stale_report_days(landed, ["20240201"], {"20240201": {"content_daily": read}}, t,
                                         lambda d: [d], ("content_daily",)) == again


def test_rerun_rebuilds_once(spark):
    folder = data_dir("sf0.01")
    jobs.coverage_build(spark, folder, run_day="20240110")
    late = jobs.late_partition_rerun(spark, folder, built_at=__import__("datetime").datetime(2024, 1, 11, 6))
    assert late.count() > 0
    log = jobs.build_log(spark, folder)
    n = store.last_builds(spark, log, jobs.COVERAGE_TABLE)
    jobs.late_partition_rerun(spark, folder, built_at=__import__("datetime").datetime(2024, 1, 11, 6))
    assert store.last_builds(spark, log, jobs.COVERAGE_TABLE) == n


def test_late_rows_reach_stored_days(spark, tmp_path):
    import datetime as dt
    import shutil
    folder, day = str(tmp_path / "feeds"), "20240110"
    os.mkdir(folder)
    shutil.copyfile(os.path.join(data_dir("sf0.001"), "eligible_daily.parquet"), os.path.join(folder, "eligible_daily.parquet"))
    whole = {n: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{n}.parquet")) for n in ("content_daily", "account_daily")}
    early = dt.datetime(2024, 1, 10, 12)
    for run in (F.col("ingest_ts") < F.lit(early), F.lit(True)):
        for name, df in whole.items():
            df.where(run).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        stored = [job(spark, folder, first=day, last=day).collect() for job in (jobs.coverage_backfill, jobs.publishing_backfill)]
    f = jobs.Feeds(spark, folder)
    assert stored[1][0]["dapan_paper_num"] == jobs.reports.publishing_build(f.accounts, f.eligible, day).first()["dapan_paper_num"]
    fresh = jobs.reports.coverage_build(f.content, day)
    assert sorted(map(str, stored[0])) == sorted(map(str, fresh.select(*stored[0][0].asDict()).collect()))


def test_installation_of_a_uri_is_the_same_from_anywhere(spark, tmp_path, monkeypatch):
    before = jobs.installation_dir(spark, "hdfs://nn/feeds")
    monkeypatch.chdir(tmp_path)
    assert jobs.installation_dir(spark, "hdfs://nn/feeds") == before


def test_exported_query_honours_the_calendar(spark):
    text = "SELECT work_day('20240101'), work_day('20240102'), work_day('20240106'), work_day('2024'), 'NULL'"
    assert jobs.export_query_tsv(spark, data_dir("sf0.001"), text).first()["line"] == '0\t1\t0\tNULL\t"NULL"'
    assert jobs.export_query_tsv(spark, data_dir("sf0.001")).count() == jobs.Feeds(spark, data_dir("sf0.001")).penalties.count()


def test_active_accounts_follow_late_rows_of_a_day(spark, tmp_path):
    folder = str(tmp_path / "feeds")
    whole = spark.read.parquet(os.path.join(data_dir("sf0.001"), "account_daily.parquet"))
    asked, loc = [("20240105", "20240120"), ("20240110", "20240110")], jobs.report_location(spark, folder, jobs.ACTIVE_TABLE)
    for rows in (whole.where("ingest_ts < TIMESTAMP_NTZ '2024-01-11 12:00'"), whole.where("dt <> '20240115'"), whole):
        rows.write.mode("overwrite").parquet(os.path.join(folder, "account_daily.parquet"))
        before = {f: os.path.getmtime(f) for f in glob.glob(f"{loc}/dt=20240105/*.parquet")}
        got = {tuple(r)[:2]: r["active_accounts"] for r in jobs.active_accounts_by_range(spark, folder, asked).collect()}
        active = rows.where("user_active_state = 'yes'")
        assert got == {(a, b): active.where(F.col("dt").between(a, b)).select("user_id").distinct().count() for a, b in asked}
    assert before and before == {f: os.path.getmtime(f) for f in glob.glob(f"{loc}/dt=20240105/*.parquet")}


def test_a_file_with_early_landing_times_still_reaches_stored_days(spark, tmp_path):
    folder, day = str(tmp_path / "feeds"), "20240110"
    whole = spark.read.parquet(os.path.join(data_dir("sf0.001"), "content_daily.parquet"))
    latest = whole.where(F.col("dt") == day).agg(F.max("ingest_ts")).first()[0]
    for rows in (whole.where((F.col("dt") != day) | (F.col("ingest_ts") == F.lit(latest))), whole):
        rows.write.mode("overwrite").parquet(os.path.join(folder, "content_daily.parquet"))
        stored = jobs.coverage_backfill(spark, folder, first=day, last=day).collect()
        fresh = jobs.reports.coverage_build(jobs.Feeds(spark, folder).content, day)
        assert sorted(map(str, stored)) == sorted(map(str, fresh.select(*stored[0].asDict()).collect()))
