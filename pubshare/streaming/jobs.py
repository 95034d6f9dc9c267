"""Stream jobs over the landing feeds.

Each ``stream_*`` function takes a streaming DataFrame of a feed and the
job's folder, starts the query with an available-now trigger (it processes
everything that has landed, then stops; a scheduler reruns it as files
land, or runs it with a processing-time trigger instead) and returns the
sink as a batch DataFrame.  Restarting with the same folder resumes from
the checkpoint and never counts a row twice.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pubshare import schemas
from pubshare.functions import days as day_keys
from pubshare.functions import measures as M
from pubshare.streaming.feeds import (
    late_cutoff,
    latest_rows,
    merge_days,
    read_batches,
    read_days,
    read_keyed,
    run_until_caught_up,
    valid_day,
    write_batch,
    write_keyed,
)

MONEY_SUM = "decimal(38,2)"


def _money(col: str = "amount"):
    return F.sum(col).cast(MONEY_SUM)


def _zero():
    return F.lit(0).cast(MONEY_SUM)


# ---------------------------------------------------------------- day totals


DAY_TOTALS = T.StructType([
    T.StructField("dt", T.StringType()), T.StructField("total_amount", T.DecimalType(38, 2)),
    *[T.StructField(f"{g}_amount", T.DecimalType(38, 2)) for g in M.GRADES],
    T.StructField("lines", T.LongType()),
])


def stream_revenue_day_totals(revenue: DataFrame, folder: str) -> DataFrame:
    """Revenue totals per day and grade, kept current as lines land.

    No watermark: a late line still updates its day.  The state is one row
    per day, so it stays small; each batch rewrites the whole (small)
    result from the state, which makes a replayed batch harmless.
    """
    totals = revenue.where(valid_day()).groupBy("dt").agg(
        _money("amount").alias("total_amount"),
        *[M.bucket_sum("amount", M.grade_is(g)).cast(MONEY_SUM).alias(f"{g}_amount") for g in M.GRADES],
        F.count(F.lit(1)).alias("lines"))
    sink = os.path.join(folder, "totals")

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(revenue.sparkSession, sink, DAY_TOTALS)


# ---------------------------------------------------------------- late split


SPLIT_SUMMARY = T.StructType([
    T.StructField("dt", T.StringType()), T.StructField("on_time_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("on_time_amount", T.DecimalType(38, 2)),
    T.StructField("late_amount", T.DecimalType(38, 2)),
])


def stream_late_row_split(revenue: DataFrame, folder: str) -> DataFrame:
    """Route lines landing after the allowed lateness to a late table.

    Two exactly-once file sinks read the same stream: on-time lines go to
    the day table partitioned by day, late lines whole to the late table.
    The per-day summary is read from both sinks.
    """
    spark = revenue.sparkSession
    valid = revenue.where(valid_day())
    is_late = F.col("ingest_ts") >= late_cutoff()
    day_table, late_table = os.path.join(folder, "day_table"), os.path.join(folder, "late_table")
    queries = [
        valid.where(~is_late).writeStream.format("parquet").partitionBy("dt")
        .option("path", day_table).option("checkpointLocation", os.path.join(folder, "ck_day"))
        .trigger(availableNow=True).start(),
        valid.where(is_late).writeStream.format("parquet")
        .option("path", late_table).option("checkpointLocation", os.path.join(folder, "ck_late"))
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        run_until_caught_up(q)
    schema = schemas.REVENUE_DAILY
    on_time = read_days(spark, day_table, schema).select("dt", "amount", F.lit(False).alias("late"))
    late = read_days(spark, late_table, schema).select("dt", "amount", F.lit(True).alias("late"))
    both = on_time.unionByName(late)
    return both.groupBy("dt").agg(
        F.count(F.when(~F.col("late"), 1)).alias("on_time_rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("amount"))).cast(MONEY_SUM), _zero()).alias("on_time_amount"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("amount"))).cast(MONEY_SUM), _zero()).alias("late_amount"))


# ---------------------------------------------------------------- de-duplication


def drop_copies(lines: DataFrame, copy_horizon: str | None = None) -> DataFrame:
    """Drop re-delivered copies of settlement lines from a stream.

    Without a horizon every line id ever seen is kept in the state store
    (exact for copies at any delay; a RocksDB store keeps it on disk).  With
    ``copy_horizon`` (for example ``"1 day"``) the state is bounded by a
    watermark on landing time: copies carry their original's landing time,
    so a copy landing after the horizon is already behind the watermark and
    is dropped as late, and a copy inside it is caught by the state.  That
    holds while originals land in landing-time order within the horizon.
    """
    if copy_horizon is None:
        return lines.dropDuplicates(["record_id"])
    return (lines.withColumn("_landed", F.col("ingest_ts").cast("timestamp"))
            .withWatermark("_landed", copy_horizon)
            .dropDuplicatesWithinWatermark(["record_id"]).drop("_landed"))


def stream_dedup_revenue(revenue: DataFrame, folder: str, copy_horizon: str | None = None) -> DataFrame:
    """Append each first-seen settlement line to a file sink, dropping copies
    that arrive at any delay (or within ``copy_horizon``, see :func:`drop_copies`).

    The file sink commits each batch exactly once.
    """
    sink = os.path.join(folder, "lines")
    q = (drop_copies(revenue, copy_horizon).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(revenue.sparkSession, sink, schemas.REVENUE_DAILY)


# ---------------------------------------------------------------- penalty alerts


FINED_DAYS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("dt", T.StringType()),
    T.StructField("fined", T.DecimalType(38, 2)), T.StructField("crossing_penalty_id", T.LongType()),
])


def stream_penalty_threshold_alerts(penalties: DataFrame, folder: str,
                                    threshold: str = "1000.00") -> DataFrame:
    """Alert when an account's fines of one day reach ``threshold``.

    The state of an (account, day) is the set of its fines, so a copy counts
    once.  Each batch adds up the fines of the keys it touched in landing
    order (ingest time, then fine id), which finds the crossing fine even
    when files arrive out of order.  A key that no earlier batch reported goes
    to the ``alerts`` folder, once.  The result is the latest row of each key
    whose fines reached the threshold.
    """
    fines = penalties.where(valid_day()).groupBy("user_id", "dt").agg(
        F.collect_set(F.struct("ingest_ts", "penalty_id", "amount")).alias("fines"))
    sink, told, alerts = (os.path.join(folder, name) for name in ("fined_days", "told", "alerts"))
    keys = ["user_id", "dt"]
    so_far = Window.partitionBy("user_id", "dt").orderBy("ingest_ts", "penalty_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "dt", F.inline("fines")).withColumn("amount", F.coalesce("amount", _zero()))
        rows = rows.withColumn("running", F.sum("amount").over(so_far))
        crossed = F.when(F.col("running") >= F.lit(threshold).cast(MONEY_SUM), F.struct("ingest_ts", "penalty_id"))
        write_keyed(rows.groupBy(*keys).agg(
            _money().alias("fined"), F.min(crossed)["penalty_id"].alias("crossing_penalty_id")), sink, batch_id, keys)
        spark, this = batch.sparkSession, F.col("batch") == batch_id
        over = read_keyed(spark, sink, FINED_DAYS).where(this & F.col("crossing_penalty_id").isNotNull()).drop("batch")
        earlier = read_keyed(spark, told, FINED_DAYS).where(F.col("batch") < batch_id)
        write_keyed(over.join(earlier, keys, "left_anti"), told, batch_id, keys)
        write_batch(read_keyed(spark, told, FINED_DAYS).where(this).drop("batch"), alerts, batch_id)

    q = (fines.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return latest_rows(penalties.sparkSession, sink, FINED_DAYS, keys).where(
        "crossing_penalty_id IS NOT NULL")


# ---------------------------------------------------------------- hourly landing counts


HOURLY = T.StructType([T.StructField("feed", T.StringType()),
                       T.StructField("window_start", T.TimestampNTZType()),
                       T.StructField("rows", T.LongType())])


def stream_ingest_hourly_counts(streams: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rows landed per feed and hour of landing time, all rows included.

    The state is one row per (feed, hour), so the complete result is small
    and is rewritten whole on each batch.
    """
    parts = [df.select(F.lit(name).alias("feed"), "ingest_ts") for name, df in streams.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    # By way of text, since date_trunc would go through the session's time zone.
    hour = F.to_timestamp_ntz(F.concat(F.substring(F.col("ingest_ts").cast("string"), 1, 13), F.lit(":00:00")))
    counts = stacked.groupBy("feed", hour.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    sink = os.path.join(folder, "hourly")

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select("feed", "window_start", "rows") \
            .write.mode("overwrite").parquet(sink)

    q = (counts.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(next(iter(streams.values())).sparkSession, sink, HOURLY)


# ---------------------------------------------------------------- overdue feeds


OVERDUE = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("dt", T.StringType()),
    T.StructField("due_ts", T.TimestampNTZType()), T.StructField("landed_ts", T.TimestampNTZType()),
])


def overdue_days(landed: DataFrame, feeds: list[str], start: str, cutoff: str) -> DataFrame:
    """The feeds' days from ``start`` on of which nothing had landed by ``cutoff`` the day after.

    ``landed`` has ``feed, dt, first_ts, last_ts``; its latest time is the clock
    that says which days are due.
    """
    at = _dt.time.fromisoformat(cutoff)
    due = F.to_timestamp_ntz(F.date_add("day", 1)) + F.make_dt_interval(hours=F.lit(at.hour), mins=F.lit(at.minute), secs=F.lit(at.second))
    clock = landed.agg(F.max("last_ts").alias("clock")).where(F.to_date("clock") >= F.lit(day_keys.to_date(start)))
    expected = clock.select("clock", F.explode(F.sequence(F.lit(day_keys.to_date(start)), F.to_date("clock"))).alias("day")) \
        .select("clock", F.date_format("day", day_keys.DAY_FORMAT).alias("dt"), due.alias("due_ts"),
                F.explode(F.array(*map(F.lit, feeds))).alias("feed")).where(F.col("due_ts") <= F.col("clock"))
    return expected.join(landed, ["feed", "dt"], "left").where("first_ts IS NULL OR first_ts >= due_ts") \
        .select("feed", "dt", "due_ts", F.col("first_ts").alias("landed_ts"))


def stream_overdue_feed_alarms(streams: dict[str, DataFrame], folder: str, start: str, cutoff: str = "06:00") -> DataFrame:
    """Raise an alarm for each day that a feed has not delivered in time.

    The state is one row per feed and day, with its first and last landing time.
    Rows of any feed move the clock, so a feed that has stopped altogether raises
    alarms too.  New alarms go to the ``alarms`` folder, each once; the result also
    tells when an overdue day arrived after all, and leaves out a day whose rows,
    read late, had landed in time.
    """
    stacked = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("feed"), "dt", "ingest_ts") for name, df in streams.items()))
    landed = stacked.groupBy("feed", "dt").agg(F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts"))
    sink, alarms = os.path.join(folder, "overdue"), os.path.join(folder, "alarms")

    def write(batch: DataFrame, batch_id: int) -> None:
        overdue = overdue_days(batch, sorted(streams), start, cutoff).persist()
        told = read_batches(batch.sparkSession, alarms, OVERDUE).where(F.col("batch") < batch_id)
        new = overdue.join(told, ["feed", "dt"], "left_anti")
        if not new.isEmpty():
            write_batch(new, alarms, batch_id)
        overdue.write.mode("overwrite").parquet(sink)
        overdue.unpersist()

    q = (landed.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(next(iter(streams.values())).sparkSession, sink, OVERDUE)


def stream_overdue_feed_alarms_sql() -> str:
    """Overdue days from 2024-01-01 on with a cutoff at 06:00."""
    rows = " UNION ALL ".join(f"SELECT '{n}' AS feed, dt, ingest_ts FROM {n}" for n in schemas.FEEDS)
    feeds = ", ".join(f"('{n}')" for n in schemas.FEEDS)
    return (f"WITH r AS ({rows}), g AS (SELECT feed, d, d + INTERVAL 30 HOUR AS due_ts FROM (VALUES {feeds}) f(feed), "
            "(SELECT unnest(generate_series(TIMESTAMP '2024-01-01', (SELECT MAX(ingest_ts) FROM r), INTERVAL 1 DAY)) AS d)) "
            "SELECT g.feed, strftime(d, '%Y%m%d') AS dt, due_ts, MIN(ingest_ts) AS landed_ts FROM g "
            "LEFT JOIN r ON r.feed = g.feed AND r.dt = strftime(d, '%Y%m%d') WHERE due_ts <= (SELECT MAX(ingest_ts) FROM r) "
            "GROUP BY g.feed, d, due_ts HAVING COUNT(CASE WHEN ingest_ts < due_ts THEN 1 END) = 0")


# ---------------------------------------------------------------- account-day upsert and top earners


ACCOUNT_DAY = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("dt", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 2)), T.StructField("pv", T.LongType()),
    T.StructField("pc_pv", T.LongType()), T.StructField("wap_pv", T.LongType()),
    T.StructField("app_pv", T.LongType()), T.StructField("lines", T.LongType()),
])


def stream_account_day_upsert(revenue: DataFrame, folder: str, copy_horizon: str | None = None) -> DataFrame:
    """Merge landing lines into an account-day table, each line once.

    Copies are dropped by line id, totals are kept in the aggregation state
    and emitted as absolute values for the keys a batch changed; the
    writer replaces those keys in place, rewriting only the days they
    belong to.
    """
    table = os.path.join(folder, "account_day")
    totals = drop_copies(revenue.where(valid_day()), copy_horizon).groupBy("user_id", "dt").agg(
        _money("amount").alias("amount"), F.sum("pv").alias("pv"), F.sum("pc_pv").alias("pc_pv"),
        F.sum("wap_pv").alias("wap_pv"), F.sum("app_pv").alias("app_pv"),
        F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        merge_days(batch, table, ["user_id", "dt"], ACCOUNT_DAY)

    q = (totals.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(revenue.sparkSession, table, ACCOUNT_DAY)


TOP_EARNERS = T.StructType([
    T.StructField("dt", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("user_id", T.LongType()), T.StructField("amount", T.DecimalType(38, 2)),
])
DAY_ACCOUNT_TOTALS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("dt", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 2)),
])


def stream_top_earners_running(revenue: DataFrame, folder: str, top_n: int = 10) -> DataFrame:
    """Keep each day's ``top_n`` earning accounts current as lines land.

    Account totals are kept in the aggregation state and merged into an
    account-day table; each batch re-ranks only the days it touched, with
    the same rule as the batch report (totals > 0, by total then id).
    """
    totals_path, top_path = os.path.join(folder, "totals"), os.path.join(folder, "top")
    totals = revenue.where(valid_day()).groupBy("user_id", "dt").agg(_money("amount").alias("amount"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        touched = merge_days(batch, totals_path, ["user_id", "dt"], DAY_ACCOUNT_TOTALS)
        if not touched:
            return
        day_rows = read_days(spark, totals_path, DAY_ACCOUNT_TOTALS).where(day_keys.in_days(touched))
        ranked = day_rows.where(F.col("amount") > 0).withColumn("rank", F.row_number().over(
            Window.partitionBy("dt").orderBy(F.desc("amount"), F.asc("user_id")))) \
            .where(F.col("rank") <= top_n)
        ranked = ranked.select("dt", "rank", "user_id", "amount").checkpoint(eager=True)
        empty_days = sorted(set(touched) - {r["dt"] for r in ranked.select("dt").distinct().collect()})
        (ranked.select("rank", "user_id", "amount", "dt").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(top_path))
        for d in empty_days:
            spark.createDataFrame([], "rank int, user_id long, amount decimal(38,2)") \
                .write.mode("overwrite").parquet(os.path.join(top_path, f"dt={d}"))

    q = (totals.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_days(revenue.sparkSession, top_path, TOP_EARNERS)


# ---------------------------------------------------------------- status change events


ACCOUNT_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("events", T.ArrayType(T.StructType([
        T.StructField("dt", T.StringType()), T.StructField("from_status", T.StringType()),
        T.StructField("to_status", T.StringType())]))),
])


def stream_status_change_events(accounts: DataFrame, folder: str) -> DataFrame:
    """Audit status change events, ordered by day, kept current as records land.

    The state of an account is the set of its days and statuses, where the
    greatest status of a day counts.  Each batch works out all events of the
    accounts it touched and stores only those, so a late row can add, change
    or undo its account's events.  The result is each account's latest list.
    """
    statuses = accounts.where(valid_day()).groupBy("user_id").agg(
        F.collect_set(F.struct("dt", "audit_status")).alias("seen"))
    sink = os.path.join(folder, "account_events")

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.select("user_id", F.sort_array("seen").alias("seen"))
        by_day = ordered.select("user_id", F.filter(
            "seen", lambda s, k: ~s["dt"].eqNullSafe(F.get("seen", k + 1)["dt"])).alias("days"))
        steps = F.zip_with("days", F.slice("days", 2, F.size("days")), lambda a, b: F.struct(
            b["dt"].alias("dt"), a["audit_status"].alias("from_status"), b["audit_status"].alias("to_status")))
        moved = F.filter(steps, lambda e: e["dt"].isNotNull() & ~e["from_status"].eqNullSafe(e["to_status"]))
        write_keyed(by_day.select("user_id", moved.alias("events")), sink, batch_id, ["user_id"])

    q = (statuses.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return latest_rows(accounts.sparkSession, sink, ACCOUNT_EVENTS, ["user_id"]).select("user_id", F.inline("events"))


# ---------------------------------------------------------------- lines held for punished accounts


#: Parts into which the lines of one account and day are spread, since one account may hold a large share of a day.
HOLD_SLICES = 16

HELD_LINES = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("user_id", T.LongType()), T.StructField("dt", T.StringType()),
    T.StructField("amount", schemas.MONEY), T.StructField("held_ts", T.TimestampNTZType()),
])
PUNISHED_DAYS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("dt", T.StringType()), T.StructField("punished_ts", T.TimestampNTZType())])


def stream_held_payout_lines(revenue: DataFrame, applications: DataFrame, folder: str) -> DataFrame:
    """Hold each settlement line of an account punished on the line's day, once both have landed.

    Lines and punished account-days are each taken once and joined, so every held line
    reaches the ``held`` folder exactly once, also after a restart.  Either side may
    come any time after the other; the state therefore keeps all lines, and a
    deployment gives it a RocksDB store.  All landing times of punishments are kept too:
    one that is read late but landed first moves ``held_ts`` back in the result.
    """
    held, punished = os.path.join(folder, "held"), os.path.join(folder, "punished")
    part = F.pmod(F.xxhash64("record_id"), F.lit(HOLD_SLICES)).cast("int")
    lines = revenue.where(valid_day()).select("record_id", "user_id", "dt", "amount", "ingest_ts") \
        .dropDuplicates(["record_id"]).withColumn("part", part)
    found = applications.where(valid_day() & (F.col("if_punish") == 1)).select("user_id", "dt", F.col("ingest_ts").alias("punished_ts"))
    once = found.dropDuplicates(["user_id", "dt"]).select(
        "user_id", "dt", F.explode(F.sequence(F.lit(0), F.lit(HOLD_SLICES - 1))).alias("part"))
    matched = lines.join(once, ["user_id", "dt", "part"]).select(
        "record_id", "user_id", "dt", "amount", F.col("ingest_ts").alias("held_ts"))
    # Punishments are stored last, so that every held line finds its own.
    for rows, sink in ((matched, held), (found.dropDuplicates(), punished)):
        run_until_caught_up(rows.writeStream.format("parquet").option("path", sink)
                            .option("checkpointLocation", f"{sink}-checkpoint").trigger(availableNow=True).start())
    spark = revenue.sparkSession
    first = read_days(spark, punished, PUNISHED_DAYS).groupBy("user_id", "dt").agg(F.min("punished_ts").alias("punished_ts"))
    return read_days(spark, held, HELD_LINES).join(first, ["user_id", "dt"]).select(
        "record_id", "user_id", "dt", "amount", F.greatest("held_ts", "punished_ts").alias("held_ts"))


# ---------------------------------------------------------------- reference SQL (batch equivalents)

_VALID = ("COALESCE(regexp_full_match(dt, '[0-9]{{8}}') "
          "AND strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt, false)")

STREAM_REVENUE_DAY_TOTALS_SQL = """
SELECT dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(SUM(CASE WHEN fc_level = 'a' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS a_amount,
       CAST(SUM(CASE WHEN fc_level = 'b' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS b_amount,
       CAST(SUM(CASE WHEN fc_level = 'c' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS c_amount,
       CAST(SUM(CASE WHEN fc_level = 'd' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS d_amount,
       COUNT(*) AS lines
FROM revenue_daily WHERE """ + _VALID + """ GROUP BY dt
"""

STREAM_LATE_ROW_SPLIT_SQL = """
WITH r AS (SELECT dt, amount,
                  ingest_ts >= CAST(CAST(strptime(dt, '%Y%m%d') AS DATE) + 2 AS TIMESTAMP) AS late
           FROM revenue_daily WHERE """ + _VALID + """)
SELECT dt, COUNT(CASE WHEN NOT late THEN 1 END) AS on_time_rows, COUNT(CASE WHEN late THEN 1 END) AS late_rows,
       CAST(COALESCE(SUM(CASE WHEN NOT late THEN amount END), 0) AS DECIMAL(38,2)) AS on_time_amount,
       CAST(COALESCE(SUM(CASE WHEN late THEN amount END), 0) AS DECIMAL(38,2)) AS late_amount
FROM r GROUP BY dt
"""

STREAM_DEDUP_REVENUE_SQL = """
SELECT DISTINCT * FROM revenue_daily
"""

STREAM_ACCOUNT_DAY_UPSERT_SQL = """
WITH l AS (SELECT DISTINCT * FROM revenue_daily WHERE """ + _VALID + """)
SELECT user_id, dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, CAST(SUM(pv) AS BIGINT) AS pv,
       CAST(SUM(pc_pv) AS BIGINT) AS pc_pv, CAST(SUM(wap_pv) AS BIGINT) AS wap_pv,
       CAST(SUM(app_pv) AS BIGINT) AS app_pv, COUNT(*) AS lines
FROM l GROUP BY user_id, dt
"""

STREAM_TOP_EARNERS_RUNNING_SQL = """
SELECT dt, CAST(rank AS INTEGER) AS rank, user_id, CAST(amount AS DECIMAL(38,2)) AS amount FROM (
  SELECT dt, user_id, amount, ROW_NUMBER() OVER (PARTITION BY dt ORDER BY amount DESC, user_id) AS rank
  FROM (SELECT dt, user_id, SUM(amount) AS amount FROM revenue_daily WHERE """ + _VALID + """
        GROUP BY dt, user_id HAVING SUM(amount) > 0))
WHERE rank <= 10
"""

STREAM_STATUS_CHANGE_EVENTS_SQL = """
WITH s AS (SELECT user_id, dt, MAX(audit_status) AS audit_status FROM account_daily WHERE """ + _VALID + """ GROUP BY 1, 2),
m AS (SELECT user_id, dt, LAG(dt) OVER w AS prev_dt, LAG(audit_status) OVER w AS from_status,
             audit_status AS to_status FROM s WINDOW w AS (PARTITION BY user_id ORDER BY dt))
SELECT user_id, dt, from_status, to_status FROM m
WHERE prev_dt IS NOT NULL AND from_status IS DISTINCT FROM to_status
"""


def stream_ingest_hourly_counts_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS feed, date_trunc('hour', ingest_ts) AS window_start, COUNT(*) AS rows "
        f"FROM {n} GROUP BY 2" for n in schemas.FEEDS)

STREAM_PENALTY_THRESHOLD_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT penalty_id, user_id, dt, amount, ingest_ts FROM penalty_daily WHERE """ + _VALID + """),
r AS (SELECT *, SUM(COALESCE(amount, 0)) OVER (PARTITION BY user_id, dt ORDER BY ingest_ts, penalty_id
                                                ROWS UNBOUNDED PRECEDING) AS running FROM p)
SELECT user_id, dt, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS fined,
       first(penalty_id ORDER BY ingest_ts, penalty_id) FILTER (WHERE running >= 1000) AS crossing_penalty_id
FROM r GROUP BY user_id, dt HAVING MAX(running) >= 1000
"""

STREAM_HELD_PAYOUT_LINES_SQL = """
WITH p AS (SELECT user_id, dt, MIN(ingest_ts) AS punished_ts FROM application_daily WHERE if_punish = 1 GROUP BY 1, 2)
SELECT DISTINCT record_id, user_id, dt, amount, GREATEST(ingest_ts, punished_ts) AS held_ts
FROM revenue_daily JOIN p USING (user_id, dt) WHERE """ + _VALID + """
"""
