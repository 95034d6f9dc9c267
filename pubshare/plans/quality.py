"""Feed quality: copies, nulls and off-form values, landing delays, missing
days, stale report days and landing of the raw feeds."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubshare import schemas
from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.plans.ledger import valid_dt_sql
from pubshare.sources.feeds import check_schema, feed_path, valid_rows

VALID = valid_dt_sql()

#: Allowed values of the coded columns; any other non-NULL value is off-form.
ALLOWED = {
    "fc_level": M.GRADES,
    "audit_status": M.AUDIT_CODES,
    "user_active_state": ("yes", "no"),
    "if_apply": (0, 1), "if_noaudit": (0, 1), "if_access": (0, 1),
    "if_quit": (0, 1), "if_punish": (0, 1),
}


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_delivery_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and day key (malformed included): rows, distinct rows, extra copies."""
    parts = []
    for name, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per = copies.groupBy("dt").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per.select(F.lit(name).alias("feed"), "dt", F.col("rows").cast("long").alias("rows"),
                                "distinct_rows",
                                (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra_copies")))
    return _stack(parts)


def duplicate_delivery_profile_sql() -> str:
    parts = [f"SELECT '{n}' AS feed, a.dt, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS extra_copies "
             f"FROM (SELECT dt, COUNT(*) AS rows FROM {n} GROUP BY dt) a "
             f"JOIN (SELECT dt, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {n}) GROUP BY dt) b "
             f"ON a.dt = b.dt" for n in schemas.FEEDS]
    return " UNION ALL ".join(parts)


def _off_form(name: str, dtype) -> F.Column | None:
    col = F.col(name)
    if name == "dt":
        return col.isNotNull() & ~days.is_valid_day(col)
    if name in ALLOWED:
        return col.isNotNull() & ~col.isin(*ALLOWED[name])
    return None


def data_quality_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and column: rows, NULL values and off-form values.

    One aggregate pass per feed computes every column's counts, then the
    single result row is unpivoted to one row per column.
    """
    parts = []
    for name, df in feeds.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
            off = _off_form(f.name, f.dataType)
            aggs.append((F.count(F.when(off, 1)) if off is not None else F.lit(0).cast("long"))
                        .alias(f"o_{f.name}"))
        one = df.agg(*aggs)
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
                                  F.col(f"o_{f.name}").alias("off_form")) for f in df.schema.fields])
        parts.append(one.select(F.lit(name).alias("feed"), "_rows", F.explode(cols).alias("c")).select(
            "feed", F.col("c.column_name").alias("column_name"), F.col("_rows").alias("rows"),
            F.col("c.nulls").alias("nulls"), F.col("c.off_form").alias("off_form")))
    return _stack(parts)


def data_quality_profile_sql() -> str:
    parts = []
    for name, schema in schemas.FEEDS.items():
        for f in schema.fields:
            c = f.name
            if c == "dt":
                off = f"COUNT(CASE WHEN dt IS NOT NULL AND NOT {VALID} THEN 1 END)"
            elif c in ALLOWED:
                vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in ALLOWED[c])
                off = f"COUNT(CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({vals}) THEN 1 END)"
            else:
                off = "CAST(0 AS BIGINT)"
            parts.append(f"SELECT '{name}' AS feed, '{c}' AS column_name, COUNT(*) AS rows, "
                         f"COUNT(*) - COUNT({c}) AS nulls, {off} AS off_form FROM {name}")
    return " UNION ALL ".join(parts)


def late_arrival_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and valid day: rows, rows landing more than a day late, largest delay."""
    parts = []
    for name, df in feeds.items():
        delay = F.datediff(F.to_date(F.col("ingest_ts")), days.day_date("dt"))
        per = valid_rows(df).select("dt", delay.alias("delay")).groupBy("dt").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("delay") > 1, 1)).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"))
        parts.append(per.select(F.lit(name).alias("feed"), "dt", "rows", "late_rows", "max_delay_days"))
    return _stack(parts)


def late_arrival_profile_sql() -> str:
    parts = [f"SELECT '{n}' AS feed, dt, COUNT(*) AS rows, "
             f"COUNT(CASE WHEN date_diff('day', CAST(strptime(dt, '%Y%m%d') AS DATE), CAST(ingest_ts AS DATE)) > 1 THEN 1 END) AS late_rows, "
             f"CAST(MAX(date_diff('day', CAST(strptime(dt, '%Y%m%d') AS DATE), CAST(ingest_ts AS DATE))) AS INTEGER) AS max_delay_days "
             f"FROM {n} WHERE {VALID} GROUP BY dt" for n in schemas.FEEDS]
    return " UNION ALL ".join(parts)


def missing_feed_days(spark: SparkSession, feeds: dict[str, DataFrame], first: str, last: str) -> DataFrame:
    """Calendar days of a range on which a feed delivered no row.

    The expected (feed, day) grid is bounded by the range length times the
    number of feeds; delivered days come from a distinct over the range.
    """
    window = days.day_range(first, last)
    grid = spark.createDataFrame([(n, d) for n in feeds for d in window], "feed string, dt string")
    seen = _stack([df.where(days.in_days(window)).select(F.lit(n).alias("feed"), "dt").distinct()
                   for n, df in feeds.items()])
    return grid.join(seen, ["feed", "dt"], "left_anti")


def missing_feed_days_sql(day_keys: list[str]) -> str:
    values = ", ".join(f"('{d}')" for d in day_keys)
    feeds = ", ".join(f"('{n}')" for n in schemas.FEEDS)
    seen = " UNION ALL ".join(f"SELECT DISTINCT '{n}' AS feed, dt FROM {n}" for n in schemas.FEEDS)
    return (f"SELECT f.feed, d.dt FROM (VALUES {feeds}) f(feed) CROSS JOIN (VALUES {values}) d(dt) "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({seen}) s WHERE s.feed = f.feed AND s.dt = d.dt)")


def late_rows(feeds: dict[str, DataFrame], built_at: _dt.datetime, run_day: str) -> DataFrame:
    """Per feed and valid day not after the run day: rows landed after ``built_at``."""
    parts = []
    for name, df in feeds.items():
        late = valid_rows(df.where(F.col("dt") <= F.lit(run_day))) \
            .where(F.col("ingest_ts") > F.lit(built_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
        per = late.groupBy("dt").agg(F.count(F.lit(1)).alias("late_rows"),
                                     F.min("ingest_ts").alias("first_late_ts"))
        parts.append(per.select(F.lit(name).alias("feed"), "dt", "late_rows", "first_late_ts"))
    return _stack(parts)


def late_rows_sql(built_at: _dt.datetime) -> str:
    ts = built_at.strftime("%Y-%m-%d %H:%M:%S")
    return " UNION ALL ".join(
        f"SELECT '{n}' AS feed, dt, COUNT(*) AS late_rows, MIN(ingest_ts) AS first_late_ts FROM {n} "
        f"WHERE {VALID} AND dt <= '{{d}}' AND ingest_ts > TIMESTAMP '{ts}' GROUP BY dt" for n in schemas.FEEDS)


#: What has landed for a feed and day, or for several days together: latest landing time and rows.
Landed = tuple[_dt.datetime | None, int]


def landed_days(feeds: dict[str, DataFrame], run_day: str) -> dict[tuple[str, str], Landed]:
    """Latest landing time and rows per feed and valid day not after the run day
    (at most feeds x days entries)."""
    counted = _stack([valid_rows(df.where(F.col("dt") <= F.lit(run_day))).groupBy("dt")
                      .agg(F.max("ingest_ts").alias("landed"), F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("feed"), "dt", "landed", "n") for name, df in feeds.items()])
    return {(r["feed"], r["dt"]): (r["landed"], r["n"]) for r in counted.collect()}


def landed_in(landed: dict[tuple[str, str], Landed], feed: str, day_keys: list[str]) -> Landed:
    """What has landed of a feed for several days together."""
    found = [landed[feed, d] for d in day_keys if (feed, d) in landed]
    return max((t for t, _ in found if t), default=None), sum(n for _, n in found)


def stale_report_days(landed: dict[tuple[str, str], Landed], stored: list[str],
                      built: dict[str, dict[str, tuple[_dt.datetime | None, int | None]]],
                      default_built: _dt.datetime, inputs, feeds: tuple[str, ...]) -> list[str]:
    """Stored days whose input days hold other rows than the day's last build read.

    ``inputs(day)`` lists the input days a stored day reads; ``built`` gives
    for each day and feed the latest landing time and the number of rows that
    were read, ``default_built`` stands in for days without a record.  The
    number catches files that arrive late but carry an earlier landing time,
    and rows that were deleted; where it is None, only the time counts.
    """
    stale = []
    for day in stored:
        read = built.get(day) or dict.fromkeys(feeds, (default_built, None))
        for feed in feeds:
            latest, rows = landed_in(landed, feed, inputs(day))
            read_to, read_rows = read.get(feed, (None, None))
            if latest and (read_to is None or latest > read_to) or read_rows not in (None, rows):
                stale.append(day)
                break
    return sorted(stale)


# ---------------------------------------------------------------- landing


def ingest_feed(spark: SparkSession, tables_dir: str, name: str, landed: str, quarantine: str) -> DataFrame:
    """Land one raw feed: valid rows partitioned by day, malformed rows set aside.

    The file's own schema must equal the declared one.  Valid rows are
    written unchanged, repeated rows kept, with dynamic partition overwrite,
    so a rerun replaces exactly the days it carries; malformed rows are
    written whole to the quarantine folder, replacing it.  Returns the row
    count per day key found, with its validity.
    """
    path = feed_path(tables_dir, name)
    schema = schemas.FEEDS[name]
    check_schema(spark, path, schema)
    raw = spark.read.schema(schema).parquet(path)
    valid = days.is_valid_day("dt")
    (raw.where(valid).hint("rebalance", "dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(landed))
    raw.where(~valid).write.mode("overwrite").parquet(quarantine)
    return raw.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("feed"), "dt", "rows", days.is_valid_day("dt").alias("valid"))


def ingest_daily_feed_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS feed, dt, COUNT(*) AS rows, {VALID} AS valid FROM {n} GROUP BY dt" for n in schemas.FEEDS)
